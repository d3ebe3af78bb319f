"""Score the quality of texts from their lines with a linear-chain conditional random field.

Every line is good or bad. What a line and its two neighbours look like speaks for either, and
each line leans towards the state of the one before it. Forward and backward passes give the
probability that a line is good; the mean of these, weighted by length, is the text's, and a
logistic curve turns that into the probability that a reader would accept the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.llm.samples import fold
from aulamart.sources.tables import table_path

#: Labelled texts of each label that a model is fitted on at most.
FIT_TEXTS = 1500
STEPS = 150
#: Least score of a text that is accepted.
ACCEPTED = 0.3

#: Kinds of bytes whose shares describe a line: their characters.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"?-()", b"!", b"|",
         b"#$%&*+/<=>@[\\]^_`{}~"]


class Lines(NamedTuple):
    """Features and lengths of lines; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class LineModel(NamedTuple):
    """Weights of the features, pull of a line towards the one before, and the final curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pull: float
    slope: float
    offset: float


def describe_lines(part: text.Texts) -> Lines:
    """Shares of kinds of characters and of repeated words, word lengths and size of lines and their neighbours."""
    starts = np.union1d(part.bounds[:-1], np.flatnonzero(part.data == ord("\n")) + 1)
    starts = starts[starts < len(part.data)]
    bounds = np.searchsorted(starts, part.bounds)
    lengths = np.diff(np.append(starts, len(part.data)))
    if not len(starts):
        return Lines(np.zeros((0, 3 * (len(KINDS) + 4) + 1)), lengths, bounds)
    count = lambda mask: np.add.reduceat(mask, starts, dtype=np.int64)
    kind = np.zeros(256, np.uint8)
    for i, own in enumerate(KINDS, 1):
        kind[list(own)] = i
    kinds = kind[part.data]
    found = text.words(part)
    again = np.zeros(len(found.hashes), bool)
    for back in (1, 2):
        again[back:] |= found.hashes[back:] == found.hashes[:-back]
    until = np.searchsorted(found.starts, np.append(starts, len(part.data)))
    words = np.maximum(np.diff(until), 1)
    tokens = (kinds == 4)
    tokens[1:] &= ~tokens[:-1]
    own = np.stack([*(count(kinds == i) / lengths for i in range(1, len(KINDS) + 1)),
                    count(text.WORD_BYTES[part.data] != 0) / words / 10, words / (count(tokens) + 1),
                    text.count_within(again, until) / words, np.log(lengths) / 5], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = 0
    after[bounds[1:][filled] - 1] = 0
    return Lines(np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lengths, bounds)


def _chains(bounds: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """For each step, the first lines of the texts that have as many lines, longest first."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    alive = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
    return [(bounds[:-1][order[:n]] + step, n) for step, n in enumerate(alive)]


def marginals(evidence: np.ndarray, bounds: np.ndarray, pull: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it is in the same state as the one before.

    ``evidence`` holds log odds. Messages are log odds too, so no length over- or underflows.
    """
    steps = _chains(bounds)
    passed = lambda odds: np.logaddexp(odds + pull, 0) - np.logaddexp(odds, pull)
    ahead, back = np.zeros(len(evidence)), np.zeros(len(evidence))
    for at, _ in steps[1:]:
        ahead[at] = passed(ahead[at - 1] + evidence[at - 1])
    for at, _ in reversed(steps[1:]):
        back[at - 1] = passed(back[at] + evidence[at])
    good = 1 / (1 + np.exp(-np.clip(ahead + evidence + back, -500, 500)))
    same = np.ones(len(evidence))
    for at, _ in steps[1:]:
        left, right = ahead[at - 1] + evidence[at - 1], back[at] + evidence[at]
        alike = np.logaddexp(left + right, 0) + pull
        same[at] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - alike, -500, 500)))
    return good, same


def _means(good: np.ndarray, lines: Lines) -> np.ndarray:
    """Mean over each text's lines, weighted by length; 0 for a text without lines."""
    total = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[lines.bounds])
    return total(good * lines.lengths) / np.maximum(total(lines.lengths), 1)


def _log_odds(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, 0.01, 0.99)
    return np.log(x / (1 - x))


def fit(texts: list[str], labels: list[int]) -> LineModel:
    """Fit the field to labelled texts, taking a text's label for each of its lines."""
    parts = [describe_lines(part) for part in text.slices(pa.array(texts, pa.large_string()), 1 << 40)]
    lines = parts[0] if parts else describe_lines(text.Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    labels = np.array(labels, float)
    centre, scale = np.zeros(lines.features.shape[1]), np.ones(lines.features.shape[1])
    model = LineModel(centre, scale, np.zeros_like(centre), 0.0, 1.0, 0.0)
    if len(set(labels)) < 2 or not len(lines.features):
        return model
    centre[:-1], scale[:-1] = lines.features[:, :-1].mean(axis=0), lines.features[:, :-1].std(axis=0) + 1e-3
    x, answer = (lines.features - centre) / scale, np.repeat(labels, np.diff(lines.bounds))
    # each text counts alike, and so do both labels
    share = np.repeat(1 / np.maximum(np.diff(lines.bounds), 1) / np.where(labels > 0, labels.sum(), (1 - labels).sum()), np.diff(lines.bounds)) / 2
    first = np.zeros(len(x), bool)
    first[lines.bounds[:-1][np.diff(lines.bounds) > 0]] = True
    at, mean, spread = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        good, same = marginals(x @ at[:-1], lines.bounds, at[-1])
        slope = np.append((share * (good - answer)) @ x, (share * (same - 1))[~first].sum()) + 1e-3 * at
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = model._replace(weights=at[:-1], pull=float(at[-1]))
    odds = _log_odds(_means(marginals(x @ model.weights, lines.bounds, model.pull)[0], lines))
    curve = np.array([1.0, 0.0])
    for _ in range(500):
        error = 1 / (1 + np.exp(-(curve[0] * odds + curve[1]))) - labels
        curve -= 0.3 * np.array([(error * odds).mean(), error.mean()])
    return model._replace(slope=float(max(curve[0], 1e-3)), offset=float(curve[1]))


def _scores(shared):
    """A function from texts to their quality scores."""

    def score(part: text.Texts) -> list[pa.Array]:
        model, lines = shared.value, describe_lines(part)
        good, _ = marginals(((lines.features - model.centre) / model.scale) @ model.weights, lines.bounds, model.pull)
        return [pa.array(1 / (1 + np.exp(-(model.slope * _log_odds(_means(good, lines)) + model.offset))))]

    return score


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[str], list[int]]:
    """Different texts with their labels: of each label the ``most`` ids with the least hashes.

    Ids are chosen from ``labels`` alone, so only the texts chosen leave the documents' scan.
    """
    one = lambda label: (labels.where(F.col("quality") == label).select("doc_id", "quality").distinct()
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(one(1).union(one(0))), "doc_id")
    rows = sorted({(row.text, row.quality) for row in chosen.collect()})
    return [text for text, _ in rows], [label for _, label in rows]


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str], fit_texts: int = FIT_TEXTS) -> DataFrame:
    """The columns ``keep`` of each document with ``score``, from 0 to 1, higher for better texts.

    The model learns from documents that ``labels`` (``doc_id``, ``quality``) marks 1 or 0, at
    most ``fit_texts`` of each, and scores the whole ``text`` alone. Null and empty texts have
    no good line and get the lowest score; without rows of both labels all others get 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample_labelled(docs, labels, fit_texts)))
    return text.with_columns(docs, "text", keep, _scores(model), "score double")


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learnt from; one fold in five is kept out to measure the model."""
    return labels.where(fold(F.col("doc_id"), 5) != 0)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from four of five folds of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", "text", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"))
    labels = learning_labels(spark.read.parquet(table_path(root, "labels")))
    return (score_quality(docs, labels, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
