"""Tell the language of a text from its subwords.

A text is the average of the embeddings of its letter triples, which are hashed into a fixed
number of buckets, and a linear softmax over it gives the languages. Both are trained together
by stochastic gradient descent. A temperature and the score below which a prediction should be
rejected are then set on texts kept out of the training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.llm.samples import fold, sample_texts
from aulamart.sources.tables import table_path

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
#: Labelled texts that a model is fitted on at most, chosen by a hash of their content.
FIT_TEXTS = 3000
#: Share of right answers that predictions which are not rejected should reach.
ACCEPTED_RIGHT = 0.99
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Score of each language for each bucket, with the settings for calibrated scores."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(part: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter triples, ends of words included, and the bounds of each text's."""
    codes = text.WORD_BYTES[part.data].astype(np.uint32)
    filled = part.bounds[:-1] < part.bounds[1:]
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    before[part.bounds[:-1][filled]] = 0
    after[part.bounds[1:][filled] - 1] = 0
    inside = codes != 0
    triples = (before << np.uint32(16) | codes << np.uint32(8) | after)[inside]
    buckets = (triples * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return buckets, np.concatenate(([0], np.cumsum(text.count_within(inside, part.bounds))))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Train on some labelled texts; every fifth only calibrates the scores."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    answers = np.array([languages.index(label) for label in labels], np.int64)
    features = [own[a:b] for part in text.slices(pa.array(texts, pa.large_string()))
                for own, bounds in [subwords(part)] for a, b in zip(bounds[:-1], bounds[1:])]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    train = np.array([i for i, own in enumerate(features) if i % 5 and len(own)], np.int64)
    for step in range(EPOCHS * len(train)):
        i = train[rng.integers(len(train))]
        size = int(len(features[i]) ** rng.random()) + 1         # short stretches too, as texts may be short
        start = rng.integers(max(1, len(features[i]) - size + 1))
        buckets, counts = np.unique(features[i][start:start + size], return_counts=True)
        share = counts / counts.sum()
        hidden = share @ embeddings[buckets]
        error = _softmax(hidden @ weights + bias)
        error[answers[i]] -= 1
        rate = 0.5 * (1 - step / (EPOCHS * len(train)))
        change = weights @ error
        weights -= rate * np.outer(hidden, error)
        bias -= 0.1 * rate * error
        embeddings[buckets] -= rate * np.outer(share, change)
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0)
    return _calibrated(model, features[::5], answers[::5])


def _calibrated(model: LanguageModel, features: list[np.ndarray], answers: np.ndarray) -> LanguageModel:
    """Set the temperature for the likeliest answers, and the score from which enough are right."""
    known = [i for i, own in enumerate(features) if len(own)]
    if not known:
        return model
    logits = np.stack([model.table[features[i]].mean(axis=0) for i in known]) + model.bias
    right = answers[known]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    scores = _softmax(logits / temperature)
    order = np.argsort(-scores.max(axis=1), kind="stable")
    share = np.cumsum(scores.argmax(axis=1)[order] == right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(share >= ACCEPTED_RIGHT)
    return model._replace(temperature=float(temperature),
                          reject_below=float(scores.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0)


def _has_letter(part: text.Texts, i: int) -> bool:
    own = part.data[part.bounds[i]:part.bounds[i + 1]]
    return any(map(str.isalpha, own[own >= 0x80].tobytes().decode("utf-8", "ignore")))


def _predictions(shared):
    """A function from texts to their language, its score, and whether it is accepted."""

    def predict(part: text.Texts) -> list[pa.Array]:
        model = shared.value
        buckets, bounds = subwords(part)
        letter = text.WORD_BYTES[part.data] >= ord("a")
        ascii_letters = text.count_within(letter & (part.data < 0x80), part.bounds)
        known = ascii_letters > 0
        for i in np.flatnonzero(~known & (np.diff(part.bounds) > 0)):
            known[i] = _has_letter(part, i)
        known &= len(model.languages) > 0
        if not known.any():
            n = len(known)
            return [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))]
        counts = np.maximum(np.diff(bounds), 1)
        logits = np.stack([np.diff(np.concatenate(([0.0], np.cumsum(scores[buckets])))[bounds]) / counts for scores in model.table.T], axis=1)
        scores = _softmax((logits + model.bias) / model.temperature)
        best = np.where(known, scores.max(axis=1), 0.0)
        names = np.array([*model.languages, UNKNOWN], object)[np.where(known, scores.argmax(axis=1), -1)]
        return [pa.array(names, pa.string()), pa.array(best), pa.array(known & (best >= model.reject_below))]

    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str], fit_texts: int = FIT_TEXTS) -> DataFrame:
    """The columns ``keep`` of each document with ``lang_pred``, ``score`` and ``accepted``.

    The model learns from at most ``fit_texts`` rows of ``labelled`` (``text``, ``lang``) where
    neither is null, and predicts from the whole ``text`` alone. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if there is nothing to learn from.
    ``accepted`` is false where the score is too low to be relied on.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample_texts(labelled, "lang", fit_texts)))
    return text.with_columns(docs, "text", keep, _predictions(model), "lang_pred string, score double, accepted boolean")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", "text", "lang", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"))
    return identify_languages(docs, docs.where("not held_out"), ["doc_id", "held_out"])
