"""Join documents that share most of their runs of five words.

Candidates come from a MinHash forest. Each tree is a trie of labels, the least hashes of a
document's runs, and is kept as a sorted column: documents with a common prefix stand together.
Matched prefixes start at full length. They are shortened until pairs as similar as those found
next to each other are met often enough. Documents that share a prefix are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import links, text
from aulamart.operators.graph import connected_components
from aulamart.session import cut_lineage
from aulamart.sources.tables import table_path

RUN = 5
SIMILAR = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.999
#: Bytes of one label.
LABEL = 2
#: Runs of words compared at once between two blocks.
COLUMNS = 4096
#: Candidates whose hashed ids are few enough to be sent to all executors: 64 MB there.
SENT_IDS = 1 << 22
#: Other blocks that a task compares with its own, about.
VISITORS = 4


def recall(similar: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """How likely pairs this similar share a prefix of ``depth`` labels in some tree."""
    return 1 - (1 - similar**depth) ** trees


def matched_depth(similar: np.ndarray, pairs: np.ndarray, target: float = RECALL) -> int:
    """The longest prefix by which so many ``pairs`` of each similarity meet often enough on average."""
    depth = DEPTH
    while depth > 1 and len(similar) and np.average(recall(similar, depth), weights=pairs) < target:
        depth -= 1
    return depth


def word_runs(part: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN`` words, by text; fewer words make one run."""
    words = text.words(part)
    counts = np.diff(words.bounds)
    runs = np.maximum(counts - RUN + 1, counts > 0)
    bounds = np.concatenate(([0], np.cumsum(runs)))
    hashes = np.zeros(bounds[-1], np.uint64)
    row = np.repeat(np.arange(len(counts)), runs)
    starts = np.arange(bounds[-1]) - bounds[row] + words.bounds[row]
    for n in range(1, RUN + 1):
        own = counts[row] == n if n < RUN else counts[row] >= n
        if own.any():
            hashes[own] = text.window_hashes(words.hashes, n)[starts[own]]
    return hashes, bounds


def _sketch(part: text.Texts) -> list[pa.Array]:
    """A fingerprint of each text's runs, their number, and its labels, tree after tree."""
    runs, bounds = word_runs(part)
    filled = np.flatnonzero(np.diff(bounds))
    total = lambda x: np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)))[bounds]).view(np.int64)
    labels = np.zeros((len(bounds) - 1, TREES * DEPTH), ">u2")
    for i, factor in enumerate(text.multipliers(TREES * DEPTH + 1)[1:] if len(filled) else []):
        labels[filled, i] = text.mix(np.minimum.reduceat(runs * factor, bounds[:-1][filled])) & np.uint64(0xFFFF)
    return [pa.array(total(runs)), pa.array(total(text.mix(runs))), pa.array(np.diff(bounds)), pa.array([row.tobytes() for row in labels], pa.binary())]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many labels each set has in common with the next one in the sorted order of the first tree."""
    for batch in batches:
        if batch.num_rows > 1:
            labels = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array((labels[1:] == labels[:-1]).sum(axis=1))], ["equal"])


def _found_similarities(sets: DataFrame, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Similarities from ``similar`` on, as estimated from labels, and how many neighbours in the first tree have each."""
    in_order = sets.select("labels").repartitionByRange("labels").sortWithinPartitions("labels").mapInArrow(_neighbours, "equal bigint")
    found = in_order.where(F.col("equal") >= similar * TREES * DEPTH).groupBy("equal").count().collect()      # one row for each number of labels at most
    return np.array([row["equal"] for row in found]) / (TREES * DEPTH), np.array([row["count"] for row in found])


def similar_pairs(home: pa.RecordBatch, guests: pa.RecordBatch | None, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of texts whose sets of runs have at least this Jaccard similarity."""
    runs, rows, sizes, n = [], [], [], 0
    for batch in (home, guests) if guests is not None else (home,):
        for part in text.slices(batch.column("text")):
            own, bounds = word_runs(part)
            for a, b in zip(bounds[:-1], bounds[1:]):
                runs.append(np.unique(own[a:b]))
                sizes.append(len(runs[-1]))
                rows.append(np.full(sizes[-1], n))
                n += 1
    _, column, seen = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    row, sizes, left = np.concatenate(rows), np.array(sizes), home.num_rows
    number = np.cumsum(seen > 1) - 1                              # runs of a single text are in no common set
    shared = seen[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((left, n - left if guests is not None else n), np.float32)
    for first in range(0, int(number[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        held = np.zeros((n, min(COLUMNS, int(number[-1]) + 1 - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held[:left] @ (held[left:] if guests is not None else held).T
    other = sizes[left:] if guests is not None else sizes
    near = common / (np.add.outer(sizes[:left], other) - common) >= similar
    return np.nonzero(near if guests is not None else np.triu(near, 1))


def _compared(home: pa.RecordBatch, guests: pa.RecordBatch | None, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of a block and its guests; only one task compares the block within itself."""
    if guests is None and not home.column("within")[0].as_py():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return similar_pairs(home, guests, similar)


def _matched_prefixes(sets: DataFrame, depth: int) -> DataFrame:
    """Each set's prefix of ``depth`` labels in every tree, where another set has the same."""
    cut = [F.xxhash64(F.lit(tree), F.substring("labels", tree * DEPTH * LABEL + 1, depth * LABEL)) for tree in range(TREES)]
    prefixes = sets.select("node", F.explode(F.array(*cut)).alias("prefix"))
    shared = cut_lineage(prefixes.groupBy("prefix").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "prefixes")
    return cut_lineage(prefixes.join(shared, "prefix"), "matched-prefixes")


def _visits(matched: DataFrame) -> DataFrame:
    """Where each set is compared: ``node``, ``component`` and ``visits`` to the blocks of sets that hang together by prefixes.

    Nearly always that is one block. Sets of several blocks visit only those in which a set has one
    of their prefixes. Of two blocks that meet, either may be the host, so that all have about the
    same number of guests, and the guests of a block are dealt among several tasks.
    """
    groups = cut_lineage(connected_components(matched, "node", "first"), "candidates")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / links.BLOCK_ROWS).alias("blocks"))
    placed = cut_lineage(groups.join(sizes, "component").select("node", "component", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own"),
                                                                F.ceil(F.col("blocks") / (2 * VISITORS)).alias("parts")), "blocks")
    held = matched.select("node", "prefix").join(placed.where("parts > 1 or own > 0").select("component").distinct().join(placed, "component"), "node")
    others = held.groupBy("prefix").agg(F.collect_set("own").alias("others")).where("size(others) > 1")
    host = F.when((F.col("own") + F.col("block")) % 2 == 0, F.greatest("own", "block")).otherwise(F.least("own", "block"))
    met = (held.join(others, "prefix").select("node", "own", "parts", F.explode("others").alias("block"))
           .where((F.col("block") != F.col("own")) & (host == F.col("block"))).distinct())
    guest = F.struct("block", (F.col("own") % F.col("parts")).alias("part"), F.lit(True).alias("guest"), F.lit(False).alias("within"))
    guests = met.groupBy("node").agg(F.collect_list(guest).alias("guests"))
    home = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                       lambda part: F.struct(F.col("own").alias("block"), part.alias("part"), F.lit(False).alias("guest"), (part == 0).alias("within")))
    return placed.join(guests, "node", "left").select("node", "component", F.when(F.col("guests").isNull(), home).otherwise(F.concat(home, "guests")).alias("visits"))


def group_documents(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Links and class of every document, one row for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``digest`` (MD5 of the text), ``n_links``, the other documents at least this
    similar, ``class_id``, the least id that a document is connected with, and ``first``: the
    ``doc_id`` and ``digest`` of the document that stands for the class. Texts with equal runs are
    compared once and counted as often as they occur. Null texts and texts without words have no
    links and are classes of their own.
    """
    sketches = cut_lineage(text.with_columns(
        docs.select("doc_id", "text", F.md5("text").alias("digest")), "text", ["doc_id", "digest"],
        _sketch, "f1 bigint, f2 bigint, runs bigint, labels binary"), "sketches")
    sets = cut_lineage(
        sketches.where("runs > 0").groupBy("f1", "f2")
        .agg(F.count("*").alias("weight"), F.min(F.struct("doc_id", "digest")).alias("first"), F.min("labels").alias("labels"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")
    visits = _visits(_matched_prefixes(sets, matched_depth(*_found_similarities(sets, similar))))
    wanted = cut_lineage(visits.join(sets.select("node", "weight", "first"), "node")
                         .select("node", "weight", "component", "visits", F.col("first.doc_id").alias("id"), F.col("first.digest").alias("of")), "wanted")
    texts = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    if wanted.count() <= SENT_IDS:                                # then texts that are no candidates never move
        ids = F.broadcast(wanted.select(F.xxhash64("id", "of").alias("candidate")).distinct())
        texts = texts.join(ids, F.xxhash64("doc_id", "digest") == ids.candidate, "left_semi")
    rows = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")))
            .dropDuplicates(["id", "of"]).select("node", "weight", "component", "text", F.inline("visits")))
    found = cut_lineage(links.link_blocks(rows, ["component", "block", "part"], lambda home, guests: _compared(home, guests, similar)), "text-links")
    classes = cut_lineage(connected_components(found, "node", "least"), "classes")
    sets = (sets.select("node", "f1", "f2", "weight", "first").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    firsts = sets.groupBy("component").agg(F.min("first").alias("class"))
    sets = cut_lineage(sets.join(firsts, "component").select(
        F.col("f1").alias("s1"), F.col("f2").alias("s2"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "class"), "linked-sets")
    joined = sketches.join(sets, (F.col("f1") == F.col("s1")) & (F.col("f2") == F.col("s2")) & (F.col("runs") > 0), "left")
    return joined.select("doc_id", "digest", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         F.coalesce("class", F.struct("doc_id", "digest")).alias("first")).withColumn("class_id", F.col("first.doc_id"))


def keep_one_of_each(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the least id stays.

    Of rows that repeat both id and text, one stays. Null texts and texts without words all stay.
    """
    found = group_documents(docs, similar).where("n_links > 0").groupBy(F.col("doc_id").alias("same id"), F.col("digest").alias("same text"))
    found = cut_lineage(found.agg(F.first(~F.struct("doc_id", "digest").eqNullSafe(F.col("first"))).alias("is a copy"), F.count("*").alias("times")), "copies")
    columns = [F.col(f"`{name}`") for name in docs.columns]
    kept = (docs.select(*columns, F.md5("text").alias("text digest"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("same id")) & (F.col("text digest") == F.col("same text")), "left")
            .where(~F.coalesce("is a copy", F.lit(False))))
    if not found.where("times > 1 and not `is a copy`").isEmpty():
        alone = F.when(F.col("times") > 1, F.lit(0)).otherwise(F.monotonically_increasing_id() + 1)
        kept = kept.withColumn("single row", alone).dropDuplicates(["doc_id", "text digest", "single row"])
    return kept.select(*columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class and the number of links of every document; the one with the least id is kept."""
    found = group_documents(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", "n_links", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
