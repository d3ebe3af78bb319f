"""Find near-duplicate embeddings exactly with cover trees.

Vectors of length 1 are close in angle when they are close in space. Each block of vectors
gets a cover tree: a node's children lie within half its radius of their own centres. Two trees
are walked together, and a pair of nodes is left as soon as their centres are further apart than
both radii and the distance searched for. Vectors that don't gather anywhere stay together in one
node, and two such nodes are compared by matrix products.

Blocks come from the top level of one tree for each large label: vectors gather around pivots,
and visit only those other blocks that their distance to the pivot does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.llm.links import Compare, link_blocks
from aulamart.operators.graph import connected_components
from aulamart.session import cut_lineage
from aulamart.sources.tables import table_path

SIMILAR = 0.98
#: Vectors of a block, on average. Each block travels to half of those it may match, so larger ones move less.
BLOCK_ROWS = 4096
#: Vectors handled at once.
SLICE = 1024
#: Pivots of all labels together, which every task holds.
PIVOTS = 4096
#: A node with this few vectors has no children.
LEAF = 64
#: Children after which a node whose children hold few vectors gets no more of them.
TRIED = 16
#: Added to each bound so that rounding never rules out a pair.
SLACK = 1e-7


class Node(NamedTuple):
    """A centre, the largest distance of a vector below from it, and children or vectors."""

    centre: int
    radius: float
    children: list[Node]
    vectors: np.ndarray


def unit(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers, all of one length, as rows of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)          # no square over- or underflows
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between rows of length 1."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(points: np.ndarray, members: np.ndarray, near: float) -> Node:
    """A tree over some points, split until a node is no wider than ``near``."""
    away = _apart(points[members], points[members[:1]])[:, 0]
    centre, radius, children = int(members[0]), float(away.max()), []
    if radius <= near / 2 or len(members) <= LEAF:
        return Node(centre, radius, [], members)
    rest = members[np.argsort(away, kind="stable")]
    while len(rest):
        if len(children) >= TRIED and len(members) - len(rest) < LEAF * len(children):     # they lie too far apart to rule anything out
            far = _apart(points[rest], points[rest[:1]])[:, 0]
            children.append(Node(int(rest[0]), float(far.max()), [], rest))
            break
        inside = _apart(points[rest], points[rest[:1]])[:, 0] <= radius / 2
        inside[0] = True
        children.append(cover_tree(points, rest[inside], near))
        rest = rest[~inside]
    return Node(centre, radius, children, members[:0])


def _products(a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with a product of at least ``similar``.

    Single precision finds the rows that may have any, with room for its rounding; double precision decides.
    """
    least = np.float32(similar - (a.shape[1] + 4) * 2.0 ** -23)
    small, found = b.astype(np.float32).T, [np.zeros((2, 0), np.int64)]
    for start in range(0, len(a), SLICE):
        part = a[start:start + SLICE]
        maybe = part.astype(np.float32) @ small >= least
        rows = np.flatnonzero(maybe.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(maybe[rows].any(axis=0))
            i, j = np.nonzero(part[rows] @ b[columns].T >= similar)
            found.append(np.stack([rows[i] + start, columns[j]]))
    return tuple(np.concatenate(found, axis=1))


def close_pairs(a: np.ndarray, one: Node, b: np.ndarray | None, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with a cosine of at least ``similar``, within ``a`` if ``b`` is None; ``one`` is the tree of ``a``."""
    near, same = float(np.sqrt(2 - 2 * similar)), b is None
    b = a if same else b
    found, stack = [np.zeros((2, 0), np.int64)], [(one, one if same else cover_tree(b, np.arange(len(b)), near))]
    while stack:
        left, right = stack.pop()
        if not left.children and not right.children:
            i, j = _products(a[left.vectors], b[right.vectors], similar)
            i, j = left.vectors[i], right.vectors[j]
            found.append(np.stack([i, j])[:, i < j] if left is right and same else np.stack([i, j]))
            continue
        lefts, rights = left.children or [left], right.children or [right]
        reach = np.add.outer([x.radius for x in lefts], [x.radius for x in rights]) + near + SLACK
        close = _apart(a[[x.centre for x in lefts]], b[[x.centre for x in rights]]) <= reach
        if left is right and same:
            close = np.triu(close)
        stack += [(lefts[i], rights[j]) for i, j in zip(*np.nonzero(close))]
    return tuple(np.concatenate(found, axis=1))


def comparison(similar: float) -> Compare:
    """Compares blocks by :func:`close_pairs` and keeps the tree of a block while its guests pass by."""
    block, points, tree = None, None, None

    def compare(home: pa.RecordBatch, guests: pa.RecordBatch | None) -> tuple[np.ndarray, np.ndarray]:
        nonlocal block, points, tree
        if home is not block:
            block, points = home, unit(home.column("embedding"))
            tree = cover_tree(points, np.arange(len(points)), float(np.sqrt(2 - 2 * similar)))
        return close_pairs(points, tree, guests and unit(guests.column("embedding")), similar)

    return compare


class Cells(NamedTuple):
    """Pivots of one label, the largest distance of a vector from each, and the blocks of each cell."""

    pivots: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Some vectors of every label that fills more than one block, ``PIVOTS`` in all at most by expectation."""
    sizes = vectors.groupBy("label").count()
    total = vectors.count()
    share = max(BLOCK_ROWS, 2 * total // PIVOTS)
    large = cut_lineage(sizes.where(F.col("count") > share), "labels")
    rows = vectors.join(large, "label").where(F.pmod(F.xxhash64("node"), F.lit(share)) == 0).select("label", "embedding").orderBy("node").toArrow()
    labels = rows.column("label").to_numpy()
    if not len(labels):
        return {}
    points = unit(rows.column("embedding").combine_chunks())
    return {int(label): points[labels == label] for label in np.unique(labels)}


def _cells(shared, cell_of: bool):
    """A task that finds the cell of each vector, or else the blocks that each vector visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, near = shared.value
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, whole.num_rows, SLICE)):
            labels, points = batch.column("label").to_numpy(), unit(batch.column("embedding"))
            own, away = np.zeros(len(labels), np.int64), np.full(len(labels), 2.0)
            visits = []
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                if label not in cells:
                    visits.append(np.stack([rows, np.zeros_like(rows), np.zeros_like(rows), np.zeros_like(rows)]))
                    continue
                apart = _apart(points[rows], cells[label].pivots)
                own[rows], away[rows] = apart.argmin(axis=1), apart.min(axis=1)
                if cell_of:
                    continue
                blocks = cells[label].blocks
                home = (text.mix(batch.column("node").to_numpy()[rows]) % blocks[own[rows]].astype(np.uint64)).astype(np.int64)
                i, cell = np.nonzero(apart <= cells[label].radii + near + SLACK)
                n = blocks[cell]
                block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                i, cell = np.repeat(i, n), np.repeat(cell, n)
                first = np.cumsum(blocks) - blocks
                ahead = (first[own[rows]] + home)[i] - (first[cell] + block)          # blocks in a circle: each visits the half behind it
                around = 2 * (ahead % blocks.sum())
                meets = (around < blocks.sum()) | ((around == blocks.sum()) & (ahead > 0))         # so each pair of blocks meets once
                i, cell, block = i[meets], cell[meets], block[meets]
                visits.append(np.stack([rows[i], cell, block, (cell != own[rows][i]) | (block != home[i])]))
            if cell_of:
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(own), pa.array(away)], ["label", "cell", "away"])
                continue
            row, cell, block, guest = np.concatenate(visits, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(cell), pa.array(block), pa.array(guest.astype(bool))],
                                             [*batch.schema.names, "cell", "block", "guest"])

    return run


def link_vectors(embeddings: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector, one row each.

    Two vectors are linked if their labels are equal and their cosine is at least ``similar``.
    A null label or vector, a vector of zeros, or one with null or infinite components or NaN
    has no links; neither have vectors of different lengths. Equal vectors are compared once and
    counted as often as they occur, repeated ids included.
    """
    spark = embeddings.sparkSession
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double"))))
    sound = F.coalesce((size > 0) & (size < float("inf")), F.lit(False))           # a null, NaN or infinite part spoils the sum
    own = embeddings.select("vec_id", F.when(sound, F.col("label")).alias("label"), "embedding")
    length = F.size("embedding")
    vectors = cut_lineage(
        own.where("label is not null").groupBy("label", "embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()).withColumn("length", length), "vectors")
    found = None
    near = float(np.sqrt(2 - 2 * similar))
    for row in vectors.select("length").distinct().collect():                     # nearly always one length
        part = vectors.where(F.col("length") == row.length).select("node", "weight", "label", "embedding")
        pivots = _pivots(part)
        cells = {label: Cells(points, np.full(len(points), 2.0), np.ones(len(points), np.int64)) for label, points in pivots.items()}
        if cells:
            shared = spark.sparkContext.broadcast((cells, near))
            stats = (part.where(F.col("label").isin(list(cells))).mapInArrow(_cells(shared, True), "label int, cell bigint, away double")
                     .groupBy("label", "cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect())
            for cell in stats:
                cells[cell.label].radii[cell.cell] = cell.radius
                cells[cell.label].blocks[cell.cell] = -(-cell.n // BLOCK_ROWS)
        shared = spark.sparkContext.broadcast((cells, near))
        visits = part.mapInArrow(_cells(shared, False), "node bigint, weight bigint, label int, embedding array<float>, cell bigint, block bigint, guest boolean")
        links = link_blocks(visits, ["label", "cell", "block"], comparison(similar))
        found = links if found is None else found.unionByName(links)
    if found is None:
        return own.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = cut_lineage(found, "vector-links")
    groups = cut_lineage(connected_components(found, "node", "least"), "vector-groups")
    nodes = (vectors.select("node", "label", "embedding", "weight", "first").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = cut_lineage(nodes.join(first, "component").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"), "vector-nodes")
    return (own.join(nodes, (own.label == nodes.l) & (own.embedding == nodes.e), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings; of each group the vector with the least id is kept."""
    found = link_vectors(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
