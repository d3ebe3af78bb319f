"""Compare rows block by block and sum up the pairs found as link counts and stars.

A block is a bounded number of rows at home. The rows of other blocks that may match some of
them pass by as guests, a bounded number at a time. Pairs never leave the task: each row gets
the weight of its partners, and one link to the least row it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Rows of a block, on average.
BLOCK_ROWS = 1024
#: Bytes of guests held at once, unless a single row is longer.
GUEST_BYTES = 1 << 23

Compare = Callable[[pa.RecordBatch, pa.RecordBatch | None], tuple[np.ndarray, np.ndarray]]


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number that each of n numbers is connected with through pairs (a, b)."""
    root = np.arange(n)
    while True:
        low, lower = np.minimum(root[a], root[b]), root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(lower, ends, low)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _join(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0] if len(batches) > 1 else batches[0]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """Stretches of rows with equal keys (all columns before ``guest``) and the same role."""
    for batch in batches:
        if not batch.num_rows:
            continue
        upto = batch.schema.get_field_index("guest") + 1
        keys = [pc.fill_null(column, False) if pa.types.is_boolean(column.type) else column for column in batch.columns[:upto]]
        new = np.zeros(batch.num_rows, bool)
        new[0] = True
        for key in keys:
            codes = key.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(new)
        for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
            *key, guest = (column[int(a)].as_py() for column in keys)
            yield tuple(key), guest, batch.slice(a, b - a)


def link_blocks(rows: DataFrame, keys: list[str], compare: Compare) -> DataFrame:
    """Partial results ``(node, links, least)`` of comparing the rows of each block.

    ``rows`` has ``node`` (unique number of a row), ``weight`` (rows it stands for), ``guest``
    and what ``compare`` needs. ``keys`` name the block. ``compare(home, guests)`` returns the
    positions of linked pairs, and those within ``home`` if ``guests`` is None. A node's links
    are the sum over its rows; its stars have to be connected.
    """
    rest = [name for name in rows.columns if name not in (*keys, "guest")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, home, parts, waiting = None, None, [], []

        def matched(home: pa.RecordBatch, guests: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
            a, b = compare(home, guests)
            if len(a):
                both = [home] if guests is None else [home, guests]
                node = np.concatenate([part.column("node").to_numpy() for part in both])
                weight = np.concatenate([part.column("weight").to_numpy() for part in both])
                b = b if guests is None else b + home.num_rows
                links = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
                order = np.argsort(node)                           # the least position is the least node
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                least = node[order][local_components(len(node), place[a], place[b])][place]
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(links[found].astype(np.int64)), pa.array(least[found])],
                                                 ["node", "links", "least"])

        def flush(role: bool) -> Iterator[pa.RecordBatch]:
            """Compare what has gathered: the block with itself, or the block with some guests."""
            nonlocal home, waiting
            if not role and parts:
                home = _join(parts)
                parts.clear()
                yield from matched(home, None)
            if waiting and home is not None:
                yield from matched(home, _join(waiting))
            waiting = []

        for key, guest, part in _runs(batches):
            if key != now:
                yield from flush(False)
                now, home = key, None
            if not guest:
                parts.append(part)
                continue
            if parts:
                yield from flush(False)
            waiting.append(part)
            if sum(p.num_rows for p in waiting) >= BLOCK_ROWS or sum(p.nbytes for p in waiting) >= GUEST_BYTES:
                yield from flush(True)
        yield from flush(False)

    return (rows.select(*keys, "guest", *rest).repartition(*keys).sortWithinPartitions(*keys, "guest")
            .mapInArrow(run, "node bigint, links bigint, least bigint"))
