"""Words of Arrow text columns, hashed in bulk with numpy.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z in lower case.
Every function works on the bytes of many texts at once; nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once, unless a single text is longer.
SLICE_BYTES = 1 << 22
#: Words hashed at once, which bounds memory for a text of any length.
WORD_BLOCK = 1 << 17

#: Byte to its lower-case form, or 0 for what separates words.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[0x80:] = np.arange(0x80, 0x100)
for _low, _high in ((b"0", b"9"), (b"a", b"z")):
    WORD_BYTES[_low[0]:_high[0] + 1] = np.arange(_low[0], _high[0] + 1)
WORD_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

#: The same for words that only white space separates; their bytes are numbered from 1.
SPACED_BYTES = np.arange(1, 257, dtype=np.uint16)
SPACED_BYTES[[*b" \t\n\v\f\r"]] = 0


class Texts(NamedTuple):
    """Bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts; those of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a splitmix step)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int) -> np.ndarray:
    """The first n terms of a fixed pseudo-random sequence of odd numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_FEW = multipliers(64)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive texts of a string column in slices of bounded size; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; runs begin at ``starts`` and fill ``codes``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    within = np.arange(len(codes)) - np.repeat(starts, lengths)
    factors = _FEW if (longest := int(lengths.max())) <= len(_FEW) else multipliers(longest)
    return mix(np.add.reduceat(factors[within] * codes, starts) + lengths.astype(np.uint64))


def words(texts: Texts, kind: np.ndarray = WORD_BYTES) -> Words:
    """All words of some texts; ``kind`` maps each byte to its code, or to 0 if it separates words."""
    codes = kind[texts.data]
    inside = codes != 0
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    begins = texts.bounds[:-1][texts.bounds[:-1] < len(codes)]
    new[begins] = inside[begins]
    starts = np.flatnonzero(new)
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORD_BLOCK):
        upto = starts[i + WORD_BLOCK] if i + WORD_BLOCK < len(starts) else len(codes)
        keep = inside[starts[i]:upto]
        hashes[i:i + WORD_BLOCK] = run_hashes(codes[starts[i]:upto][keep], np.flatnonzero(new[starts[i]:upto][keep]))
    return Words(hashes, starts, np.searchsorted(starts, texts.bounds))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive values."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i, factor in enumerate(multipliers(n)):
        total += hashes[i:i + len(total)] * factor
    return mix(total)


def count_within(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of each group are set."""
    return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[bounds])


def lists(values, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists of ``counts`` consecutive values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, kind))


def with_columns(df: DataFrame, column: str, keep: Sequence[str], compute: Callable[[Texts], list], schema: str) -> DataFrame:
    """The columns ``keep`` of ``df``, and those that ``compute`` makes from the texts of ``column``.

    New columns take the place of kept ones of the same name. Texts pass through Arrow in
    slices, so a task holds a few MB at a time beside a single longer text.
    """
    added = StructType.fromDDL(schema)
    keep = [name for name in keep if name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(len(keep))):
                rest = batch.slice(part.first, len(part.bounds) - 1)
                yield pa.RecordBatch.from_arrays([*rest.columns[:len(keep)], *compute(part)], [*keep, *added.names])

    columns = df.select(*(f"`{name}`" for name in keep), df[column].alias("input text"))
    return columns.mapInArrow(run, StructType([*columns.schema.fields[:-1], *added.fields]))
