"""Move the middle of texts to their end, so that a model learns to fill gaps.

Texts are cut as bytes, and spans are told in characters. Only characters of more than one byte
are recorded, each by its place and its bytes beyond the first. A binary search among them turns
bytes into characters and back; between them, and in plain ASCII, the two differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulamart.llm import text
from aulamart.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Characters:
    """Conversion between byte and character places of some texts, by an index of the exceptions."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))))
        self.characters = self.bytes - self.excess[:-1]

    def of_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte place, itself the start of one."""
        return cuts - self.excess[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Where the character of each number begins."""
        return cuts + self.excess[np.searchsorted(self.characters, cuts)]


def _units(part: text.Texts, characters: Characters, unit: str):
    """The number of units of each text, and a function from texts and unit counts to byte places."""
    if unit == "character":
        starts = characters.of_bytes(part.bounds)
        return np.diff(starts), lambda counts: characters.to_bytes(starts[:-1] + counts)
    spaced = text.SPACED_BYTES[part.data] == 0
    ends = np.zeros(len(part.data) + 1, bool)                      # a unit ends after a word, and with its text
    ends[1:-1] = ~spaced[:-1] & spaced[1:]
    ends[part.bounds[1:][np.diff(part.bounds) > 0]] = True
    ends = np.flatnonzero(ends)
    first = np.searchsorted(ends, part.bounds, "right")
    return np.diff(first), lambda counts: np.where(counts > 0, np.append(0, ends)[first[:-1] + counts], part.bounds[:-1])


def _arrange(part: text.Texts, draws: np.ndarray, rate: int, suffix_first: int, unit: str) -> list[pa.Array]:
    """The columns of ``SCHEMA`` for some texts, by four random numbers each."""
    characters, data = Characters(part.data), part.data.tobytes()
    n, place = _units(part, characters, unit)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    bounds = np.stack([part.bounds[:-1], place(cuts[:, 0]), place(cuts[:, 1]), part.bounds[1:]], axis=1)
    lengths = np.diff(characters.of_bytes(bounds), axis=1)
    chosen, suffix_first = draws[:, 2] % 100 < rate, draws[:, 3] % 100 < suffix_first
    marks, forms, outputs = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)], [], []
    for (start, one, two, end), cut, spm in zip(bounds.tolist(), chosen.tolist(), suffix_first.tolist()):
        whole = data[start:end]
        if not cut or not whole or any(mark in whole for mark in marks):
            forms.append("plain")
            outputs.append(whole)
            continue
        prefix, suffix = marks[0] + data[start:one], marks[1] + data[two:end]
        forms.append("spm" if spm else "psm")
        outputs.append(b"".join([*([suffix, prefix] if spm else [prefix, suffix]), marks[2], data[one:two]]))
    plain = np.array([form == "plain" for form in forms], bool)
    return [pa.array(n), pa.array(forms, pa.string()), pa.array(lengths[:, 0], mask=plain), pa.array(lengths[:, 1], mask=plain),
            pa.array(outputs, pa.binary()).cast(pa.string())]


def move_middles(docs: DataFrame, keep: list[str], key: str = "doc_id", seed: int = 42, rate: int = 50,
                 suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """The columns ``keep`` of each document with its ``text`` rearranged for filling in the middle.

    Each text is cut at two random places into prefix, middle and suffix. ``rate`` of 100 texts
    are rearranged, and of these ``suffix_first`` of 100 begin with the suffix (``form`` "spm",
    else "psm"). A text that is empty or holds one of the marks stays as it is ("plain"); so
    ``restored`` always gives the text back. ``unit`` is "word" (with the white space before it) or
    "character". Adds ``n_units``, ``form``, the characters of prefix and middle, and ``output``.

    The draws depend on ``seed`` and the column ``key`` alone, so a repeated task gives the same
    rows. Rows with equal keys get equal draws. A null text reads as empty, a null key as an
    empty one. Kept columns of the same names are replaced.
    """
    added = StructType.fromDDL(SCHEMA)
    keep = [name for name in keep if name not in added.names]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint").alias(f"draw {at}") for at in (1, 9, 17, 25)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = np.stack([column.to_numpy() for column in batch.columns[len(keep):-1]], axis=1)
            for part in text.slices(batch.columns[-1]):
                n = len(part.bounds) - 1
                made = _arrange(part, drawn[part.first:part.first + n], rate, suffix_first, unit)
                yield pa.RecordBatch.from_arrays([*batch.slice(part.first, n).columns[:len(keep)], *made], [*keep, *added.names])

    columns = docs.select(*(f"`{name}`" for name in keep), *draws, docs["text"].alias("input text"))
    return columns.mapInArrow(run, StructType([*columns.schema.fields[:len(keep)], *added.fields]))


def restored(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how it was cut and arranged, and digests of the output and of the text rebuilt from it."""
    moved = move_middles(spark.read.parquet(table_path(root, "documents")), ["doc_id"])
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
