"""Find benchmark passages in documents by Wu-Manber search over words.

A window is ten consecutive words of a benchmark item, or all its words if it has fewer. The
windows of one length share a shift table: for the last two words under the search position it
holds how far no window can end. Where the shift is nought, a bucket chosen by hashes of the
last two words and the first names the windows to compare word by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.sources.tables import table_path

WINDOW = 10
#: Characters of benchmark text searched for in one pass. More text means more passes.
PASS_CHARS = 1 << 22
SHIFT_BITS = 20
#: Search positions that one cursor covers; many cursors advance together.
LANE = 256


class Windows:
    """Distinct windows of one length with their shift table, buckets and items."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        rows, owner = np.unique(windows, axis=0, return_inverse=True)
        keys = self._keys(rows.ravel(), np.arange(len(rows)) * self.length + self.length - 1)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows = keys[order], rows[order]
        place = np.empty(len(rows), np.int64)
        place[order] = np.arange(len(rows))
        pairs = np.unique(np.stack([place[owner.ravel()], items]), axis=1)
        self.items, self.item_bounds = pairs[1], np.searchsorted(pairs[0], np.arange(len(rows) + 1))
        block = min(2, self.length)
        self.shift = np.full(1 << SHIFT_BITS, self.length - block + 1, np.uint8)
        for end in range(block - 1, self.length):
            at = self._blocks(rows.ravel(), np.arange(len(rows)) * self.length + end)
            self.shift[at] = np.minimum(self.shift[at], self.length - 1 - end)

    def _last_words(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        if self.length == 1:
            return words[end]
        return text.mix(words[end] + words[end - 1] * np.uint64(3))

    def _blocks(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._last_words(words, end) >> np.uint64(64 - SHIFT_BITS)

    def _keys(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        return text.mix(self._last_words(words, end) ^ (words[end - self.length + 1] * np.uint64(5)))

    def occurrences(self, words: text.Words) -> tuple[np.ndarray, np.ndarray]:
        """Position of the last word and number of the window, for every occurrence."""
        first, last = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        lanes = np.maximum(0, -(-(last - first) // LANE))
        row = np.repeat(np.arange(len(lanes)), lanes)
        at = first[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        until = np.minimum(at + LANE, last[row])
        stops = []
        while len(at):
            shift = self.shift[self._blocks(words.hashes, at)]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]
        ends = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        keys = self._keys(words.hashes, ends)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        ends, window = np.repeat(ends, high - low), _ranges(low, high)
        same = np.ones(len(ends), bool)
        for i in range(self.length):
            same &= words.hashes[ends - i] == self.rows[window, self.length - 1 - i]
        return ends[same], window[same]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    counts = high - low
    return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)


def window_tables(texts: list[str], length: int = WINDOW) -> list[Windows]:
    """Search tables of some items, one for each window length; items count by position."""
    windows, items = defaultdict(list), defaultdict(list)
    for part in text.slices(pa.array(texts, pa.large_string())):
        found = text.words(part)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            if n := min(length, int(b - a)):
                own = np.lib.stride_tricks.sliding_window_view(found.hashes[a:b], n)
                windows[n].append(own)
                items[n].append(np.full(len(own), part.first + i))
    return [Windows(np.concatenate(windows[n]), np.concatenate(items[n])) for n in sorted(windows)]


def _passages(tables, ids):
    """A function from texts to their word counts, spans of words in windows, and item ids."""
    names = np.array(ids, object)
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])

    def search(part: text.Texts) -> list[pa.Array]:
        words, n = text.words(part), len(part.bounds) - 1
        edges, pairs = np.zeros(len(words.hashes) + 1, np.int64), [np.zeros((2, 0), np.int64)]
        for table in tables.value:
            ends, window = table.occurrences(words)
            np.add.at(edges, ends - table.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            low, high = table.item_bounds[window], table.item_bounds[window + 1]
            row = np.searchsorted(words.bounds, np.repeat(ends, high - low), "right") - 1
            pairs.append(np.stack([row, table.items[_ranges(low, high)]]))
        at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        row = np.searchsorted(words.bounds, at, "right") - 1
        opens = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(row) > 0))[:len(at)])
        closes = np.append(opens[1:], len(at))[:len(opens)] - 1
        row = row[opens]
        spans = pa.StructArray.from_arrays([pa.array(at[opens] - words.bounds[row]), pa.array(at[closes] - words.bounds[row])], fields=list(span))
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return [pa.array(np.diff(words.bounds)), text.lists(spans, np.bincount(row, minlength=n), span),
                text.lists(names[found[1]], np.bincount(found[0], minlength=n), pa.string())]

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], length: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of each document with its words inside benchmark windows.

    Adds ``n_words``, ``spans`` (first and last word of each stretch of hit words, from 0),
    ``items`` (ids of the items with occurring windows, as text) and ``n_hit``, the words hit.
    ``docs`` has a text column ``text``; ``benchmark`` has ``item_id`` and ``text``. Null and
    empty texts have no words and no hits; an item without words has no window; hits of an
    item without an id count, but name no item. Repeated documents are judged one by one.

    Benchmark text goes to the executors in parts of about ``PASS_CHARS`` characters. Each
    part is one more pass over the documents, so the benchmark may have any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    passes = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    kept, found = [name for name in keep if name not in ("n_words", "spans", "items", "n_hit")], []
    own = [f"passage {i}" for i in range(len(kept))]
    docs = docs.select(*(F.col(f"`{a}`").alias(b) for a, b in zip(kept, own)), F.col("text").alias("searched"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        tables = spark.sparkContext.broadcast(window_tables([row.text for row in part], length))
        last = i == passes - 1
        docs = text.with_columns(docs, "searched", [*own, *found, *([] if last else ["searched"])],
                                 _passages(tables, [row.item_id for row in part]),
                                 f"n_words bigint, spans{i} array<struct<first:bigint,last:bigint>>, items{i} array<string>")
        found += [f"spans{i}", f"items{i}"]
    spans = F.concat(*(f"spans{i}" for i in range(passes)))
    items = F.filter(F.array_distinct(F.concat(*(f"items{i}" for i in range(passes)))), F.isnotnull)
    hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s.first, s.last)))))
    return docs.select(*(F.col(b).alias(a) for a, b in zip(kept, own)), "n_words", spans.alias("spans"),
                       items.alias("items"), hit.cast("bigint").alias("n_hit"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items hit."""
    read = spark.read.parquet
    found = find_passages(read(table_path(root, "documents")), read(table_path(root, "benchmark")), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
