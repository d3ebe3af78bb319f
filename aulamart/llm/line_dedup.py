"""Delete passages that an earlier document already has, line by line.

A run of lines with at least ten words is rare enough to tell that documents overlap. Each such
run leads from every later document to the first one that has it, so a passage that very many
documents share makes one pair for each of them, not one for every two. The lines of a pair are
aligned by patience diff, and the common blocks go from the later document.

Runs are as short as ten words allow, seen from their first or from their last line. Any longer
common block is covered by such runs, so it goes whole, even if no single earlier document has all of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.session import cut_lineage
from aulamart.sources.tables import table_path

#: Words of the smallest block that is deleted.
BLOCK_WORDS = 10


def _line_runs(part: text.Texts) -> list[pa.Array]:
    """Of every line with words: its number, a hash and count of its words; and hashes of the shortest rare runs."""
    starts = np.union1d(part.bounds[:-1], np.flatnonzero(part.data == ord("\n")) + 1)
    starts = starts[starts < len(part.data)]
    row = np.searchsorted(part.bounds, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, part.bounds)[row]
    found = text.words(part)
    first = np.searchsorted(found.starts, starts)
    words = np.diff(np.append(first, len(found.starts)))
    row, number, first, words = (x[words > 0] for x in (row, number, first, words))
    place = np.arange(len(found.hashes)) - np.repeat(first, words)
    hashes = np.add.reduceat(text.mix(found.hashes + text.mix(place)), first) if len(first) else np.zeros(0, np.uint64)
    before = np.concatenate(([0], np.cumsum(words)))
    bounds = np.searchsorted(row, np.arange(len(part.bounds)))
    lines = np.arange(len(row))
    upto = np.searchsorted(before, before[:-1] + BLOCK_WORDS)      # the run from each line ends here
    since = np.searchsorted(before, before[1:] - BLOCK_WORDS, "right") - 1      # and the run up to each line starts here
    forward = upto <= bounds[row + 1]
    backward = since >= bounds[row]
    backward[backward] = upto[since[backward]] != lines[backward] + 1           # the others are runs from their first line
    first, last = np.concatenate([lines[forward], since[backward]]), np.concatenate([upto[forward], lines[backward] + 1])
    runs = np.zeros(len(first), np.uint64)
    for i in range(BLOCK_WORDS):
        inside = np.flatnonzero(first + i < last)
        runs[inside] = text.mix(runs[inside] * np.uint64(3) + hashes[first[inside] + i])
    counts, order = np.diff(bounds), np.argsort(row[first], kind="stable")
    return [text.lists(number, counts, pa.int32()), text.lists(hashes.view(np.int64), counts, pa.int64()), text.lists(words, counts, pa.int32()),
            text.lists(runs[order].view(np.int64), np.bincount(row[first], minlength=len(counts)), pa.int64())]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of some pairs, sorted by their first numbers, whose second numbers rise too."""
    tops, piles, back = [], [], []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [j], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(pairs[n])
        n = back[n]
    return chain[::-1]


def patience_pairs(a: list[int], b: list[int], free: list[bool]) -> list[tuple[int, int]]:
    """Align ``b`` with ``a``: lines that are unique in both lead, and equal neighbours follow.

    Only lines of ``b`` that are ``free`` take part.
    """
    in_a, in_b = Counter(a), Counter(line for line, open_ in zip(b, free) if open_)
    at = {line: i for i, line in enumerate(a) if in_a[line] == 1 and in_b[line] == 1}
    chain = _rising(sorted((at[line], j) for j, line in enumerate(b) if free[j] and line in at))
    pairs, low = [], (-1, -1)
    for n, (i, j) in enumerate(chain):
        if j <= low[1]:
            continue                                              # the block before has reached this line
        start = 1
        while i - start > low[0] and j - start > low[1] and free[j - start] and a[i - start] == b[j - start]:
            start += 1
        end = 1
        while i + end < len(a) and j + end < len(b) and free[j + end] and a[i + end] == b[j + end]:
            end += 1
        pairs += [(i + k, j + k) for k in range(1 - start, end)]
        low = (i + end - 1, j + end - 1)
    return pairs


def shortest_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """The shortest runs of lines with ``least`` words from each line and up to each line, as start and end."""
    runs, start, total = set(), 0, 0
    for end, count in enumerate(words, 1):
        total += count
        while total - words[start] >= least:
            if total - count < least:                             # no earlier end would do for this line
                runs.add((start, end))
            total -= words[start]
            start += 1
        if total >= least:
            runs.add((start, end))
    return sorted(runs)


def common_lines(a: list[int], b: list[int], words: list[int], least: int = BLOCK_WORDS) -> list[int]:
    """Positions of ``b`` in blocks that ``a`` has too and that hold at least ``least`` words.

    What one alignment leaves over is aligned again, so moved passages are found as well. Lines
    that are never unique are compared next, each with the places of the first one in ``a``. A common
    block that others have cut up is completed at last.
    """
    free, found = [True] * len(b), []

    def take(pairs: list[tuple[int, int]]) -> None:
        start = 0
        for n in range(1, len(pairs) + 1):
            if n == len(pairs) or pairs[n] != (pairs[n - 1][0] + 1, pairs[n - 1][1] + 1):
                block = [j for _, j in pairs[start:n]]
                if sum(words[j] for j in block) >= least:
                    found.extend(block)
                for j in block:
                    free[j] = False
                start = n

    while pairs := patience_pairs(a, b, free):
        take(pairs)
    places, j = {}, 0
    for i, line in enumerate(a):
        places.setdefault(line, i)
    while j < len(b):
        end = j
        if free[j] and b[j] in places:
            i = places[b[j]]
            while end < len(b) and free[end] and i + end - j < len(a) and a[i + end - j] == b[end]:
                end += 1
            take([(i + k, j + k) for k in range(end - j)])
        j = max(end, j + 1)
    gone = set(found)
    cut = [run for run in shortest_runs(words, least) if not gone.issuperset(range(*run)) and all(line in places for line in b[slice(*run)])]
    blocks = {size: set(zip(*(a[k:] for k in range(size)))) for size in {end - start for start, end in cut}}
    for start, end in cut:
        if tuple(b[start:end]) in blocks[end - start]:
            gone.update(range(start, end))
    return sorted(gone)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            earlier, later, words, numbers = (rows.column(name).to_pylist() for name in ("earlier", "hashes", "words", "numbers"))
            removed = [[own[j] for j in common_lines(a, b, size)] for a, b, size, own in zip(earlier, later, words, numbers)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("digest"), pa.array(removed, pa.list_(pa.int32()))],
                                             ["doc_id", "digest", "removed"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that an earlier document has: ``doc_id``, ``digest`` (MD5 of the text) and ``removed``, line numbers from 0.

    Documents are ordered by ``doc_id``, null first, and then by digest. Only documents with such
    lines have a row. Lines are equal if their words are; a line without words is never removed.
    Rows that repeat both id and text are one document.
    """
    keys = ["doc_id", "digest"]
    keyed = docs.select("doc_id", "text", F.md5("text").alias("digest")).where("text is not null")
    lines = cut_lineage(text.with_columns(keyed, "text", keys, _line_runs, "numbers array<int>, hashes array<bigint>, words array<int>, runs array<bigint>")
                        .where("size(runs) > 0"), "lines")
    runs = lines.select(F.struct(*keys).alias("document"), F.explode(F.array_distinct("runs")).alias("run"))
    first = cut_lineage(runs.groupBy("run").agg(F.min("document").alias("first"), F.max("document").alias("last")).where("first < last").drop("last"), "runs")
    pairs = cut_lineage(runs.join(first, "run").where("first < document")
                        .select("document.*", F.col("first.doc_id").alias("id"), F.col("first.digest").alias("of")).distinct(), "overlaps")
    earlier = lines.select(F.col("doc_id").alias("first_id"), F.col("digest").alias("first_of"), F.col("hashes").alias("earlier")).dropDuplicates(["first_id", "first_of"])
    same = lambda a, b, c, d: F.col(a).eqNullSafe(F.col(b)) & (F.col(c) == F.col(d))
    earlier = cut_lineage(earlier.join(pairs.select("id", "of").distinct(), same("first_id", "id", "first_of", "of"), "left_semi"), "earlier")
    later = lines.dropDuplicates(keys).select(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_of"), "numbers", "hashes", "words")
    rows = pairs.join(earlier, same("id", "first_id", "of", "first_of")).select(*keys, "earlier")
    rows = cut_lineage(rows, "pairs").join(later, same("doc_id", "own_id", "digest", "own_of")).select(*keys, "earlier", "hashes", "words", "numbers")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string, removed array<int>"
    return (rows.mapInArrow(_align, schema).where("size(removed) > 0")
            .groupBy(*keys).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, removed: str = "removed") -> DataFrame:
    """``docs`` without the lines that earlier documents have; column ``removed`` tells their numbers."""
    found = cut_lineage(repeated_lines(docs), "removed").select(F.col("doc_id").alias("same id"), F.col("digest").alias("same text"), F.col("removed").alias("removed lines"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed lines", i))
    columns = [F.when(F.col("removed lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if name == "text" else F.col(f"`{name}`")
               for name in docs.columns if name != removed]
    return (docs.join(found, docs["doc_id"].eqNullSafe(F.col("same id")) & (F.md5("text") == F.col("same text")), "left")
            .select(*columns, F.coalesce("removed lines", F.array().cast("array<int>")).alias(removed)))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without repeated passages, and how many of its lines went."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "text", F.size("removed").cast("bigint").alias("n_removed"), "removed")
