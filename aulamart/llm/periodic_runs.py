"""Find passages in which the same words come round again and again, and keep one round of each.

The places of a document are first sets of one. Neighbours in the order of its suffixes are
united by decreasing length of what they share. When two places become neighbours within a set,
and are no further apart than what they share, the words between them repeat from there on.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aulamart.llm import text

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Runs(NamedTuple):
    """Stretches of words with a smallest period, by start and then by period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _repeated(words: np.ndarray, shared: int) -> np.ndarray:
    """The places whose next ``shared`` words stand elsewhere too."""
    grams = text.window_hashes(words, shared)
    order = np.argsort(grams, kind="stable")
    same = np.diff(grams[order]) == 0
    return np.sort(order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]])


def _neighbours(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places that are neighbours in suffix order, and how many words they share.

    Only pairs that share at least ``shared`` words are returned, longest first. Suffixes are
    ranked by 1, 2, 4, ... words. Only repeated places and the words up to their first difference
    take part, so a text that repeats nothing costs one pass.
    """
    places = _repeated(words, shared)
    near = np.zeros(len(words) + shared + 1, bool)
    for i in range(shared + 1):
        near[places + i] = True
    kept = np.flatnonzero(near[:len(words)])
    at = np.searchsorted(kept, places)
    ranks = [np.unique(words[kept], return_inverse=True)[1].astype(np.int32)]
    while len(np.unique(ranks[-1][at])) < len(at):
        last, reach = ranks[-1].astype(np.int64), 1 << len(ranks) - 1
        after = np.zeros(len(last), np.int64)
        after[:max(len(last) - reach, 0)] = last[reach:] + 1
        ranks.append(np.unique(last * (len(last) + 1) + after, return_inverse=True)[1].astype(np.int32))
    order = at[np.argsort(ranks[-1][at], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < len(kept)
        same = inside.copy()
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        for part in (a, b, common):
            part[same] += 1 << level
    pairs = np.flatnonzero(common >= shared)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]
    return kept[order[pairs]], kept[order[pairs + 1]], common[pairs]


def _seeds(pairs: tuple[np.ndarray, np.ndarray, np.ndarray], least_length: int, repeats: int) -> np.ndarray:
    """First place, period and shared words of every pair that a union makes neighbours, if close enough."""
    above, members, seeds = {}, {}, []

    def root(place: int) -> int:
        top = place
        while (up := above.get(top, top)) != top:
            top = up
        while place != top:
            above[place], place = top, above[place]
        return top

    for a, b, common in zip(*(part.tolist() for part in pairs)):
        a, b = root(a), root(b)
        few, many = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        above[a], members[b] = b, many
        furthest, before = common // (repeats - 1), None
        for i, place in enumerate(few):
            at = bisect_left(many, place)
            if at and many[at - 1] != before and (apart := place - many[at - 1]) <= furthest and apart + common >= least_length:
                seeds.append((many[at - 1], apart, common))
            if at < len(many) and (i + 1 == len(few) or few[i + 1] > many[at]) and (apart := many[at] - place) <= furthest and apart + common >= least_length:
                seeds.append((place, apart, common))
            many.insert(at, place)
            before = place
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, least_length: int, repeats: int) -> Runs:
    """All runs of a sequence of hashed words.

    A run has at least ``least_length`` words and ``repeats`` (2 or more) times its smallest
    period, and no neighbouring word continues it.
    """
    shared = min(max(least_length - period, (repeats - 1) * period) for period in range(1, max(least_length, 1) + 1))
    start, period, common = _seeds(_neighbours(words, shared), least_length, repeats).T
    opens = (start == 0) | (words[start - 1] != words[start - 1 + period])
    start, period, length = start[opens], period[opens], (common + period)[opens]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _collapser(least_length: int, repeats: int):
    """A function from texts to their word counts, runs, and what is left with one round of each run."""

    def collapse(part: text.Texts) -> list[pa.Array]:
        words, n = text.words(part, text.SPACED_BYTES), len(part.bounds) - 1
        row = np.repeat(np.arange(n), np.diff(words.bounds))
        runs = find_runs(text.mix(words.hashes + text.multipliers(n)[row]), least_length, repeats)   # no word equals one of another text
        edges = np.zeros(len(row) + 1, np.int64)
        np.add.at(edges, runs.start + runs.period, 1)
        np.add.at(edges, runs.start + runs.length, -1)
        kept = np.cumsum(edges[:-1]) == 0
        of = row[runs.start]
        found = pa.StructArray.from_arrays([pa.array(runs.start - words.bounds[of]), pa.array(runs.length), pa.array(runs.period)], fields=list(RUN))
        return [pa.array(np.diff(words.bounds)), text.lists(found, np.bincount(of, minlength=n), RUN), _joined(part, words, row, kept)]

    return collapse


def _joined(part: text.Texts, words: text.Words, row: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    inside = text.SPACED_BYTES[part.data] != 0
    turns = np.zeros(len(part.data), np.int8)
    turns[words.starts] = np.diff(kept, prepend=False) * np.where(kept, 1, -1)
    left = np.flatnonzero(kept)
    left = left[:-1][row[left[1:]] == row[left[:-1]]]                       # another kept word of the text follows
    gaps = np.flatnonzero(~inside)
    gaps = gaps[np.searchsorted(gaps, words.starts[left])]
    inside &= np.cumsum(turns, dtype=np.int8) > 0
    data = part.data.copy()
    data[gaps], inside[gaps] = ord(" "), True
    bounds = np.concatenate(([0], np.cumsum(inside)))[part.bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[inside])).cast(pa.string())


def collapse_runs(docs: DataFrame, keep: list[str], least_length: int = 6, repeats: int = 4) -> DataFrame:
    """The columns ``keep`` of each document with its runs, and its ``text`` with one round of each run.

    Adds ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words from 0, by start and
    period) and ``collapsed``, the words left with one space between them. Words are what white
    space separates. Null and empty texts have no words, no runs and an empty result. Repeated
    documents are handled one by one. A task holds one text and its ranks, about 40 bytes a word.
    """
    return text.with_columns(docs, "text", keep, _collapser(least_length, repeats),
                             "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
