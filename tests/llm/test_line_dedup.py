"""Repeated passages against a plain search for common blocks."""

from __future__ import annotations

import random
import re

from aulamart.llm import line_dedup

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lines(text):
    found = [(i, tuple(WORD.findall(line.lower()))) for i, line in enumerate((text or "").split("\n"))]
    return [(i, words) for i, words in found if words]


def _covered(lines, earlier):
    """Lines in runs of ten words or more that some earlier document has."""
    out = set()
    for i in range(len(lines)):
        for j in range(i + 1, len(lines) + 1):
            run = [words for _, words in lines[i:j]]
            if sum(map(len, run)) >= 10 and any(run == [w for _, w in other[k:k + len(run)]] for other in earlier for k in range(len(other))):
                out |= {n for n, _ in lines[i:j]}
    return out


def test_matches_plain_search(spark, odd_texts):
    rng = random.Random(6)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(1, 14)))
    shared = [[line() for _ in range(6)] for _ in range(5)]
    texts = list(odd_texts)
    for _ in range(60):
        parts = [[line() for _ in range(3)], *rng.sample(shared, 2), ["", "###"], [line()]]
        rng.shuffle(parts)
        texts.append("\n".join(sum(parts, [])))
    texts += [texts[30], texts[30].upper(), "Yes.\nNo.\nYes.", "Yes.\nNo.\nYes."]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[31], "x"), (40, texts[40], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    order = sorted({(i is not None, i or 0, t) for i, t, _ in rows if t is not None})
    lines = [_lines(t) for _, _, t in order]
    want = {(i if known else None, t): _covered(lines[n], lines[:n]) for n, (known, i, t) in enumerate(order)}
    texts = {i: t for i, t, _ in rows}
    for row in found:
        text = texts[row.doc_id]
        assert set(row.removed) == want.get((row.doc_id, text), set())
        assert row.text == (text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in row.removed))


def test_moved_and_repeated_lines():
    a, b = [1, 2, 3, 4, 5, 6, 7, 7, 7], [5, 6, 9, 1, 2, 3, 7, 7, 7, 7]
    assert line_dedup.common_lines(a, b, [5] * 10, 10) == [0, 1, 3, 4, 5, 6, 7, 8, 9]
    assert line_dedup.common_lines(a, b, [1] * 10, 10) == []


def test_blocks_spread_over_documents_and_cut_by_others():
    rng = random.Random(9)
    for _ in range(3000):
        size = {line: rng.randrange(1, 8) for line in range(5)}
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in "ab")
        words = [size[line] for line in b]
        want = {n for i in range(len(b)) for j in range(i + 1, len(b) + 1) if sum(words[i:j]) >= 10
                and any(a[k:k + j - i] == b[i:j] for k in range(len(a))) for n in range(i, j)}
        assert set(line_dedup.common_lines(a, b, words)) == want


def test_no_rows(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
