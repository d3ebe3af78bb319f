"""Passage search against a plain scan for every window."""

from __future__ import annotations

import random
import re

import pytest

from aulamart.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, length):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        n = min(length, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item_id)
    return len(words), len(hit), sorted(x for x in found if x is not None)


@pytest.mark.parametrize("pass_chars", [1 << 22, 400])
def test_matches_plain_scan(spark, odd_texts, monkeypatch, pass_chars):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", pass_chars)
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("the of a in cat Dog élan 42".split()) for _ in range(n))
    items = [("7", text(30)), ("10", text(14)), ("10", text(12)), (None, text(11)), ("3", "cat"), ("4", "dog of"), ("5", "Élan, in a"), ("6", ""), ("8", None)]
    docs = [*odd_texts, *(text(rng.randrange(60)) for _ in range(40)), f"so: {items[0][1].upper()}!", items[1][1], items[1][1]]
    docs = [*docs, "x y " + " ".join(_words(items[0][1])[:9]) + " z", "x y " + " ".join(_words(items[0][1])[5:15]) + " z"]
    rows = [(i, t, "kept") for i, t in enumerate(docs)]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string"),
                                        spark.createDataFrame(items, "item_id string, text string"), ["doc_id", "spans"]).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found}
    assert len(found) == len(docs)
    assert got == {i: _brute(t, items, 10) for i, t in enumerate(docs)}


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, items, ["doc_id"]).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.find_passages(one, items, ["doc_id"]).first().n_hit == 0
