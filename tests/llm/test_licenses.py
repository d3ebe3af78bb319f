"""Licence phrases against a plain scan, and notices with changed words."""

from __future__ import annotations

import re

from aulamart.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

GRANT = dict(reversed(licenses.NOTICES))["bsd"]


def test_finds(spark, odd_texts):
    texts = [*odd_texts, "The MIT license, not an Apache\nLicense. Under CC-BY; see gnu general public license mit license",
             "cc", "by cc", "by", "mit licenses", "Before. " + GRANT, "So: " + GRANT.replace("source and", "source code and also"),
             "Redistribution and use in source", "Before. " + GRANT]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[8]), (8, texts[8])]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = WORD.findall((texts[8 if row.doc_id is None else row.doc_id] or "").lower())
        want = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                      if words[i:i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words)
        assert sorted(zip(row.places, row.place_labels)) == want
    spans = {r.doc_id: r.spans for r in found}
    assert [s.label for s in spans[13]] == ["bsd"] and spans[13][0].first == 1 and spans[13][0].covered == 1
    assert spans[13][0].last == len(WORD.findall(GRANT))
    assert [s.label for s in spans[14]] == ["bsd"] and 0.6 <= spans[14][0].covered < 1
    assert not spans[15] and spans[16] == spans[13]


def test_fewer_words_than_a_phrase(spark):
    found = licenses.scan_licenses(spark.createDataFrame([(1, "GNU General")], "doc_id long, text string")).first()
    assert (found.n_words, found.places, found.spans) == (2, [], [])


def test_no_rows(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
