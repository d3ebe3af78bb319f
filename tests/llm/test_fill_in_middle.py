"""Rearranged texts against plain slicing of strings, and back again."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulamart.llm import fill_in_middle as fim

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "character": r"(?s)."}


def _want(key, text, unit, rate=50, suffix_first=80):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, rate", [("word", 50), ("character", 100)])
def test_documents(spark, odd_texts, unit, rate):
    texts = [*odd_texts, " ¡Ünï 漢字\n𝄞𝄞 x\t ", " a", "a ", "with <M> mark", "<P", "<", "é<é>P>"] * 4
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(None, texts[8], None, None), (8, texts[8], "kept", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, form int")
    moved = fim.move_middles(docs, ["doc_id", "text", "other", "form"], rate=rate, unit=unit)
    found = moved.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == _want(row.doc_id, row.text, unit, rate)
        assert row.back == (row.text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_places_of_characters():
    text = "aé漢𝄞b" * 3
    data = np.frombuffer(text.encode(), np.uint8)
    characters, counts = fim.Characters(data), np.arange(len(text) + 1)
    places = np.array([len(text[:n].encode()) for n in counts])
    assert characters.to_bytes(counts).tolist() == places.tolist()
    assert characters.of_bytes(places).tolist() == counts.tolist()


def test_no_rows(spark):
    assert fim.move_middles(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
