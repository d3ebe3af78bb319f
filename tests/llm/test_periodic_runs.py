"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from aulamart.llm import periodic_runs


def _all_runs(words, least_length, repeats):
    """Every run, found by comparing the words of all places with those one period later."""
    runs = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least_length, repeats * period) and not smaller:
                runs.add((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_length, repeats", [(6, 4), (4, 2), (11, 3)])
def test_runs_of_random_words(least_length, repeats):
    pick = random.Random(7)
    for _ in range(400):
        words = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randrange(50))]
        words += words[pick.randrange(len(words) + 1):] * pick.randrange(5)
        found = periodic_runs.find_runs(np.array(words, np.uint64), least_length, repeats)
        assert [*zip(*map(np.ndarray.tolist, found))] == _all_runs(words, least_length, repeats)


def test_documents(spark, odd_texts):
    texts = [*odd_texts, "so la la la la la la end", " x\v1  2\n1 2 1 2 1 2\t1 3 ", "é ü " * 5, "a a a a a", "q w e " * 40 + "r " * 9]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[8], None), (8, texts[8], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, ["doc_id", "text", "runs"]).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert row.n_words == len(words)
        runs = [tuple(run) for run in row.runs]
        if len(words) < 1000:
            assert runs == _all_runs(words, 6, 4)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert {row.doc_id: row.collapsed for row in found}[6] == "a b c"


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
