"""Near-duplicate documents against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulamart.llm import links, ngram_join

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, len(words) > 0))}


def _documents(odd_texts):
    rng = random.Random(8)
    text = lambda n: [str(rng.randrange(500)) for _ in range(n)]
    texts = list(odd_texts)
    for base in (text(90), text(60), text(150)):
        for _ in range(25):                                       # near copies with a few words changed
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [" ".join(text(40)) for _ in range(20)] + ["One, two", "one two", "three"]
    texts += [texts[20]] * 5
    return [(i * 3 % 997, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1024, 10])
def test_matches_all_pairs(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(links, "BLOCK_ROWS", block)
    rows = [*_documents(odd_texts), (5, None, "x"), (None, "three", "x")]
    found = ngram_join.group_documents(spark.createDataFrame(rows, "doc_id long, text string, n_links string")).collect()
    sets = [_runs(t) for _, t, _ in rows]
    near = np.array([[bool(a and b) and len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets])
    np.fill_diagonal(near, False)
    root = links.local_components(len(rows), *np.nonzero(near))
    key = lambda i: (rows[i][0] is not None, rows[i][0] or 0)     # null comes first
    want = sorted(((rows[i][0], int(near[i].sum()), rows[min(np.flatnonzero(root == root[i]), key=key)][0]) for i in range(len(rows))), key=str)
    assert sorted(((r.doc_id, r.n_links, r.class_id) for r in found), key=str) == want


def test_one_of_each_stays(spark, odd_texts):
    rows = _documents(odd_texts)
    docs = spark.createDataFrame([*rows, rows[20], rows[20], rows[0], rows[1]], "doc_id long, text string, copy string")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = ngram_join.group_documents(docs)
    classes = {r.class_id for r in found.where("n_links > 0").collect()}
    alone = [r.doc_id for r in found.where("n_links = 0").collect()]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*classes, *alone])


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.group_documents(docs).count() == 0 and ngram_join.keep_one_of_each(docs).count() == 0


def test_prefixes_shorten_until_recall_is_met():
    assert [ngram_join.matched_depth(np.array(similar), np.ones(len(similar))) for similar in ([0.8], [1.0], [0.1], [0.9, 0.9, 0.8], [])] == [4, 8, 1, 5, 8]


def test_labels_tell_how_similar_neighbours_are(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        base = [str(rng.randrange(10**6)) for _ in range(200)]
        texts += [" ".join(base), " ".join([*base[:188], *(str(rng.randrange(10**6)) for _ in range(12))])]
    sketches = ngram_join.text.with_columns(spark.createDataFrame([(t,) for t in texts], "text string"), "text", [], ngram_join._sketch,
                                            "f1 bigint, f2 bigint, runs bigint, labels binary")
    found, pairs = ngram_join._found_similarities(sketches, 0.8)
    assert pairs.sum() > 150 and abs(np.average(found, weights=pairs) - 184 / 208) < 0.02


def test_tasks_share_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_ROWS", 10)
    matched = spark.range(400).selectExpr("id as node", "explode(array(1, 2 + id % 3)) as prefix", "0L as first")
    visits = ngram_join._visits(matched).select("node", F.inline("visits"))
    sizes = [row["count"] for row in visits.groupBy("block", "part").count().collect()]
    assert max(sizes) <= 3 * np.median(sizes)
    home = visits.where("within").selectExpr("node", "block as home")
    met = visits.where("guest").join(home, "node").select(F.least("home", "block"), F.greatest("home", "block"), "node")
    blocks = home.select("home").distinct().count()
    assert home.count() == 400 and met.drop("node").distinct().count() == blocks * (blocks - 1) / 2
