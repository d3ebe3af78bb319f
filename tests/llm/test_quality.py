"""Quality scores on held-out texts, the field against enumeration, and odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from aulamart.llm import quality


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = quality.quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality"), "doc_id")
    held = found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert held[1] > 50 and held[0] > 0.95


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    bounds = np.array([0, 4, 4, 9, 10])
    evidence, pull = rng.normal(0, 2, 10), 0.8
    good, same = quality.marginals(evidence, bounds, pull)
    for a, b in zip(bounds[:-1], bounds[1:]):
        ways = np.array(list(itertools.product([0, 1], repeat=b - a))).reshape(2 ** (b - a), b - a)
        weight = np.exp(ways @ evidence[a:b] + pull * (ways[:, 1:] == ways[:, :-1]).sum(axis=1))
        assert np.allclose(good[a:b], (weight @ ways) / weight.sum())
        assert np.allclose(same[a + 1:b], weight @ (ways[:, 1:] == ways[:, :-1]) / weight.sum())


def test_odd_texts(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, score string")
    # made-up labels on made-up texts
    texts = [(i, f"A calm line about day {i}.\nAnd one more.") if i % 2 else (i, f"%%% BUY {i}!! ###\n$$$ $$$") for i in range(40)]
    more = docs.select("doc_id", "text").where("false").union(spark.createDataFrame(texts, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score_quality(more.union(docs.select(F.col("doc_id") + 100, "text")), labels, ["doc_id"]).collect()}
    assert len(found) == 40 + len(odd_texts) and all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in range(1, 40, 2)) > 0.5 > max(found[i] for i in range(0, 40, 2))
    assert found[100] == found[101] == min(found.values())
    assert quality.score_quality(docs, labels.where("false"), ["doc_id", "score"]).count() == len(odd_texts)
    assert quality.score_quality(docs.where("false"), labels, ["doc_id"]).count() == 0
