"""All stages over the small tables, and each over odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = corpus_pipeline.run(spark, root)
    n, distinct, exact = found.agg(F.count("*"), F.countDistinct("doc_id"), F.min("exact")).first()
    assert 400 < n == distinct < 1000 and exact


def test_stages_keep_columns_and_odd_rows(spark, data_dir, odd_texts):
    root = os.path.join(data_dir, "sf0.001")
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "a b c", None, None, None, None)],
                                 "doc_id long, text string, score string, n_chars int, spans int, removed int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, root)
            assert kept.columns == docs.columns, name
            assert kept.count() <= given.count()
    assert corpus_pipeline.token_ids(spark, docs, root).where("exact").count() == docs.count()
