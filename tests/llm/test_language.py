"""Language predictions on held-out texts and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aulamart.llm import language


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = language.languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    held = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held[1] > 100 and held[0] > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(spark, odd_texts):
    rows = [(i, t, "x") for i, t in enumerate([*odd_texts, "123 456", "—…", "жук"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    # made-up labelled texts in two "languages"
    labelled = spark.createDataFrame([(f"the cat and dog {i}", "en") for i in range(30)] + [(f"le chat est grand {i}", "fr") for i in range(30)]
                                     + [(None, "en"), ("no label", None)], "text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, labelled, ["doc_id", "score"]).collect()}
    assert [i for i in found if found[i].lang_pred == "und"] == [0, 1, 2, 3, 8, 9]
    assert all((r.score == 0) == (r.lang_pred == "und") for r in found.values())
    nothing = language.identify_languages(docs, labelled.limit(0), ["doc_id"]).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert language.identify_languages(docs.limit(0), labelled, ["doc_id"]).count() == 0
