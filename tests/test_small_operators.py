"""Worked examples of the small table operators."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulamart.operators import clean, dimensions, joins, merge, quality, windows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_renaming_and_schemas(spark):
    df = spark.createDataFrame([("7", "x")], "a string, b string")
    assert clean.rename_select(df, {"a": "id", "zz": "no"}).columns == ["id", "b"]
    assert clean.rename_select(df, {"a": "id"}, keep_rest=False).columns == ["id"]
    out = clean.conform_schema(df, StructType.fromDDL("b int, a int, c date"))
    assert _rows(out) == [(None, 7, None)]
    stamped = clean.stamp_lineage(df, "crm", F.lit("2025-01-01")).first()
    assert (stamped.processdate, stamped.sourcesystem) == ("2025-01-01", "crm")


def test_row_filters(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), ("0",), (None,)], "k string")
    assert _rows(clean.filter_allowed(df, "k", ["a", "zz"])) == [("a",)]
    assert _rows(clean.drop_invalid_keys(df, "k")) == [("a",), ("b",)]


def test_values_by_rules(spark):
    df = spark.createDataFrame([("ES", 5), ("fr", 50), (None, None)], "c string, n int")
    out = df.select(clean.recode(F.col("c"), {"es": "Spain"}, fold_case=True),
                    clean.classify(F.col("n"), [(F.col("n") < 10, "low"), (F.col("n") < 100, "mid")], "none"),
                    clean.namespace_key(F.lit("S1"), "n"))
    assert _rows(out) == [("Spain", "low", "S15"), ("fr", "mid", "S150"), (None, "none", None)]


def test_numbers_and_maxima_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "k string, v int")
    assert _rows(windows.number_within(df, ["k"], ["v"])) == [("a", 1, 1), ("a", 3, 2), ("b", 2, 1)]
    assert _rows(windows.number_within(df, ["k"], ["v"], limit=F.lit(1))) == [("a", 1, 1), ("b", 2, 1)]
    assert _rows(windows.consolidate_max(df, ["k"], ["v"])) == [("a", 3), ("b", 2)]


def test_matches_with_another_table(spark):
    df, other = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"), spark.createDataFrame([(1, 5), (1, 6)], "k int, n int")
    assert _rows(joins.new_rows(df, other, ["k"])) == [(2, "b"), (None, "c")]
    assert _rows(joins.rows_with_match(df, other, ["k"])) == [(1, "a")]
    assert _rows(joins.lookup_aggregate(df, other, "k", F.sum("n"), "total", 0)) == [(1, "a", 11), (2, "b", 0), (None, "c", 0)]
    assert joins.attach_constants(df, {"x": 1}).select("x").distinct().count() == 1


def test_update_from_lookup(spark):
    target, lookup = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), spark.createDataFrame([(1, "new")], "k int, v string")
    assert _rows(merge.update_from(target, lookup, ["k"], ["v"])) == [(1, "new"), (2, "b")]
    assert _rows(merge.update_from(target, lookup, ["k"], ["v"], keep_on_miss=False)) == [(1, "new"), (2, None)]


def test_overwritten_members_keep_their_keys(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "name string, key bigint, attr string")
    new = dimensions.scd1(old, spark.createDataFrame([("b", "z"), ("c", "w")], "name string, attr string"), "name")
    assert _rows(new) == [("a", 1, "x"), ("b", 2, "z"), ("c", 3, "w")]
