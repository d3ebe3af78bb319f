"""Versioned table writes and the resumable incremental call load."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from aulamart.plans import calls
from aulamart.sources.tables import read_raw, replace_table


def test_replace_switches_in_one_step(spark):
    base = tempfile.mkdtemp(prefix="aulamart-table-")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    replace_table(spark, a, "t_replace", base)
    assert spark.table("t_replace").count() == 2
    b = spark.table("t_replace").withColumn("v", F.upper("v"))
    replace_table(spark, b, "t_replace", base)
    assert sorted(r.v for r in spark.table("t_replace").collect()) == ["A", "B"]


def test_incremental_load_resumes_from_its_mark(spark, sf001):
    base = tempfile.mkdtemp(prefix="aulamart-calls-")
    raw = read_raw(spark, sf001, "call_log")
    calls.load_calls_incremental(spark, raw.filter(F.col("extract_date") <= "2024-03-31"), "t_calls", base)
    calls.load_calls_incremental(spark, raw.filter(F.col("extract_date") <= "2024-11-30"), "t_calls", base)
    calls.load_calls_incremental(spark, raw, "t_calls", base)
    calls.load_calls_incremental(spark, raw, "t_calls", base)
    got = spark.table("t_calls").select(*calls.CALL_COLUMNS)
    want = calls.load_calls(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_run_load_twice_changes_no_stamps(spark, sf001):
    from aulamart.plans.loads import run_load
    base = tempfile.mkdtemp(prefix="aulamart-loads-")
    dups = run_load(spark, sf001, "silver_enrollments", base, "2025-01-01")
    assert dups.count() == 0
    first = spark.table("silver_enrollments").collect()
    run_load(spark, sf001, "silver_enrollments", base, "2025-01-02")
    second = spark.table("silver_enrollments")
    assert second.filter(F.col("updated_stamp") == "2025-01-02").count() == 0
    assert second.count() == len(first)


def test_full_refresh_replaces(spark, sf001):
    from aulamart.plans.loads import run_load
    base = tempfile.mkdtemp(prefix="aulamart-loads-")
    run_load(spark, sf001, "silver_budget", base, "2025-01-01")
    run_load(spark, sf001, "silver_budget", base, "2025-01-02")
    assert spark.table("silver_budget").count() == budget_rows(spark, sf001)


def budget_rows(spark, root):
    from aulamart.plans.budget import load_budget
    return load_budget(spark, root).count()


def test_replacement_brings_its_columns_and_partitions(spark):
    base = tempfile.mkdtemp(prefix="aulamart-table-")
    replace_table(spark, spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "k int, month string"), "t_wide", base, ("month",))
    assert sorted(tuple(r) for r in spark.table("t_wide").collect()) == [(1, "2024-01"), (2, "2024-02")]
    replace_table(spark, spark.createDataFrame([(3, "2024-02", 0.5)], "k int, month string, extra double"), "t_wide", base, ("month",))
    assert [tuple(r) for r in spark.table("t_wide").select("k", "month", "extra").collect()] == [(3, "2024-02", 0.5)]


def test_incremental_load_adds_gained_columns(spark, sf0001):
    base = tempfile.mkdtemp(prefix="aulamart-calls-")
    raw = read_raw(spark, sf0001, "call_log")
    calls.load_calls_incremental(spark, raw.filter(F.col("extract_date") <= "2024-11-30"), "t_gained", base)
    calls.load_calls_incremental(spark, raw.withColumn("queue", F.lit("q1")), "t_gained", base)
    found = spark.table("t_gained").groupBy("queue").count().collect()
    assert {r.queue for r in found} == {None, "q1"}
