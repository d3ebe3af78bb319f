"""The nightly load against jobs over all extracts, and the keys of stored dimensions."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import functions as F

from aulamart.operators.dimensions import store_members
from aulamart.operators.merge import stamp_changes
from aulamart.plans import calls, refresh
from aulamart.sources.buckets import BUCKET, SLICE, BucketedTable
from aulamart.sources.schemas import RAW_SCHEMAS


def _same(got, want):
    return got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _files(base):
    return {str(path): path.stat().st_mtime_ns for path in pathlib.Path(base.removeprefix("file:")).rglob("*.parquet")}


def test_facts_follow_what_they_refer_to(spark, tmp_path, sf0001):
    for name in [*{source.raw for source in refresh.SOURCES.values()}, "countries", "sis_programs"]:
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    base = str(tmp_path / "warehouse")
    refresh.refresh(spark, str(tmp_path), base, bucket_rows=50)
    countries = spark.read.parquet(f"{sf0001}/countries.parquet").withColumn("id", F.when(F.col("iso2") == "MX", 9999).otherwise(F.col("id")).cast("bigint"))
    changed = tmp_path / "changed"
    changed.mkdir()
    for path in tmp_path.glob("*.parquet"):
        if path.name != "countries.parquet":
            os.symlink(path.resolve(), changed / path.name)
    countries.write.parquet(str(changed / "countries.parquet"))
    refresh.refresh(spark, str(changed), base)
    fact = refresh.read_table(spark, base, "call_fact")
    assert fact.filter("country_id = 9999").count() > 0 and _same(fact, calls.call_fact(spark, str(changed)))


def test_versions_move_once(spark, tmp_path):
    """New and stored versions are dealt out by bucket, and are picked, compared and written where they lie."""
    stored = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (None, 10, "c")], "id bigint, version int, note string")
    stored = stored.withColumns({stamp: F.lit("2025-01-01").cast("date") for stamp in refresh.STAMPS})
    arrived = spark.createDataFrame([(1, 9, "late"), (2, 11, "b"), (2, 12, "new"), (3, 1, "d"), (None, 11, "c")], "id bigint, version int, note string")
    table = BucketedTable.empty(arrived, 1)
    merged = stamp_changes(arrived, stored, ["id"], F.lit("2025-01-02").cast("date"), ["version"], ["version"],
                           lambda df: table.place(df, "id", 1_000_000), (BUCKET, SLICE))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    table = table.replace(merged, {0, 1}, str(tmp_path / "table"))
    rows = {(r.id, r.version, r.note, r.created_stamp.day, r.updated_stamp.day) for r in table.read(spark).collect()}
    assert rows == {(1, 10, "a", 1, 1), (2, 12, "new", 1, 2), (3, 1, "d", 2, 2), (None, 11, "c", 1, 1)} and table.rows == 4


def test_a_lead_that_left_the_catalogue_stays_out(spark, tmp_path):
    """A late older version doesn't bring it back; a newer one does, as a new row."""
    days = [("2025-01-01", "2025-01-01", "Grado"), ("2025-01-02", "2025-01-03", "Other"), ("2025-01-03", "2025-01-02", "Grado"), ("2025-01-04", "2025-01-04", "Grado")]
    empty = spark.createDataFrame([], RAW_SCHEMAS["crm_leads"])
    rows = spark.createDataFrame([(day, f"{changed}T10:00:00+00:00", line, name) for day, changed, line in days for name in ("1", None, "")],
                                 "extract_date string, modified_time string, linea_de_negocio string, id string")
    empty.unionByName(rows.withColumn("extract_date", F.to_date("extract_date")), allowMissingColumns=True).write.parquet(str(tmp_path / "crm_leads.parquet"))
    before, seen = {}, []
    for day, *_ in days:
        run = refresh._Run(spark, str(tmp_path), str(tmp_path / "warehouse"), day, 10)
        run.before = before
        before = {"load_crm_leads": run.load("load_crm_leads")}
        state = before["load_crm_leads"].state
        seen.append([(r.id, str(r.created_stamp)) for r in state.read(spark).orderBy("id").collect()])
        assert state.rows == len(seen[-1])
    assert seen == [[("", "2025-01-01"), ("", "2025-01-01"), ("1", "2025-01-01")], [], [], [("", "2025-01-04"), ("", "2025-01-04"), ("1", "2025-01-04")]]


def test_members_keep_their_keys_and_stamps(spark):
    schema = "dimension string, member string, note string"
    first = spark.createDataFrame([("a", "x", "1"), ("a", "z", "1"), ("a", "n/a", None), ("b", "x", None)], schema)
    second = spark.createDataFrame([("a", "y", "1"), ("a", "z", "2"), ("a", "n/a", None), ("a", "b", None), ("c", "q", None)], schema)
    stored = store_members(first, None, F.lit("2024-01-01").cast("date"))
    out = store_members(stored=stored, current=second, as_of=F.lit("2024-01-02").cast("date"))
    got = sorted((r.dimension, r.member, r.member_key, r.created_stamp.day, r.updated_stamp.day, r.note) for r in out.collect())
    assert got == [("a", "b", 3, 2, 2, None), ("a", "n/a", -1, 1, 1, None), ("a", "x", 1, 1, 1, "1"), ("a", "y", 4, 2, 2, "1"),
                   ("a", "z", 2, 1, 2, "2"), ("b", "x", 1, 1, 1, None), ("c", "q", 1, 2, 2, None)]
