"""SIS loads against reference SQL, fee buckets, and the replay jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.plans import sis
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (sis.load_sis_programs, sis.PROGRAMS_SQL),
    (sis.load_sis_enrollments, sis.ENROLLMENTS_SQL),
    (sis.fee_bucket_sums, sis.FEE_BUCKET_SUMS_SQL),
    (sis.load_sis_students, sis.STUDENTS_SQL),
    (sis.load_sis_receipts, sis.RECEIPTS_SQL),
    (sis.insert_missing_students, sis.INSERT_MISSING_STUDENTS_SQL),
    (sis.duplicate_receipt_keys, sis.DUPLICATE_RECEIPT_KEYS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_fee_buckets_worked_example(spark):
    fees = [("Matrícula", "200"), ("Docencia", "1000"), ("Beca", "-100"), ("Seguro", "30,00"),
            ("Seguro", None), ("Otro", "n/a")]
    df = spark.createDataFrame([("S2", fees), ("S1", fees), ("S2", []), ("S2", None)],
                               "tenant string, fees array<struct<fee_title:string, fee_amount:string>>")
    b = sis.fee_buckets(F.col("fees"), first_line_tenant=F.col("tenant") == "S1")
    rows = df.select("tenant", *[v.alias(k) for k, v in b.items()]).collect()
    s2, s1, empty, null = rows
    assert [str(x) for x in (s2.fee, s2.tuition, s2.discounts, s2.total, s2.remainder)] == \
        ["200.00", "1000.00", "-100.00", "1130.00", "30.00"]
    assert (str(s1.fee), str(s1.tuition)) == ("200.00", "1000.00")
    assert all(getattr(empty, k) is None for k in ("fee", "tuition", "discounts", "total", "remainder"))
    assert null.total is None


def test_change_stamps_replay_matches_merge_loop(spark, sf0001):
    """The window replay equals applying each extract in order with the change-only merge."""
    from aulamart.operators.windows import pick_per_key
    from aulamart.session import cut_lineage
    from aulamart.sources.tables import read_raw
    raw = read_raw(spark, sf0001, "sis_enrollments")
    dates = [r[0] for r in raw.select("extract_date").distinct().orderBy("extract_date").collect()][:15]
    state = None
    stamps = None
    for d in dates:
        batch = sis.enrollments_values(pick_per_key(raw.filter(F.col("extract_date") == d),
                                                    ["tenant", "enroll_id"], ["updated_at"]))
        if state is None:
            state = batch.withColumn("created_stamp", F.lit(d)).withColumn("updated_stamp", F.lit(d))
        else:
            state = sis.merge_enrollments(state, batch, F.lit(d))
        state = cut_lineage(state)
        seen = state.select("tenant", "enroll_id", "updated_stamp")
        stamps = seen if stamps is None else cut_lineage(stamps.unionByName(seen).distinct())
    changes = stamps.groupBy("tenant", "enroll_id").agg(F.count(F.lit(1)).cast("int").alias("changes"))
    cols = ["tenant", "enroll_id", "enroll_status", "fee", "tuition", "total", "created_stamp", "updated_stamp",
            "changes"]
    loop = state.join(changes, ["tenant", "enroll_id"]).select(*cols)
    replay = sis.change_stamps_table(raw.filter(F.col("extract_date") <= dates[-1])).select(*cols)
    assert loop.count() > 0
    assert loop.exceptAll(replay).count() == 0
    assert replay.exceptAll(loop).count() == 0


def test_merge_rejects_repeated_source_keys(spark, sf0001):
    from aulamart.sources.tables import read_raw
    raw = read_raw(spark, sf0001, "sis_enrollments")
    batch = sis.enrollments_values(raw)
    empty = batch.limit(0).withColumn("created_stamp", F.current_date()).withColumn("updated_stamp", F.current_date())
    with pytest.raises(Exception, match="repeated key"):
        sis.merge_enrollments(empty, batch, F.current_date()).collect()


def test_same_extract_twice_changes_nothing(spark, sf0001):
    from aulamart.operators.windows import pick_per_key
    from aulamart.sources.tables import read_raw
    raw = read_raw(spark, sf0001, "sis_enrollments")
    batch = sis.enrollments_values(pick_per_key(raw, ["tenant", "enroll_id"], ["updated_at"]))
    day = F.lit("2025-01-01").cast("date")
    start = batch.withColumn("created_stamp", day).withColumn("updated_stamp", day)
    again = sis.merge_enrollments(start, batch, F.lit("2025-01-02").cast("date"))
    assert again.exceptAll(start).count() == 0
