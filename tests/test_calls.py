"""Telephony jobs against reference SQL, and the incremental call load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.plans import calls
from aulamart.sources.tables import read_raw
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (calls.load_calls, calls.CURRENT_CALLS_SQL),
    (calls.agent_daily_calls, calls.AGENT_DAILY_CALLS_SQL),
    (calls.call_fact, calls.CALL_FACT_SQL),
    (calls.calls_by_country_agent_month, calls.CALLS_BY_COUNTRY_AGENT_MONTH_SQL),
    (calls.incremental_call_slice, calls.INCREMENTAL_CALL_SLICE_SQL),
    (calls.time_dimension, calls.MINUTES_OF_DAY_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_batches_in_extract_order_give_the_full_load(spark, sf001):
    from aulamart.sources.tables import read_raw
    raw = read_raw(spark, sf001, "call_log")
    rows = calls.call_rows(raw)
    full = calls.calls_table(rows)
    first = rows.filter(F.col("extract_date") <= "2024-06-30")
    state = calls.pick_per_key(first, ["id"], calls.CALL_ORDER)
    for lo, hi in (("2024-06-30", "2024-12-31"), ("2024-12-31", "2030-01-01")):
        batch = rows.filter((F.col("extract_date") > lo) & (F.col("extract_date") <= hi))
        state = calls.apply_call_batch(state, batch)
    state = state.select(*calls.CALL_COLUMNS)
    assert state.exceptAll(full).count() == 0
    assert full.exceptAll(state).count() == 0


def test_evolving_upsert_adds_source_columns(spark, sf001):
    out = calls.upsert_evolving_calls(spark, sf001)
    assert {"user_id", "user_email", "answered_at"} <= set(out.columns)
    assert out.count() == calls.load_calls(spark, sf001).count()


def test_missed_call_dim_has_one_unknown_and_stable_ids(spark, sf001):
    d = calls.missed_call_dim(spark, sf001)
    assert d.filter(F.col("member_id") == -1).count() == 1
    assert d.select("member_id").distinct().count() == d.count()
    again = calls.missed_call_dim(spark, sf001)
    assert d.exceptAll(again).count() == 0


def test_upserted_calls_keep_their_agent(spark, sf001):
    """Calls without an end time take the columns that the table lacked, too."""
    raw = read_raw(spark, sf001, "call_log").filter(F.col("extract_date") > "2025-03-01")
    agents = raw.filter("user.id is not null").select("id", F.col("user.id").alias("agent")).distinct()
    found = calls.upsert_evolving_calls(spark, sf001)
    assert found.count() == found.select("id").distinct().count()
    lost = found.join(agents, "id").filter("user_id is null and user_name != 'n/a'")
    assert lost.count() == 0
