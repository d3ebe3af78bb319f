"""Caller counts, closing curves and management accounts against exact or worked results."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from aulamart.plans import accounts, closing, reach
from aulamart.session import scratch_path
from aulamart.sources.tables import Extracts
from tests.oracle import assert_same, run_duckdb

EXACT_CALLERS_SQL = """
WITH calls AS (SELECT id, direction, started_at, raw_digits FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, ended_at DESC NULLS LAST, duration DESC NULLS LAST) AS rn FROM call_log) WHERE rn = 1),
inbound AS (SELECT CAST(TIMESTAMP '1970-01-01' + to_seconds(started_at) AS DATE) AS day, regexp_replace(raw_digits, '[^0-9]', '', 'g') AS digits
            FROM calls WHERE direction = 'inbound'),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM inbound),
callers AS (SELECT DISTINCT day, right(digits, 9) AS caller FROM inbound WHERE length(digits) >= 9)
SELECT d.day, (SELECT count(*) FROM inbound i WHERE i.day = d.day) AS calls, count(DISTINCT caller) FILTER (WHERE c.day = d.day) AS one,
       count(DISTINCT caller) FILTER (WHERE c.day > d.day - 30) AS month, count(DISTINCT caller) AS year
FROM days d LEFT JOIN callers c ON c.day <= d.day AND c.day > d.day - 365 GROUP BY d.day"""


def _near(rows, root):
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r for r in run_duckdb(EXACT_CALLERS_SQL, root).itertuples()}
    assert len(rows) == len(want) > 300
    for row in rows:
        exact = want[row.day]
        assert row.calls == exact.calls
        for got, true in ((row.callers_day, exact.one), (row.callers_30d, exact.month), (row.callers_365d, exact.year)):
            assert abs(got - true) <= 0.05 * true


def test_callers_are_within_the_stated_error(spark, sf001):
    _near(reach.caller_reach(spark, sf001).collect(), sf001)


def test_a_later_extract_changes_only_the_summaries_of_its_days(spark, sf001):
    path = f"{scratch_path(spark, 'test-reach')}/days"
    reach.store_summaries(spark, Extracts(sf001, until="2025-08-20"), path)
    files = {str(file) for file in pathlib.Path(path.removeprefix("file:")).rglob("*.parquet")}
    reach.store_summaries(spark, sf001, path, after="2025-08-20")
    kept = files & {str(file) for file in pathlib.Path(path.removeprefix("file:")).rglob("*.parquet")}
    assert len(files) * 0.8 < len(kept) < len(files)
    _near(reach.count_callers(spark.read.parquet(path), reach.SPANS).collect(), sf001)


def test_closing_curve(spark, sf001):
    assert_same(closing.deal_closing_curve(spark, sf001), closing.DEAL_CLOSING_CURVE_SQL, sf001)


def test_closing_curve_by_hand(spark):
    # six deals: closed after 2, 2, 4 and 6 days, still open after 3 and 6
    spells = spark.createDataFrame([("x", 2, True), ("x", 2, True), ("x", 3, False), ("x", 4, True), ("x", 6, True), ("x", 6, False), ("y", 1, False)],
                                   "line string, day int, closed boolean")
    rows = [(r.day, r.at_risk, r.closed, round(r.open_share, 6), r.median_days) for r in closing.survival_curve(spells, "line").orderBy("day").collect()]
    assert rows == [(2, 6, 2, 0.666667, 4), (4, 3, 1, 0.444444, 4), (6, 2, 1, 0.222222, 4)]


def test_management_accounts(spark, sf001):
    assert_same(accounts.management_accounts(spark, sf001), accounts.MANAGEMENT_ACCOUNTS_SQL, sf001)


def test_levels_add_up(spark):
    day = dt.date
    moves = spark.createDataFrame([(day(2024, 9, 1), "A", "s1", 1, 10), (day(2024, 10, 1), "A", "s1", 1, 5), (day(2024, 10, 1), "B", "s1", 1, 7), (day(2025, 8, 1), "B", None, 0, 1)],
                                  "month date, legal_entity string, student_code string, enrollments int, booked int").withColumn("recognised", F.col("booked") * 2)
    got = {(r.level, r.fiscal_quarter, r.month, r.legal_entity): (r.enrollments, r.students, int(r.booked), int(r.recognised)) for r in accounts.sum_levels(moves).collect()}
    assert got[("year", None, None, None)] == (3, 1, 23, 46) and got[("quarter", 1, None, None)] == (3, 1, 22, 44)
    assert got[("quarter", 1, None, "A")] == (2, 1, 15, 30) and got[("month", 4, day(2025, 8, 1), "B")] == (0, 0, 1, 2)
    assert len(got) == 3 + 4 + 2 + 3 + 2 + 1
