"""Finance marts against reference SQL, worked examples, and the month-level shortcut."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aulamart.plans import finance
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (finance.enrollment_fact, finance.ENROLLMENT_FACT_SQL),
    (finance.daily_accrual, finance.DAILY_ACCRUAL_SQL),
    (finance.accrual_control_totals, finance.ACCRUAL_CONTROL_TOTALS_SQL),
    (finance.fiscal_quarter_revenue, finance.FISCAL_QUARTER_REVENUE_SQL),
    (finance.accrual_by_fiscal_month_product, finance.ACCRUAL_BY_FISCAL_MONTH_PRODUCT_SQL),
    (finance.enrollment_kpis_by_month, finance.ENROLLMENT_KPIS_BY_MONTH_SQL),
    (finance.dense_daily_enrollments, finance.DENSE_DAILY_ENROLLMENTS_SQL),
    (finance.receipt_fact, finance.RECEIPT_FACT_SQL),
    (finance.monthly_recognition, finance.MONTHLY_RECOGNITION_SQL),
    (finance.receipt_collection_status, finance.RECEIPT_COLLECTION_STATUS_SQL),
    (finance.enrollments_without_receipts, finance.ENROLLMENTS_WITHOUT_RECEIPTS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


FACT_SCHEMA = ("tenant string, enrollment_code string, enroll_group_id bigint, product_code string, vertical string, "
               "status string, modality string, enrollment_date date, net_amount decimal(18,2), "
               "billed_amount decimal(18,2), recognition_start date, recognition_end date, "
               "start_date date, end_date date")


def _fact(spark, rows):
    return spark.createDataFrame([("S1", *row) for row in rows], FACT_SCHEMA)


def test_accrual_worked_examples(spark):
    d = dt.date
    rows = [
        ("E1", 1, "P", "V", "Activo", "Presencial", d(2024, 8, 15), Decimal("1100.00"), Decimal("1130.00"),
         d(2024, 9, 1), d(2024, 9, 3), None, None),
        ("E2", 1, "P", "V", "Activo", "online", d(2024, 8, 15), Decimal("1100.00"), Decimal("1130.00"),
         d(2024, 9, 1), d(2024, 9, 3), None, None),
        ("E3", 1, "P", "V", "Activo", "Presencial", d(2024, 8, 15), Decimal("100.00"), Decimal("100.00"),
         d(2024, 9, 3), d(2024, 9, 1), None, None),
        ("E4", 1, "P", "V", " suspendido ", "Presencial", d(2024, 8, 15), Decimal("100.00"), Decimal("100.00"),
         None, None, None, None),
        ("E5", 1, "P", "V", "Activo", "Presencial", d(2024, 8, 15), Decimal("100.00"), None,
         None, None, d(2024, 1, 1), d(2024, 1, 3)),
    ]
    days = finance.accrual_days(finance.accrual_charges(_fact(spark, rows))).collect()
    by = {}
    for r in days:
        by.setdefault((r.enrollment_code, r.charge_type), []).append(r)
    assert [str(r.daily_amount) for r in by[("E1", "Docencia")]] == ["366.67"] * 3
    assert [(r.accrual_date, str(r.daily_amount)) for r in by[("E1", "Otros Fees")]] == [(d(2024, 8, 15), "30.00")]
    assert [(r.accrual_date, str(r.daily_amount)) for r in by[("E2", "Docencia")]] == [(d(2024, 8, 15), "1100.00")]
    assert ("E3", "Docencia") not in by
    assert not any(k[0] == "E4" for k in by)
    assert [str(r.daily_amount) for r in by[("E5", "Docencia")]] == ["33.33"] * 3


def test_month_overlaps_equal_day_rows(spark, sf001):
    """Revenue per month from overlaps equals the sum of the materialised day rows."""
    charges = finance.charges_to_recognise(spark, sf001)
    months = finance.accrual_months(charges).groupBy("enrollment_code", "charge_type", "month").agg(
        F.sum("month_revenue").alias("r"), F.sum("month_days").alias("n"))
    days = finance.accrual_days(charges).groupBy(
        "enrollment_code", "charge_type", F.trunc("accrual_date", "month").alias("month")).agg(
        F.sum("daily_amount").alias("r"), F.count(F.lit(1)).alias("n"))
    a = months.select("enrollment_code", "charge_type", "month", F.col("r").cast("decimal(18,2)"), "n")
    b = days.select("enrollment_code", "charge_type", "month", F.col("r").cast("decimal(18,2)"), "n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_control_totals_example(spark):
    rows = [("E1", 1, "P", "V", "Activo", "Presencial", dt.date(2024, 1, 1), Decimal("100.00"), Decimal("100.00"),
             dt.date(2024, 1, 1), dt.date(2024, 1, 3), None, None)]
    c = finance.accrual_charges(_fact(spark, rows)).filter(F.col("charge_type") == "Docencia")
    accrued = (F.col("daily_amount") * F.col("days")).cast("decimal(18,2)")
    r = c.select(accrued.alias("a"), (accrued - F.col("amount")).alias("d")).first()
    assert (str(r.a), str(r.d)) == ("99.99", "-0.01")


def test_no_python_udf_or_nested_loop_in_accrual(spark, sf001):
    plan = finance.daily_accrual(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
