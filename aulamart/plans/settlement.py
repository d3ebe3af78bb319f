"""Settle what each enrollment owes with the money collected for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.functions.parse import MONEY
from aulamart.operators.allocation import settle, unbalanced
from aulamart.plans.finance import CHARGES_CTE, accrual_months, charges_to_recognise
from aulamart.plans.sis import RECEIPTS_CTE, receipts_table
from aulamart.session import cut_lineage
from aulamart.sources.tables import read_raw


def monthly_charges(charges: DataFrame) -> DataFrame:
    """What each enrollment owes for each month, which is the revenue recognised in it."""
    months = accrual_months(charges).groupBy(F.col("enrollment_code").alias("account"), F.col("month").alias("debt"))
    return months.agg(F.sum("month_revenue").cast(MONEY).alias("amount")).filter("amount > 0")


def collected_payments(receipts: DataFrame) -> DataFrame:
    """Receipts that were collected. One that names no enrollment is an account of its own."""
    code = F.concat("tenant", F.col("receipt_id").cast("string"))
    enrollment = F.concat("tenant", F.col("enroll_id").cast("string"))
    return receipts.filter("collection_date is not null and total > 0").select(
        F.coalesce(enrollment, F.concat(F.lit("receipt "), code)).alias("account"), enrollment.alias("enrollment_code"),
        F.col("collection_date").alias("day"), F.col("receipt_id").alias("place"), code.alias("payment"), F.col("total").alias("amount"))


def match_receipts_to_charges(spark: SparkSession, root: str) -> DataFrame:
    """Which receipt paid how much of which month's charge, what is still open, and what was paid in advance.

    The run fails if the amounts of any charge or receipt don't add up to it.
    """
    charges = cut_lineage(monthly_charges(charges_to_recognise(spark, root)), "charges")
    payments = cut_lineage(collected_payments(receipts_table(read_raw(spark, root, "sis_receipts"))), "payments")
    settled = cut_lineage(settle(charges, payments.drop("enrollment_code")), "settled")
    for parts, wholes, keys in ((settled.filter("debt is not null"), charges, ["account", "debt"]),
                                (settled.filter("payment is not null"), payments, ["payment"])):
        if wrong := unbalanced(parts, wholes, keys).head(5):
            raise ValueError(f"settled amounts do not add up: {wrong}")
    alone = F.col("account").startswith("receipt ")
    return settled.select(F.when(~alone, F.col("account")).alias("enrollment_code"), F.col("debt").alias("charge_month"),
                          F.col("payment").alias("receipt_code"), F.col("amount").cast(MONEY).alias("amount"))


# --- reference SQL (DuckDB) for testing the job above; amounts are whole cents ------------

MATCH_RECEIPTS_TO_CHARGES_SQL = f"""WITH {CHARGES_CTE},{RECEIPTS_CTE},
monthly AS (
  SELECT enrollment_code, CAST(date_trunc('month', d.day) AS DATE) AS charge_month, CAST(sum(daily_cents) AS BIGINT) AS cents
  FROM spread_daily, LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day) d
  GROUP BY 1, 2 HAVING sum(daily_cents) > 0),
owed AS (SELECT *, CAST(sum(cents) OVER (PARTITION BY enrollment_code ORDER BY charge_month) AS BIGINT) AS upto FROM monthly),
collected AS (
  SELECT tenant || receipt_id AS receipt_code, tenant || enroll_id AS enrollment_code, collection_date, receipt_id,
         coalesce(tenant || enroll_id, 'receipt ' || tenant || receipt_id) AS account, CAST(total * 100 AS BIGINT) AS cents
  FROM receipts WHERE collection_date IS NOT NULL AND total > 0),
paid AS (SELECT *, CAST(sum(cents) OVER (PARTITION BY account ORDER BY collection_date, receipt_id) AS BIGINT) AS upto FROM collected),
met AS (
  SELECT o.enrollment_code, o.charge_month, p.receipt_code,
         least(o.upto, p.upto) - greatest(o.upto - o.cents, p.upto - p.cents) AS cents
  FROM owed o JOIN paid p ON p.enrollment_code = o.enrollment_code AND o.upto > p.upto - p.cents AND p.upto > o.upto - o.cents),
parts AS (
  SELECT * FROM met
  UNION ALL SELECT o.enrollment_code, o.charge_month, NULL, any_value(o.cents) - coalesce(sum(m.cents), 0)
            FROM owed o LEFT JOIN met m USING (enrollment_code, charge_month) GROUP BY 1, 2
  UNION ALL SELECT p.enrollment_code, NULL, p.receipt_code, any_value(p.cents) - coalesce(sum(m.cents), 0)
            FROM paid p LEFT JOIN met m USING (receipt_code) GROUP BY p.enrollment_code, p.receipt_code)
SELECT enrollment_code, charge_month, receipt_code, CAST(CAST(cents AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS amount
FROM parts WHERE cents > 0"""
