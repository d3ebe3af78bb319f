"""Finance marts: enrollment and receipt facts, revenue recognition and accrual reports.

Revenue of an enrollment charge is spread evenly over the days of its recognition window.
Only :func:`daily_accrual` materialises one row per charge and day; every report over the
accrual aggregates per calendar month instead, multiplying the (constant) daily amount by
the days of the window that fall in the month. The sums are identical and the intermediate
volume is about thirty times smaller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.functions.parse import MONEY
from aulamart.operators.dimensions import fiscal_month_of, fiscal_quarter_of, fiscal_year_of
from aulamart.operators.joins import lookup
from aulamart.operators.nested import expand_days
from aulamart.plans.sis import (
    ENROLLMENTS_CTE, PROGRAMS_CTE, RECEIPTS_CTE, enrollments_table, programs_table, receipts_table,
)
from aulamart.sources.tables import read_raw

SUSPENDED = "SUSPENDIDO"
ONLINE = "ONLINE"
TUITION_CHARGE = "Docencia"
OTHER_FEES_CHARGE = "Otros Fees"
UNSPREAD_CONCEPT_PREFIX = "Certificado"


def _programs(spark: SparkSession, root: str) -> DataFrame:
    return programs_table(read_raw(spark, root, "sis_programs"))


def _enrollments(spark: SparkSession, root: str) -> DataFrame:
    return enrollments_table(read_raw(spark, root, "sis_enrollments"))


# --- enrollment fact -------------------------------------------------------------------

def enrollment_fact_table(enrollments: DataFrame, programs: DataFrame,
                          product_cols: dict[str, str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per enrollment with its date, product, status and amounts.

    net = fee + tuition − |discounts| (NULL parts as 0; 0.00 when fee and tuition are both
    NULL); discount = |discounts|; billed = total (a NULL total is 0.00 for tenant S2). ``carry``
    names further enrollment columns to keep.
    """
    values = {"product_code": "product_code", "modality": "modality", "programme_code": "programme_code"}
    values.update(product_cols or {})
    e = lookup(enrollments, programs, "enroll_group_id", "enroll_group_id", values)
    zero = F.lit(0).cast(MONEY)
    net = F.when(F.col("fee").isNull() & F.col("tuition").isNull(), zero).otherwise(
        F.coalesce("fee", zero) + F.coalesce("tuition", zero) - F.abs(F.coalesce("discounts", zero)))
    billed = F.when(F.col("total").isNull() & (F.col("tenant") == "S2"), zero).otherwise(F.col("total"))
    extra = [c for c in values if c not in ("product_code", "modality", "programme_code")]
    return e.select(
        F.concat("tenant", F.col("enroll_id").cast("string")).alias("enrollment_code"),
        "tenant", "enroll_id",
        F.concat("tenant", F.col("student_id").cast("string")).alias("student_code"),
        "enroll_group_id", "product_code", "modality", "programme_code",
        F.col("enroll_status").alias("status"),
        F.coalesce("first_activate", "created_on", "enroll_in").alias("enrollment_date"),
        net.cast(MONEY).alias("net_amount"),
        F.abs("discounts").cast(MONEY).alias("discount_amount"),
        billed.cast(MONEY).alias("billed_amount"),
        *extra, *carry,
    )


def enrollment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment fact of both SIS tenants."""
    return enrollment_fact_table(_enrollments(spark, root), _programs(spark, root))


# --- accrual ---------------------------------------------------------------------------

# Product columns that say over which days revenue is recognised.
WINDOW_COLUMNS = {"recognition_start": "recognition_start", "recognition_end": "recognition_end",
                "start_date": "start_date", "end_date": "end_date", "vertical": "vertical"}


def accrual_charges(fact: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Charges to recognise: tuition (net) and, when positive, other fees (billed − net).

    Needs the fact with the product window columns (see ``WINDOW_COLUMNS``). Suspended
    enrollments are skipped. Other fees and online products fall on the enrollment date;
    otherwise each bound is the recognition date, else the course date, else the
    enrollment date. ``daily_amount`` = amount ÷ days, rounded half-up to cents. ``carry`` names
    further columns of the fact to keep.
    """
    active = fact.filter(F.coalesce(F.upper(F.trim("status")) != SUSPENDED, F.lit(True)))
    charges = active.select(
        "*", F.inline(F.array(
            F.struct(F.lit(TUITION_CHARGE).alias("charge_type"), F.col("net_amount").alias("amount")),
            F.struct(F.lit(OTHER_FEES_CHARGE).alias("charge_type"),
                     (F.col("billed_amount") - F.col("net_amount")).cast(MONEY).alias("amount")))))
    charges = charges.filter((F.col("charge_type") == TUITION_CHARGE) | (F.col("amount") > 0))
    on_day = (F.col("charge_type") == OTHER_FEES_CHARGE) | (F.upper(F.col("modality")) == ONLINE)
    start = F.when(on_day, F.col("enrollment_date")).otherwise(
        F.coalesce("recognition_start", "start_date", "enrollment_date"))
    end = F.when(on_day, F.col("enrollment_date")).otherwise(
        F.coalesce("recognition_end", "end_date", "enrollment_date"))
    days = (F.datediff(F.col("end_date_"), F.col("start_date_")) + 1).cast("int")
    return (charges.withColumn("start_date_", start).withColumn("end_date_", end)
            .withColumn("days", days)
            .withColumn("daily_amount", F.round(F.try_divide(F.col("amount"), F.col("days")), 2).cast(MONEY))
            .select("enrollment_code", "tenant", "enrollment_date", "enroll_group_id", "product_code", "vertical", "charge_type",
                    F.col("start_date_").alias("start_date"), F.col("end_date_").alias("end_date"),
                    "days", "amount", "daily_amount", "modality", *carry))


def charges_to_recognise(spark: SparkSession, root: str) -> DataFrame:
    """Charges of all enrollments with their recognition windows."""
    fact = enrollment_fact_table(_enrollments(spark, root), _programs(spark, root), WINDOW_COLUMNS)
    return accrual_charges(fact)


def accrual_days(charges: DataFrame) -> DataFrame:
    """One row per charge and day of its window; NULL or reversed windows give none."""
    return expand_days(charges, "start_date", "end_date", day="accrual_date")


def daily_accrual(spark: SparkSession, root: str) -> DataFrame:
    """Tuition and other fees of each enrollment spread over the days of their window."""
    return accrual_days(charges_to_recognise(spark, root)).select(
        "enrollment_code", "charge_type", "accrual_date", "start_date", "end_date", "days",
        "amount", "daily_amount", "modality")


def accrual_months(charges: DataFrame) -> DataFrame:
    """Per charge and calendar month overlapping its window: days in the overlap and revenue.

    Revenue of the month = daily amount × days of the window in that month, which equals the
    sum of the daily rows without generating them.
    """
    valid = charges.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                           & (F.col("start_date") <= F.col("end_date")))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    m = valid.select("*", F.explode(months).alias("month"))
    overlap = (F.datediff(F.least(F.col("end_date"), F.last_day("month")),
                          F.greatest(F.col("start_date"), F.col("month"))) + 1)
    return (m.withColumn("month_days", overlap.cast("long"))
            .withColumn("month_revenue", (F.col("daily_amount") * F.col("month_days")).cast("decimal(28,2)")))


def accrual_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Booked amount of each charge against the sum of its accrued daily amounts.

    The accrued sum is daily amount × days, exactly the sum of the day rows, computed without
    expanding them; charges with no day rows are left out, as they accrue nothing.
    """
    c = charges_to_recognise(spark, root).filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    accrued = (F.col("daily_amount") * F.col("days")).cast(MONEY)
    return c.select("enrollment_code", "charge_type", F.col("amount").alias("booked"),
                    accrued.alias("accrued"), (accrued - F.col("amount")).cast(MONEY).alias("difference"),
                    F.col("days").cast("long").alias("day_rows"))


def fiscal_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recognised revenue per fiscal year, fiscal quarter, vertical and charge type."""
    m = accrual_months(charges_to_recognise(spark, root))
    return (m.groupBy(fiscal_year_of(F.col("month")).alias("fiscal_year"),
                      fiscal_quarter_of(F.col("month")).alias("fiscal_quarter"), "vertical", "charge_type")
            .agg(F.sum("month_revenue").cast(MONEY).alias("revenue"),
                 F.countDistinct("enrollment_code").alias("enrollments")))


def accrual_by_fiscal_month_product(spark: SparkSession, root: str) -> DataFrame:
    """Recognised revenue per fiscal month, product and charge type, with day and enrollment counts."""
    m = accrual_months(charges_to_recognise(spark, root))
    return (m.groupBy(fiscal_year_of(F.col("month")).alias("fiscal_year"),
                      fiscal_month_of(F.col("month")).alias("fiscal_month"), "product_code", "charge_type")
            .agg(F.sum("month_revenue").cast(MONEY).alias("revenue"),
                 F.sum("month_days").cast("long").alias("days"),
                 F.countDistinct("enrollment_code").alias("enrollments")))


def deferred_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Deferred revenue per tenant and month: opening balance, booked, recognised, closing balance.

    A charge is booked whole in the month of its enrollment and recognised over its window. Charges
    that have no day in their window, or whose enrollment has no date, are left out. Months without
    movements carry the balance on; cents lost by rounding daily amounts stay in it.
    """
    charges = charges_to_recognise(spark, root).filter(F.col("enrollment_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    zero = F.lit(0).cast("decimal(28,2)")
    booked = charges.select("tenant", F.trunc("enrollment_date", "month").alias("month"),
                            F.col("amount").cast("decimal(28,2)").alias("booked"), zero.alias("recognised"))
    recognised = accrual_months(charges).select("tenant", "month", zero.alias("booked"), F.col("month_revenue").alias("recognised"))
    moves = booked.unionByName(recognised).groupBy("tenant", "month").agg(
        F.sum("booked").alias("booked"), F.sum("recognised").alias("recognised"))
    span = moves.groupBy("tenant").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("tenant").orderBy("month")
    filled = (span.join(moves, ["tenant", "month"], "left").fillna(0, ["booked", "recognised"])
              .withColumn("closing", F.sum(F.col("booked") - F.col("recognised")).over(so_far)))
    opening = F.col("closing") - F.col("booked") + F.col("recognised")
    return filled.select("tenant", "month", opening.cast(MONEY).alias("opening"), F.col("booked").cast(MONEY).alias("booked"),
                         F.col("recognised").cast(MONEY).alias("recognised"), F.col("closing").cast(MONEY).alias("closing"))


def enrollment_kpis_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments and amounts per fiscal month, tenant, vertical and modality."""
    fact = enrollment_fact_table(_enrollments(spark, root), _programs(spark, root), {"vertical": "vertical"})
    f = fact.filter(F.col("enrollment_date").isNotNull())
    d = F.col("enrollment_date")
    return (f.groupBy(fiscal_year_of(d).alias("fiscal_year"), fiscal_month_of(d).alias("fiscal_month"),
                      "tenant", "vertical", F.upper("modality").alias("modality"))
            .agg(F.count(F.lit(1)).alias("enrollments"), F.sum("net_amount").cast(MONEY).alias("net"),
                 F.sum("billed_amount").cast(MONEY).alias("billed"),
                 F.sum("discount_amount").cast(MONEY).alias("discounts")))


def dense_daily_enrollments(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """Per product, every day from its first enrollment to 31 December of ``as_of``'s year.

    Days without enrollments carry 0. The daily totals are aggregated first, then each
    product's calendar range is generated and left-joined to them on (product, day): an
    equi-join, not a range join against a calendar.
    """
    fact = enrollment_fact(spark, root).filter(
        F.col("product_code").isNotNull() & F.col("enrollment_date").isNotNull())
    daily = fact.groupBy("product_code", F.col("enrollment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("net_amount").cast(MONEY).alias("amount"))
    year_end = dt.date(dt.date.fromisoformat(as_of).year, 12, 31).isoformat()
    first = daily.groupBy("product_code").agg(F.min("day").alias("first_day")).withColumn(
        "year_end", F.lit(year_end).cast("date"))
    days = expand_days(first, "first_day", "year_end", day="day").select("product_code", "day")
    zero = F.lit(0).cast(MONEY)
    return (days.join(daily, ["product_code", "day"], "left")
            .select("product_code", "day", F.coalesce("enrollments", F.lit(0)).cast("long").alias("enrollments"),
                    F.coalesce("amount", zero).cast(MONEY).alias("amount")))


# --- receipts --------------------------------------------------------------------------

def receipt_fact_table(receipts: DataFrame, fact: DataFrame) -> DataFrame:
    """Tenant S1 receipts with paid and invoiced flags and their enrollment's product."""
    r = receipts.filter(F.col("tenant") == "S1").withColumn(
        "enrollment_code", F.when(F.col("enroll_id").isNotNull(),
                                  F.concat(F.lit("S1"), F.col("enroll_id").cast("string"))))
    e = fact.select(F.col("enrollment_code").alias("_ec"), "product_code", "enrollment_date",
                    "enroll_group_id")
    j = r.join(e, r["enrollment_code"] == e["_ec"], "left")
    return j.select(
        F.concat(F.lit("S1"), F.col("receipt_id").cast("string")).alias("receipt_code"),
        "enrollment_code",
        F.concat(F.lit("S1"), F.col("student_id").cast("string")).alias("student_code"),
        "product_code", "concept", "status", "emission_date", "collection_date",
        F.col("total").alias("amount"),
        F.when(F.col("collection_date").isNotNull(), 1).otherwise(0).alias("paid"),
        F.when(F.col("invoice_id").isNull() | (F.col("invoice_id") == "0"), 0).otherwise(1).alias("invoiced"),
        "enrollment_date", "enroll_group_id",
    )


def _receipt_fact_wide(spark: SparkSession, root: str) -> DataFrame:
    fact = enrollment_fact_table(_enrollments(spark, root), _programs(spark, root))
    return receipt_fact_table(receipts_table(read_raw(spark, root, "sis_receipts")), fact)


def receipt_fact(spark: SparkSession, root: str) -> DataFrame:
    """Receipt fact of SIS tenant S1."""
    return _receipt_fact_wide(spark, root).drop("enrollment_date", "enroll_group_id")


def recognition_window(receipts: DataFrame, programs: DataFrame) -> DataFrame:
    """Revenue-recognition window, month count and monthly amount of each receipt.

    Online products and unspread concepts (those starting 'Certificado') fall on the
    enrollment date; a product without a recognition start runs from the enrollment date
    for its duration, where the month count is added as days; otherwise the product's window.
    months = floor(days ÷ 30) + 1 and monthly = amount ÷ months.
    """
    p = programs.select(F.col("enroll_group_id").alias("_g"), F.col("modality").alias("_mod"),
                        "recognition_start", "recognition_end", "duration_months")
    j = receipts.join(p, receipts["enroll_group_id"] == p["_g"], "left")
    d = F.col("enrollment_date")
    on_day = (F.upper(F.col("_mod")) == ONLINE) | F.col("concept").startswith(UNSPREAD_CONCEPT_PREFIX)
    start = F.when(on_day, d).when(F.col("recognition_start").isNull(), d).otherwise(F.col("recognition_start"))
    end = (F.when(on_day, d)
           .when(F.col("recognition_start").isNull(), F.date_add(d, F.col("duration_months")))
           .otherwise(F.col("recognition_end")))
    months = (F.floor(F.datediff(F.col("_e"), F.col("_s")) / 30) + 1).cast("int")
    return (j.withColumn("_s", start).withColumn("_e", end).withColumn("_m", months)
            .select("receipt_code", F.col("_s").alias("recognition_start"), F.col("_e").alias("recognition_end"),
                    F.col("_m").alias("months"),
                    F.try_divide(F.col("amount").cast("double"), F.col("_m")).alias("monthly_amount")))


def monthly_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Each S1 receipt's recognition window, number of months and monthly amount."""
    return recognition_window(_receipt_fact_wide(spark, root), _programs(spark, root))


def receipt_collection_status(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """Receipts per tenant and emission month: collected, pending and overdue amounts."""
    r = receipts_table(read_raw(spark, root, "sis_receipts")).filter(F.col("emission_date").isNotNull())
    zero = F.lit(0).cast(MONEY)
    paid = F.col("collection_date").isNotNull()
    overdue = ~paid & (F.col("expiry_date") < F.lit(as_of).cast("date"))

    def total_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("total"))), zero).cast(MONEY)

    return (r.groupBy("tenant", F.trunc("emission_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("receipts"), total_where(paid).alias("collected"),
                 total_where(~paid).alias("pending"), total_where(overdue).alias("overdue"),
                 F.count_if(F.col("invoice_id").isNotNull() & (F.col("invoice_id") != "0")).alias("invoiced")))


def enrollments_without_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Current enrollments with no receipt at all, for billing follow-up."""
    e = _enrollments(spark, root)
    r = read_raw(spark, root, "sis_receipts").select("tenant", "enroll_id").filter(F.col("enroll_id").isNotNull())
    return e.join(r, ["tenant", "enroll_id"], "left_anti").select(
        "tenant", "enroll_id", "student_id", "enroll_status", "total")


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------
# Money is divided in integer cents: DuckDB divides decimals as doubles, and half-up cents
# of a ÷ d are sign(a) · ((2·|a| + d) div (2·d)).

FACT_CTE = f"""{PROGRAMS_CTE},{ENROLLMENTS_CTE},
prog_by_group AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enroll_group_id ORDER BY product_code)
                                 AS rk FROM programs) WHERE rk = 1),
fact AS (
  SELECT e.tenant || CAST(e.enroll_id AS VARCHAR) AS enrollment_code, e.tenant, e.enroll_id,
         e.tenant || CAST(e.student_id AS VARCHAR) AS student_code, e.enroll_group_id, p.product_code, p.modality,
         p.programme_code, e.enroll_status AS status,
         coalesce(e.first_activate, e.created_on, e.enroll_in) AS enrollment_date,
         CAST(CASE WHEN e.fee IS NULL AND e.tuition IS NULL THEN 0
                   ELSE coalesce(e.fee, 0) + coalesce(e.tuition, 0) - abs(coalesce(e.discounts, 0)) END AS DECIMAL(18,2))
           AS net_amount,
         CAST(abs(e.discounts) AS DECIMAL(18,2)) AS discount_amount,
         CAST(CASE WHEN e.total IS NULL AND e.tenant = 'S2' THEN 0 ELSE e.total END AS DECIMAL(18,2)) AS billed_amount,
         p.vertical, p.recognition_start, p.recognition_end, p.start_date AS course_start, p.end_date AS course_end
  FROM enrollments e LEFT JOIN prog_by_group p ON p.enroll_group_id = e.enroll_group_id)"""

ENROLLMENT_FACT_SQL = f"""WITH {FACT_CTE}
SELECT enrollment_code, tenant, enroll_id, student_code, enroll_group_id, product_code, modality, programme_code,
       status, enrollment_date, net_amount, discount_amount, billed_amount FROM fact"""

CHARGES_CTE = f"""{FACT_CTE},
charges AS (
  SELECT f.*, c.charge_type, c.amount FROM fact f,
    LATERAL (SELECT 'Docencia' AS charge_type, f.net_amount AS amount
             UNION ALL SELECT 'Otros Fees', CAST(f.billed_amount - f.net_amount AS DECIMAL(18,2))) c
  WHERE coalesce(upper(trim(f.status)) <> 'SUSPENDIDO', true)
    AND (c.charge_type = 'Docencia' OR c.amount > 0)),
windows AS (
  SELECT enrollment_code, product_code, vertical, charge_type, amount, modality,
         CASE WHEN charge_type = 'Otros Fees' OR upper(modality) = 'ONLINE' THEN enrollment_date
              ELSE coalesce(recognition_start, course_start, enrollment_date) END AS start_date,
         CASE WHEN charge_type = 'Otros Fees' OR upper(modality) = 'ONLINE' THEN enrollment_date
              ELSE coalesce(recognition_end, course_end, enrollment_date) END AS end_date
  FROM charges),
spread AS (
  SELECT *, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS days,
         CAST(amount * 100 AS BIGINT) AS cents FROM windows
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
spread_daily AS (
  SELECT *, CAST(sign(cents) * ((2 * abs(cents) + days) // (2 * days)) AS BIGINT) AS daily_cents FROM spread)"""

DAILY_ACCRUAL_SQL = f"""WITH {CHARGES_CTE}
SELECT enrollment_code, charge_type, CAST(d.day AS DATE) AS accrual_date, start_date, end_date, days, amount,
       CAST(CAST(daily_cents AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS daily_amount, modality
FROM spread_daily, LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day) d"""

ACCRUAL_CONTROL_TOTALS_SQL = f"""WITH {CHARGES_CTE}
SELECT enrollment_code, charge_type, amount AS booked,
       CAST(CAST(daily_cents * days AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS accrued,
       CAST(CAST(daily_cents * days - cents AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS difference,
       CAST(days AS BIGINT) AS day_rows
FROM spread_daily"""

_ACCRUAL_DAYS = f"""WITH {CHARGES_CTE},
day_rows AS (
  SELECT s.*, CAST(d.day AS DATE) AS accrual_date FROM spread_daily s,
  LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day) d),
fiscal AS (
  SELECT *, CAST(CASE WHEN month(accrual_date) >= 9 THEN year(accrual_date) ELSE year(accrual_date) - 1 END AS INTEGER)
              AS fiscal_year,
         CAST((month(accrual_date) + 3) % 12 + 1 AS INTEGER) AS fiscal_month
  FROM day_rows)"""

FISCAL_QUARTER_REVENUE_SQL = f"""{_ACCRUAL_DAYS}
SELECT fiscal_year, CAST((fiscal_month - 1) // 3 + 1 AS INTEGER) AS fiscal_quarter, vertical, charge_type,
       CAST(CAST(sum(daily_cents) AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT enrollment_code) AS enrollments
FROM fiscal GROUP BY 1, 2, 3, 4"""

ACCRUAL_BY_FISCAL_MONTH_PRODUCT_SQL = f"""{_ACCRUAL_DAYS}
SELECT fiscal_year, fiscal_month, product_code, charge_type,
       CAST(CAST(sum(daily_cents) AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS revenue,
       count(*) AS days, count(DISTINCT enrollment_code) AS enrollments
FROM fiscal GROUP BY 1, 2, 3, 4"""

DEFERRED_REVENUE_SQL = f"""{_ACCRUAL_DAYS},
dated AS (SELECT enrollment_code, tenant, enrollment_date FROM fact WHERE enrollment_date IS NOT NULL),
moves AS (
  SELECT d.tenant, date_trunc('month', d.enrollment_date) AS month, s.cents AS booked, 0 AS recognised
  FROM spread_daily s JOIN dated d USING (enrollment_code)
  UNION ALL SELECT d.tenant, date_trunc('month', f.accrual_date), 0, f.daily_cents FROM fiscal f JOIN dated d USING (enrollment_code)),
months AS (SELECT tenant, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM moves GROUP BY 1),
summed AS (SELECT m.tenant, CAST(m.month AS DATE) AS month, coalesce(sum(v.booked), 0) AS booked, coalesce(sum(v.recognised), 0) AS recognised
           FROM months m LEFT JOIN moves v ON v.tenant = m.tenant AND v.month = m.month GROUP BY 1, 2),
balance AS (SELECT *, sum(booked - recognised) OVER (PARTITION BY tenant ORDER BY month) AS closing FROM summed)
SELECT tenant, month, {", ".join(f"CAST(CAST({x} AS DECIMAL(28,2)) / 100 AS DECIMAL(18,2)) AS {n}" for x, n in (
    ("closing - booked + recognised", "opening"), ("booked", "booked"), ("recognised", "recognised"), ("closing", "closing")))}
FROM balance"""

ENROLLMENT_KPIS_BY_MONTH_SQL = f"""WITH {FACT_CTE}
SELECT CAST(CASE WHEN month(enrollment_date) >= 9 THEN year(enrollment_date) ELSE year(enrollment_date) - 1 END
            AS INTEGER) AS fiscal_year,
       CAST((month(enrollment_date) + 3) % 12 + 1 AS INTEGER) AS fiscal_month, tenant, vertical,
       upper(modality) AS modality, count(*) AS enrollments, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net,
       CAST(sum(billed_amount) AS DECIMAL(18,2)) AS billed, CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discounts
FROM fact WHERE enrollment_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

DENSE_DAILY_ENROLLMENTS_SQL = f"""WITH {FACT_CTE},
f AS (SELECT * FROM fact WHERE product_code IS NOT NULL AND enrollment_date IS NOT NULL),
daily AS (SELECT product_code, enrollment_date AS day, count(*) AS n, sum(net_amount) AS amount FROM f GROUP BY 1, 2),
first AS (SELECT product_code, min(day) AS first_day FROM daily GROUP BY 1),
days AS (SELECT product_code, CAST(unnest(generate_series(first_day, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM first WHERE first_day <= DATE '2025-12-31')
SELECT d.product_code, d.day, CAST(coalesce(x.n, 0) AS BIGINT) AS enrollments,
       CAST(coalesce(x.amount, 0) AS DECIMAL(18,2)) AS amount
FROM days d LEFT JOIN daily x USING (product_code, day)"""

RECEIPT_FACT_CTE = f"""{FACT_CTE},{RECEIPTS_CTE},
rfact AS (
  SELECT 'S1' || CAST(r.receipt_id AS VARCHAR) AS receipt_code,
         CASE WHEN r.enroll_id IS NOT NULL THEN 'S1' || CAST(r.enroll_id AS VARCHAR) END AS enrollment_code,
         'S1' || CAST(r.student_id AS VARCHAR) AS student_code, f.product_code, r.concept, r.status, r.emission_date,
         r.collection_date, r.total AS amount, CASE WHEN r.collection_date IS NOT NULL THEN 1 ELSE 0 END AS paid,
         CASE WHEN r.invoice_id IS NULL OR r.invoice_id = '0' THEN 0 ELSE 1 END AS invoiced,
         f.enrollment_date, f.enroll_group_id
  FROM receipts r LEFT JOIN fact f ON f.enrollment_code = 'S1' || CAST(r.enroll_id AS VARCHAR)
  WHERE r.tenant = 'S1')"""

RECEIPT_FACT_SQL = f"""WITH {RECEIPT_FACT_CTE}
SELECT receipt_code, enrollment_code, student_code, product_code, concept, status, emission_date, collection_date,
       amount, paid, invoiced FROM rfact"""

MONTHLY_RECOGNITION_SQL = f"""WITH {RECEIPT_FACT_CTE},
w AS (
  SELECT r.receipt_code, r.amount,
         CASE WHEN upper(p.modality) = 'ONLINE' OR starts_with(r.concept, 'Certificado') THEN r.enrollment_date
              WHEN p.recognition_start IS NULL THEN r.enrollment_date ELSE p.recognition_start END AS s,
         CASE WHEN upper(p.modality) = 'ONLINE' OR starts_with(r.concept, 'Certificado') THEN r.enrollment_date
              WHEN p.recognition_start IS NULL THEN CAST(r.enrollment_date + to_days(p.duration_months) AS DATE)
              ELSE p.recognition_end END AS e
  FROM rfact r LEFT JOIN prog_by_group p ON p.enroll_group_id = r.enroll_group_id),
m AS (SELECT *, CAST(floor(date_diff('day', s, e) / 30) + 1 AS INTEGER) AS months FROM w)
SELECT receipt_code, s AS recognition_start, e AS recognition_end, months,
       CASE WHEN months <> 0 THEN CAST(amount AS DOUBLE) / months END AS monthly_amount FROM m"""

RECEIPT_COLLECTION_STATUS_SQL = f"""WITH {RECEIPTS_CTE}
SELECT tenant, CAST(date_trunc('month', emission_date) AS DATE) AS month, count(*) AS receipts,
       CAST(coalesce(sum(total) FILTER (WHERE collection_date IS NOT NULL), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(total) FILTER (WHERE collection_date IS NULL), 0) AS DECIMAL(18,2)) AS pending,
       CAST(coalesce(sum(total) FILTER (WHERE collection_date IS NULL AND expiry_date < DATE '2025-08-31'), 0)
            AS DECIMAL(18,2)) AS overdue,
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id <> '0') AS invoiced
FROM receipts WHERE emission_date IS NOT NULL GROUP BY 1, 2"""

ENROLLMENTS_WITHOUT_RECEIPTS_SQL = f"""WITH {ENROLLMENTS_CTE}
SELECT tenant, enroll_id, student_id, enroll_status, total FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM sis_receipts r WHERE r.tenant = e.tenant AND r.enroll_id = e.enroll_id)"""
