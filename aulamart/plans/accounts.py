"""Management accounts: the same measures at month, quarter and year level, per legal entity and for the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.functions.parse import MONEY
from aulamart.operators.dimensions import UNKNOWN, fiscal_quarter_of, fiscal_year_of
from aulamart.plans.finance import CHARGES_CTE, WINDOW_COLUMNS, accrual_charges, accrual_months, enrollment_fact_table
from aulamart.plans.sis import load_sis_enrollments, load_sis_programs

SUM = "decimal(28,2)"


def sum_levels(moves: DataFrame) -> DataFrame:
    """Sums of ``moves`` per month, quarter and year, each per ``legal_entity`` and for all of them, in one pass.

    ``moves`` has ``month``, ``legal_entity``, ``student_code``, ``enrollments``, ``booked`` and ``recognised``. It is summed per
    student and month first, which leaves the levels few rows to repeat. Students are counted anew at
    each level, as one may enroll in several months or entities.
    """
    month = F.col("month")
    small = moves.groupBy("month", "legal_entity", "student_code").agg(*[F.sum(c).alias(c) for c in ("enrollments", "booked", "recognised")])
    small = small.select(fiscal_year_of(month).alias("fiscal_year"), fiscal_quarter_of(month).alias("fiscal_quarter"), "month", "legal_entity",
                         "student_code", "enrollments", "booked", "recognised")
    levels = [["fiscal_year"], ["fiscal_year", "fiscal_quarter"], ["fiscal_year", "fiscal_quarter", "month"]]
    sets = [[*level, *entity] for level in levels for entity in ([], ["legal_entity"])]
    keys = ["fiscal_year", "fiscal_quarter", "month", "legal_entity"]
    level = F.when(F.grouping("month") == 0, "month").when(F.grouping("fiscal_quarter") == 0, "quarter").otherwise("year")
    money = lambda name: F.sum(name).cast(MONEY).alias(name)
    return (small.groupingSets([[F.col(c) for c in one] for one in sets], *keys)
            .agg(level.alias("level"), F.sum("enrollments").cast("bigint").alias("enrollments"), F.countDistinct("student_code").alias("students"),
                 money("booked"), money("recognised"))
            .select("level", *keys, "enrollments", "students", "booked", "recognised"))


def management_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments, students, booked and recognised revenue per fiscal period and legal entity.

    Enrollments and what they book count in the month of their date, revenue in the months of its
    recognition. A null marks a total over the column.
    """
    fact = enrollment_fact_table(load_sis_enrollments(spark, root), load_sis_programs(spark, root), {**WINDOW_COLUMNS, "legal_entity": "legal_entity"})
    fact = fact.withColumn("legal_entity", F.when(F.trim("legal_entity") != "", F.col("legal_entity")).otherwise(UNKNOWN))
    nothing = F.lit(0).cast(SUM)

    def moves(df: DataFrame, month: str | Column, student: Column, enrollments: int, booked: Column, recognised: Column) -> DataFrame:
        return df.select(F.trunc(month, "month").alias("month"), "legal_entity", student.alias("student_code"), F.lit(enrollments).alias("enrollments"),
                         booked.cast(SUM).alias("booked"), recognised.cast(SUM).alias("recognised")).filter("month is not null")

    booked = moves(fact, "enrollment_date", F.col("student_code"), 1, F.col("net_amount"), nothing)
    recognised = moves(accrual_months(accrual_charges(fact, ("legal_entity",))), "month", F.lit(None).cast("string"), 0, nothing, F.col("month_revenue"))
    return sum_levels(booked.unionByName(recognised))


# --- reference SQL (DuckDB) for testing the job above; amounts are whole cents ------------

_PERIODS = """CAST(CASE WHEN month(day) >= 9 THEN year(day) ELSE year(day) - 1 END AS INTEGER) AS fiscal_year,
         CAST((month(day) + 3) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter, CAST(date_trunc('month', day) AS DATE) AS month"""
_LEVELS = {"month": "fiscal_quarter, month", "quarter": "fiscal_quarter, NULL", "year": "NULL, NULL"}

MANAGEMENT_ACCOUNTS_SQL = f"""WITH {CHARGES_CTE},
entities AS (SELECT f.enrollment_code, coalesce(nullif(any_value(p.legal_entity), ''), 'n/a') AS legal_entity
             FROM fact f LEFT JOIN programs p USING (enroll_group_id) GROUP BY 1),
moves AS (
  SELECT enrollment_date AS day, legal_entity, student_code, 1 AS n, CAST(net_amount * 100 AS BIGINT) AS booked, 0 AS recognised
  FROM fact JOIN entities USING (enrollment_code) WHERE enrollment_date IS NOT NULL
  UNION ALL
  SELECT CAST(d.day AS DATE), legal_entity, NULL, 0, 0, daily_cents
  FROM spread_daily JOIN entities USING (enrollment_code), LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day) d),
placed AS (SELECT {_PERIODS}, * EXCLUDE (day) FROM moves)
{" UNION ALL ".join(f'''SELECT '{level}' AS level, fiscal_year, {columns.replace("NULL, NULL", "CAST(NULL AS INTEGER) AS fiscal_quarter, CAST(NULL AS DATE) AS month").replace(", NULL", ", CAST(NULL AS DATE) AS month")},
  {entity} AS legal_entity, CAST(sum(n) AS BIGINT) AS enrollments, count(DISTINCT student_code) AS students,
  CAST(CAST(sum(booked) AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS booked, CAST(CAST(sum(recognised) AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS recognised
  FROM placed GROUP BY ALL''' for level, columns in _LEVELS.items() for entity in ("legal_entity", "CAST(NULL AS VARCHAR)"))}"""
