"""Budget sheets: the typed budget table, budget facts and budget against actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.functions.parse import MONEY, date_from_text, european_decimal
from aulamart.operators.joins import segment, unique_lookup
from aulamart.operators.merge import merge
from aulamart.plans.finance import FACT_CTE, enrollment_fact
from aulamart.plans.sis import PROGRAMS_CTE, sql_european_decimal, programs_table
from aulamart.sources.sheets import promote_header
from aulamart.sources.tables import read_raw, read_side_file

COUNT_COLUMNS = {"num_leads_netos": "net_leads", "num_leads_brutos": "gross_leads", "num_matriculas": "enrollments"}
AMOUNT_COLUMNS = {"importe_venta_neta": "net_sales", "importe_captacion": "acquisition"}
COMPARED_SCENARIO = "Budget 2024-25"


def _count(c: str) -> Column:
    """Counts are integers or 'N,0'; blank is NULL."""
    return european_decimal(c, percent=False).cast("bigint")


def budget_rows(raw: DataFrame) -> DataFrame:
    """Distinct sheet rows, typed: month, trimmed labels, counts and amounts."""
    d = raw.distinct()
    return d.select(
        date_from_text("fecha", ("dmy_loose",)).alias("budget_date"),
        F.trim("escenario").alias("scenario"), F.col("producto").alias("product_code"),
        F.col("titulacion").alias("titulacion"), F.col("centro").alias("centro"),
        F.col("sede").alias("sede"), F.col("modalidad").alias("modalidad"),
        *[_count(k).alias(v) for k, v in COUNT_COLUMNS.items()],
        *[european_decimal(k, percent=False).alias(v) for k, v in AMOUNT_COLUMNS.items()])


def budget_table(raw: DataFrame) -> DataFrame:
    """Budget keyed by (month, scenario, product): measures summed over the group's distinct rows."""
    r = budget_rows(raw)
    return (r.groupBy("budget_date", "scenario", "product_code")
            .agg(F.max("titulacion").alias("programme"), F.max("centro").alias("entity"),
                 F.max("sede").alias("site"), F.max("modalidad").alias("modality"),
                 *[F.sum(v).cast("bigint").alias(v) for v in COUNT_COLUMNS.values()],
                 *[F.sum(v).cast(MONEY).alias(v) for v in AMOUNT_COLUMNS.values()]))


def load_budget(spark: SparkSession, root: str) -> DataFrame:
    """Typed budget table keyed by month, scenario and product."""
    return budget_table(read_raw(spark, root, "budget_lines"))


def legacy_budget_fact(spark: SparkSession, root: str) -> DataFrame:
    """Legacy budget fact: six measures by month, scenario, degree, centre, site and modality."""
    r = budget_rows(read_raw(spark, root, "budget_lines"))
    return (r.groupBy("budget_date", "scenario", F.trim("titulacion").alias("degree"),
                      F.trim("centro").alias("centre"), F.trim("sede").alias("site"),
                      F.trim("modalidad").alias("modality"))
            .agg(*[F.sum(v).cast("bigint").alias(v) for v in COUNT_COLUMNS.values()],
                 *[F.sum(v).cast(MONEY).alias(v) for v in AMOUNT_COLUMNS.values()],
                 F.count(F.lit(1)).alias("products")))


def budget_fact_table(budget: DataFrame, programs: DataFrame) -> DataFrame:
    """Budget rows with the programme group of their product and the product-code segments."""
    groups = unique_lookup(programs, "product_code", {"enroll_group_id": "enroll_group_id"},
                           prefer=["enroll_group_id"])
    j = budget.join(groups, budget["product_code"] == groups["_lk"], "left")
    code = F.col("product_code")
    return j.select(
        "budget_date", "scenario", "product_code",
        F.coalesce("enroll_group_id", F.lit(-1)).cast("bigint").alias("enroll_group_id"),
        segment(code, 10, 5).alias("programme_code"), segment(code, 18, 1).alias("modality_initial"),
        segment(code, 20, 3).alias("site_code"),
        *COUNT_COLUMNS.values(), *AMOUNT_COLUMNS.values())


def budget_fact(spark: SparkSession, root: str) -> DataFrame:
    """Budget fact by month, scenario and product with the product's group and code segments."""
    return budget_fact_table(load_budget(spark, root), programs_table(read_raw(spark, root, "sis_programs")))


def merge_budget_fact(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert budget rows on the full natural key, so reruns never insert a row twice.

    A NULL product code is one value of the key (NULL and '' compare equal).
    """
    return merge(target, batch, ["budget_date", "scenario", "product_code"], nulls_equal=True)


def budget_vs_actual(spark: SparkSession, root: str, scenario: str = COMPARED_SCENARIO) -> DataFrame:
    """Budgeted enrollments and net sales against actual enrollments per month and product."""
    b = (load_budget(spark, root).filter((F.col("scenario") == scenario.strip()) & F.col("product_code").isNotNull())
         .select(F.col("budget_date").alias("month"), "product_code",
                 F.col("enrollments").alias("budget_enrollments"), F.col("net_sales").alias("budget_net_sales")))
    a = (enrollment_fact(spark, root).filter(F.col("product_code").isNotNull() & F.col("enrollment_date").isNotNull())
         .groupBy(F.trunc("enrollment_date", "month").alias("month"), "product_code")
         .agg(F.count(F.lit(1)).alias("actual_enrollments"), F.sum("net_amount").cast(MONEY).alias("actual_net")))
    return (b.join(a, ["month", "product_code"], "full")
            .select("month", "product_code", "budget_enrollments", "budget_net_sales",
                    F.coalesce("actual_enrollments", F.lit(0)).cast("long").alias("actual_enrollments"),
                    F.coalesce("actual_net", F.lit(0).cast(MONEY)).cast(MONEY).alias("actual_net")))


def load_budget_targets(spark: SparkSession, root: str) -> DataFrame:
    """Budget targets sheet (header in its sixth row) as a typed ten-column targets table; blank rows go."""
    t = promote_header(read_side_file(spark, root, "budget_targets"), "row_no", header_row=6)
    out = t.select(
        _count("idFctBudget").alias("target_id"), date_from_text("idDimFechaBudget", ("dmy_loose",)).alias("target_date"),
        F.trim("idDimEscenarioPresupuesto").alias("scenario"), F.trim("idDimProducto").alias("product_code"),
        _count("numLeadsNetos").alias("net_leads"), _count("numLeadsBrutos").alias("gross_leads"),
        _count("numMatriculas").alias("enrollments"),
        *[european_decimal(c, percent=False).alias(n) for c, n in (
            ("importeMatriculación", "enrollment_amount"), ("importeCaptacion", "acquisition_amount"), ("precioMedio", "average_price"))])
    return out.dropna("all")


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

def _sql_count(x: str) -> str:
    return f"CAST({sql_european_decimal(x)} AS BIGINT)"


BUDGET_ROWS_CTE = f"""
brows AS (
  SELECT CASE WHEN regexp_full_match(trim(fecha), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(trim(fecha), '%d/%m/%Y') AS DATE) END AS budget_date,
         trim(escenario) AS scenario, producto AS product_code, titulacion, centro, sede, modalidad,
         {", ".join(f"{_sql_count(k)} AS {v}" for k, v in COUNT_COLUMNS.items())},
         {", ".join(f"{sql_european_decimal(k)} AS {v}" for k, v in AMOUNT_COLUMNS.items())}
  FROM (SELECT DISTINCT * FROM budget_lines))"""

BUDGET_SQL = f"""WITH {BUDGET_ROWS_CTE}
SELECT budget_date, scenario, product_code, max(titulacion) AS programme, max(centro) AS entity, max(sede) AS site,
       max(modalidad) AS modality, {", ".join(f"CAST(sum({v}) AS BIGINT) AS {v}" for v in COUNT_COLUMNS.values())},
       {", ".join(f"CAST(sum({v}) AS DECIMAL(18,2)) AS {v}" for v in AMOUNT_COLUMNS.values())}
FROM brows GROUP BY 1, 2, 3"""

LEGACY_BUDGET_FACT_SQL = f"""WITH {BUDGET_ROWS_CTE}
SELECT budget_date, scenario, trim(titulacion) AS degree, trim(centro) AS centre, trim(sede) AS site,
       trim(modalidad) AS modality, {", ".join(f"CAST(sum({v}) AS BIGINT) AS {v}" for v in COUNT_COLUMNS.values())},
       {", ".join(f"CAST(sum({v}) AS DECIMAL(18,2)) AS {v}" for v in AMOUNT_COLUMNS.values())}, count(*) AS products
FROM brows GROUP BY 1, 2, 3, 4, 5, 6"""

BUDGET_FACT_SQL = f"""WITH {BUDGET_ROWS_CTE}, {PROGRAMS_CTE},
b AS (SELECT budget_date, scenario, product_code,
             {", ".join(f"CAST(sum({v}) AS BIGINT) AS {v}" for v in COUNT_COLUMNS.values())},
             {", ".join(f"CAST(sum({v}) AS DECIMAL(18,2)) AS {v}" for v in AMOUNT_COLUMNS.values())}
      FROM brows GROUP BY 1, 2, 3),
g AS (SELECT product_code, min(enroll_group_id) AS gid FROM programs GROUP BY 1)
SELECT b.budget_date, b.scenario, b.product_code, CAST(coalesce(g.gid, -1) AS BIGINT) AS enroll_group_id,
       CASE WHEN length(b.product_code) >= 14 THEN substr(b.product_code, 10, 5) END AS programme_code,
       CASE WHEN length(b.product_code) >= 18 THEN substr(b.product_code, 18, 1) END AS modality_initial,
       CASE WHEN length(b.product_code) >= 22 THEN substr(b.product_code, 20, 3) END AS site_code,
       {", ".join(f"b.{v}" for v in (*COUNT_COLUMNS.values(), *AMOUNT_COLUMNS.values()))}
FROM b LEFT JOIN g ON g.product_code = b.product_code"""

BUDGET_VS_ACTUAL_SQL = f"""WITH {BUDGET_ROWS_CTE}, {FACT_CTE},
b AS (SELECT budget_date AS month, product_code, CAST(sum(enrollments) AS BIGINT) AS be,
             CAST(sum(net_sales) AS DECIMAL(18,2)) AS bn
      FROM brows WHERE scenario = 'Budget 2024-25' AND product_code IS NOT NULL GROUP BY 1, 2),
a AS (SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS month, product_code, count(*) AS n,
             CAST(sum(net_amount) AS DECIMAL(18,2)) AS net
      FROM fact WHERE product_code IS NOT NULL AND enrollment_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.month, a.month) AS month, coalesce(b.product_code, a.product_code) AS product_code,
       b.be AS budget_enrollments, b.bn AS budget_net_sales, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_enrollments,
       CAST(coalesce(a.net, 0) AS DECIMAL(18,2)) AS actual_net
FROM b FULL JOIN a ON a.month = b.month AND a.product_code = b.product_code"""
