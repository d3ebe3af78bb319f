"""How long deals take to close, open ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.functions.parse import utc_date
from aulamart.plans.crm import CRM_CTE, LOST_STAGE, WON_STAGES, load_crm_deals


def survival_curve(spells: DataFrame, group: str) -> DataFrame:
    """Kaplan–Meier estimate: the share of each group still open after every day on which some closed.

    ``spells`` has ``group``, ``day``, how long each was watched, and ``closed``, whether it ended then. One that is
    still open counts among those at risk up to its day. Adds the day by which half had closed.
    """
    days = spells.groupBy(group, "day").agg(F.count("*").alias("left"), F.count_if("closed").alias("closed"))
    from_day = Window.partitionBy(group).orderBy(F.col("day").desc())
    days = days.withColumn("at_risk", F.sum("left").over(from_day)).filter("closed > 0")
    upto_day = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = days.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(upto_day))
    median = F.min(F.when(F.col("open_share") <= 0.5, F.col("day"))).over(Window.partitionBy(group))
    return curve.select(group, "day", "at_risk", "closed", "open_share", median.alias("median_days"))


def deal_closing_curve(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """For each business line, the share of deals still open after a number of days, as known on ``as_of``."""
    deals = load_crm_deals(spark, root)
    closed = F.col("stage").isin(LOST_STAGE, *WON_STAGES)
    end = F.when(closed, F.col("closing_date")).otherwise(F.lit(as_of).cast("date"))
    spells = deals.select("business_line", F.datediff(end, utc_date("created_time")).alias("day"), closed.alias("closed"))
    return survival_curve(spells.filter("day >= 0"), "business_line")


# --- reference SQL (DuckDB) for testing the job above -------------------------------------

DEAL_CLOSING_CURVE_SQL = f"""WITH {CRM_CTE},
spells AS (
  SELECT business_line, stage IN ('Perdido', 'Matriculado', 'NEC') AS closed,
         date_diff('day', CAST(created_time AS DATE), CASE WHEN stage IN ('Perdido', 'Matriculado', 'NEC') THEN closing_date ELSE DATE '2025-08-31' END) AS day
  FROM deals_all),
ends AS (SELECT business_line, day, count(*) AS closed FROM spells WHERE closed AND day >= 0 GROUP BY 1, 2),
risks AS (SELECT e.business_line, e.day, count(*) AS at_risk, any_value(e.closed) AS closed
          FROM ends e JOIN spells s ON s.business_line = e.business_line AND s.day >= e.day GROUP BY 1, 2),
curve AS (SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY business_line ORDER BY day) AS open_share FROM risks)
SELECT business_line, CAST(day AS INTEGER) AS day, at_risk, closed, open_share,
       CAST(min(day) FILTER (WHERE open_share <= 0.5) OVER (PARTITION BY business_line) AS INTEGER) AS median_days FROM curve"""
