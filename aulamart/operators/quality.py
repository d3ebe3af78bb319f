"""Data-quality jobs: repeated keys, control totals and value profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def reconcile_totals(df: DataFrame, keys: Sequence[str], total: str, part: str) -> DataFrame:
    """Booked total (counted once per key) against the sum of its parts."""
    return (df.groupBy(*keys)
            .agg(F.max(total).alias("booked"), F.sum(part).alias("accrued"),
                 F.count(F.lit(1)).alias("day_rows"))
            .withColumn("difference", F.col("accrued") - F.col("booked")))


def profile_values(df: DataFrame, cols: Sequence[str], by: Sequence[str], id_col: str,
                   date_col: str) -> DataFrame:
    """Each distinct value per column (and ``by``), with row count, distinct ids and latest date.

    One scan: the columns are unpivoted into (column, value) rows and aggregated together.
    """
    long = df.select(*by, id_col, date_col,
                     F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in cols])).alias("_cv"))
    return (long.groupBy(*by, "_cv.column", "_cv.value")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(id_col).alias("ids"),
                 F.max(date_col).alias("last_date")))
