"""Pick, number and span rows per key.

Picking one row per key is written as ``row_number() = 1``: Spark then drops all but the first
row of each key in every task before the shuffle, so a key that holds a third of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import cut_lineage


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or least ``order`` tuple.

    The ordering compares the ``order`` columns left to right, with NULL lowest, so "latest
    non-NULL value" is simply the maximum. The winning row keeps every column of ``df``, and a
    column that nobody reads afterwards is never scanned. Of rows equal in all of ``order`` any
    one wins: callers add columns to it where such rows are not copies.
    """
    best = Window.partitionBy(*keys).orderBy(*[c.desc() if latest else c.asc() for c in _names(order)])
    return df.withColumn("_place", F.row_number().over(best)).filter("_place = 1").drop("_place")


def latest_with_span(df: DataFrame, keys: Sequence[str], ts: str, attrs: Sequence[str],
                     tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Latest attributes per key with first-seen and last-seen times, in one aggregate."""
    rank = F.struct(F.col(ts), *_names(tie_break))
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), rank).alias("_latest"),
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
    ).select(*keys, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "first_seen", "last_seen")


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  name: str = "row_number", limit: Column | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, … by ``order``; keep those ``<= limit`` if given."""
    w = Window.partitionBy(*keys).orderBy(*_names(order))
    out = df.withColumn(name, F.row_number().over(w))
    return out.filter(F.col(name) <= limit) if limit is not None else out


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number",
                offset: int | Column = 0) -> DataFrame:
    """Consecutive numbers 1..n (plus ``offset``) over a whole table in ``order``.

    The sorted rows are stored once, each with its partition and its place there, and both the
    numbers and the row count of each partition come from that copy, so they always agree. Only
    one count per partition is broadcast. ``order`` must be a total order (unique) so the
    numbering is the same on every run.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy("_part").agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    local = F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    return (stored.join(F.broadcast(starts), "_part")
            .withColumn(name, (F.col("_start") + local + offset_col).cast("bigint"))
            .drop("_part", "_at", "_start"))


def collapse_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Per key, each column's first non-NULL value in ``order`` (ascending).

    One aggregate: ``min_by`` over the rows where that column is not NULL, so it combines
    partially before the shuffle.
    """
    rank = F.struct(*_names(order))
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.min_by(F.when(F.col(c).isNotNull(), F.col(c)),
                                            F.when(F.col(c).isNotNull(), rank)).alias(c) for c in cols])


def pivot_first(df: DataFrame, keys: Sequence[str], name: str, value: str, values: Sequence[str],
                default: object | None = None) -> DataFrame:
    """Long → wide with an explicit value list (no discovery job): the first value per name."""
    out = df.groupBy(*keys).pivot(name, list(values)).agg(F.first(value, ignorenulls=True))
    if default is not None:
        out = out.fillna({v: default for v in values})
    return out


def consolidate_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Collapse conflicting attributes with a per-column maximum."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def union_sources(dfs: Sequence[DataFrame], mappings: Sequence[dict[str, str | Column]]) -> DataFrame:
    """``UNION ALL`` of sources after projecting each through its column mapping."""
    parts = [d.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in m.items()])
             for d, m in zip(dfs, mappings)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """``UNION`` without duplicates, aligned by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union aligned by name; columns missing from a batch are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
