"""Dimension operators: surrogate keys, the unknown member, SCD1/SCD2, calendars.

Surrogate keys never depend on partitioning: existing members keep their keys, and new
members are numbered after the current maximum in a fixed order of their natural key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.operators.windows import number_rows

UNKNOWN = "n/a"


def assign_keys(existing: DataFrame, members: DataFrame, natural_key: str | Sequence[str],
                key_col: str = "key") -> DataFrame:
    """Members with stable surrogate keys.

    ``existing`` holds (natural key…, ``key_col``, …); ``members`` the current members. Every
    existing member keeps its key; a member not yet in ``existing`` gets the existing maximum
    plus its rank among the new members in ascending binary order of the natural key. The
    output has the columns of ``existing`` plus ``is_new``. Re-running with the output as
    ``existing`` changes nothing.
    """
    nk = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    new = members.select(*nk).distinct().join(existing.select(*nk), nk, "left_anti")
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    numbered = number_rows(new, nk, name=key_col, offset=top)
    extra = [c for c in existing.columns if c not in nk and c != key_col]
    numbered = numbered.select(*nk, key_col, *[F.lit(None).cast(existing.schema[c].dataType).alias(c)
                                               for c in extra])
    return (existing.withColumn("is_new", F.lit(0))
            .unionByName(numbered.select(*existing.columns).withColumn("is_new", F.lit(1))))


def ensure_unknown(dim: DataFrame, key_col: str | None, natural_key: str,
                   values: dict[str, object] | None = None) -> DataFrame:
    """Exactly one unknown member (key −1, natural key 'n/a'); stray copies are removed."""
    stray = F.col(natural_key) == UNKNOWN
    if key_col:
        stray = stray | (F.col(key_col) == -1)
    kept = dim.filter(~F.coalesce(stray, F.lit(False)))
    vals = dict(values or {})
    vals.setdefault(natural_key, UNKNOWN)
    if key_col:
        vals.setdefault(key_col, -1)
    row = dim.sparkSession.range(1).select(*[
        (F.lit(vals[c]) if c in vals else F.lit(None)).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns])
    return kept.unionByName(row)


def distinct_members(values: DataFrame, col: str, blank_excluded: bool = True) -> DataFrame:
    """Distinct non-NULL (and non-blank) values of ``col``, as delivered, plus 'n/a'."""
    v = values.select(F.col(col).alias(col)).filter(F.col(col).isNotNull())
    if blank_excluded:
        v = v.filter(F.trim(F.col(col)) != "")
    return v.filter(F.col(col) != UNKNOWN).distinct().unionByName(
        values.sparkSession.range(1).select(F.lit(UNKNOWN).alias(col)))


def scd1(existing: DataFrame, source: DataFrame, natural_key: str, key_col: str = "key") -> DataFrame:
    """Overwrite attributes under stable surrogate keys; members missing from source stay."""
    keyed = assign_keys(existing.select(natural_key, key_col), source, natural_key, key_col)
    attrs = [c for c in source.columns if c != natural_key]
    fresh = keyed.join(source, natural_key, "inner").select(natural_key, key_col, *attrs)
    stale = existing.join(source.select(natural_key), natural_key, "left_anti").select(natural_key, key_col, *attrs)
    return fresh.unionByName(stale)


def store_members(current: DataFrame, stored: DataFrame | None, as_of: Column) -> DataFrame:
    """The stored state of dimensions after one more load of their members.

    ``current`` holds (dimension, member, attributes…), unique on the first two. Known members keep
    ``member_key`` and their created stamp; changed attributes replace the old ones and move the updated
    stamp. New members of a dimension get its highest key so far plus their rank in binary order; the
    unknown member has −1. Members that are no longer delivered stay as they are.
    """
    names = ["dimension", "member"]
    attrs = [c for c in current.columns if c not in names]
    now = current.select(*names, F.struct(*attrs).alias("now"))
    if stored is None:
        old = now.limit(0).select(*names, F.col("now").alias("was"), F.lit(0).cast("bigint").alias("old_key"),
                                  as_of.alias("created_stamp"), as_of.alias("updated_stamp"))
    else:
        old = stored.select(*names, F.struct(*attrs).alias("was"), F.col("member_key").alias("old_key"), "created_stamp", "updated_stamp")
    new = now.select(*names).filter(F.col("member") != UNKNOWN).join(old.select(*names), names, "left_anti")
    numbered = number_rows(new, names, name="number")
    before = numbered.groupBy("dimension").agg((F.min("number") - 1).alias("before"))
    top = old.groupBy("dimension").agg(F.greatest(F.max("old_key"), F.lit(0)).alias("top"))
    new_key = F.col("number") - F.col("before") + F.coalesce("top", F.lit(0))
    keys = numbered.join(before, "dimension").join(top, "dimension", "left").select(*names, new_key.alias("new_key"))
    changed = F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("was"))
    return (now.join(old, names, "full").join(keys, names, "left")
            .select(*names, F.coalesce("old_key", "new_key", F.lit(-1)).cast("bigint").alias("member_key"),
                    F.coalesce("created_stamp", as_of).alias("created_stamp"),
                    F.when(changed, as_of).otherwise(F.col("updated_stamp")).alias("updated_stamp"),
                    F.coalesce("now", "was").alias("now"))
            .select("dimension", "member", "member_key", "created_stamp", "updated_stamp", "now.*"))


def scd2_replay(snapshots: DataFrame, key: str, as_of: str, tracked: Column,
                attrs: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to",
                active: str = "active") -> DataFrame:
    """Type-2 history from a series of full snapshots, replayed in ``as_of`` order.

    Equivalent to applying each snapshot in turn: a key without an open version opens one;
    when the open version's ``tracked`` value and the snapshot's differ (both non-NULL), the
    open version closes the day before and a new one opens. Changes to or from NULL open
    nothing, keys missing from a snapshot stay open. Because a version only ever changes to
    a non-NULL value, the open version's value is the last non-NULL value seen so far, so
    the replay is one window pass per key instead of one merge per day.
    """
    w = Window.partitionBy(key).orderBy(as_of)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    t = snapshots.withColumn("_tv", tracked)
    t = (t.withColumn("_first_tv", F.first("_tv").over(w.rowsBetween(Window.unboundedPreceding,
                                                                      Window.unboundedFollowing)))
          .withColumn("_row", F.row_number().over(w))
          .withColumn("_prev_tv", F.last("_tv", ignorenulls=True).over(prior)))
    opens = (F.col("_row") == 1) | (
        F.col("_first_tv").isNotNull() & F.col("_tv").isNotNull() & (F.col("_tv") != F.col("_prev_tv")))
    versions = t.filter(opens)
    vw = Window.partitionBy(key).orderBy(as_of)
    nxt = F.lead(as_of).over(vw)
    return versions.select(
        key, *attrs,
        F.when(nxt.isNull(), 1).otherwise(0).alias(active),
        F.col(as_of).alias(valid_from),
        F.date_sub(nxt, 1).alias(valid_to))


def date_dimension(spark: SparkSession, start: str | Column, end: str | Column,
                   fiscal_start_month: int = 9) -> DataFrame:
    """One row per date in [start, end] with calendar, fiscal and academic-year attributes.

    The fiscal year starts on the first day of ``fiscal_start_month`` and is named by the
    calendar year it starts in; fiscal quarters are three-month blocks from that month;
    the academic year reads ``Y/Y+1``; Sunday is weekday 1; Monday–Friday are working days.
    """
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    e = F.lit(end).cast("date") if isinstance(end, str) else end
    days = spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    d = F.col("date_key")
    shifted = (F.month(d) - fiscal_start_month + 12) % 12
    fiscal_year = F.when(F.month(d) >= fiscal_start_month, F.year(d)).otherwise(F.year(d) - 1)
    return days.select(
        d.alias("date_key"),
        F.to_timestamp(d).alias("date_time"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.date_format(d, "EEE").alias("weekday_short"),
        F.dayofweek(d).alias("weekday_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.trunc(d, "month").alias("first_of_month"),
        F.last_day(d).alias("last_of_month"),
        F.year(d).alias("year"),
        (F.floor(shifted / 3) + 1).cast("int").alias("fiscal_quarter"),
        F.concat(F.lit("Q"), (F.floor(shifted / 3) + 1).cast("int").cast("string")).alias("quarter_name"),
        (shifted + 1).cast("int").alias("fiscal_month"),
        fiscal_year.cast("int").alias("fiscal_year"),
        F.concat(fiscal_year.cast("string"), F.lit("/"), (fiscal_year + 1).cast("string")).alias("academic_year"),
        F.dayofweek(d).between(2, 6).alias("is_working_day"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def fiscal_year_of(d: Column, fiscal_start_month: int = 9) -> Column:
    return F.when(F.month(d) >= fiscal_start_month, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def fiscal_month_of(d: Column, fiscal_start_month: int = 9) -> Column:
    return (((F.month(d) - fiscal_start_month + 12) % 12) + 1).cast("int")


def fiscal_quarter_of(d: Column, fiscal_start_month: int = 9) -> Column:
    return (F.floor(((F.month(d) - fiscal_start_month + 12) % 12) / 3) + 1).cast("int")


def time_dimension(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day: key hour*100+minute, 'HH:MM:00' label, 12-hour clock, AM/PM."""
    m = spark.range(1440)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return m.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("label"),
        hour.alias("hour"), minute.alias("minute"),
        F.when(hour == 0, 12).when(hour > 12, hour - 12).otherwise(hour).cast("int").alias("hour12"),
        F.when(hour >= 12, "PM").otherwise("AM").alias("am_pm"),
    )


def scd2_step(history: DataFrame, source: DataFrame, key: str, tracked: Column, as_of: str,
              attrs: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to",
              active: str = "active") -> DataFrame:
    """One day of type-2 maintenance: new history after the snapshot ``source`` at ``as_of``.

    ``tracked`` is an expression over the attribute columns (for example the upper-cased,
    trimmed team). A key whose open version's tracked value differs from the snapshot's (both
    non-NULL) is closed the day before and reopened at ``as_of``; new keys are opened; absent
    keys stay open. Closed versions pass through unchanged. Presence markers, not NULL
    values, tell which side a key was found on.
    """
    day = F.lit(as_of).cast("date")
    cols = [key, *attrs, active, valid_from, valid_to]
    open_rows = history.filter(F.col(active) == 1)
    closed = history.filter(F.coalesce(F.col(active) != 1, F.lit(True))).select(*cols)
    h = open_rows.select(*cols).withColumn("_tv", tracked).withColumn("_in_h", F.lit(True))
    src = source.select(key, *attrs).withColumn("_tv", tracked).withColumn("_in_s", F.lit(True))
    j = h.alias("h").join(src.alias("s"), key, "full")
    in_h = F.col("_in_h").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = in_h & in_s & F.coalesce(F.col("h._tv") != F.col("s._tv"), F.lit(False))
    old = [F.col(f"h.{a}").alias(a) for a in attrs]
    keep_open = j.filter(in_h & ~changed).select(key, *old, F.col(f"h.{active}").alias(active),
                                                 F.col(f"h.{valid_from}").alias(valid_from),
                                                 F.col(f"h.{valid_to}").alias(valid_to))
    close = j.filter(changed).select(key, *old, F.lit(0).alias(active), F.col(f"h.{valid_from}").alias(valid_from),
                                     F.date_sub(day, 1).alias(valid_to))
    opened = j.filter(in_s & (changed | ~in_h)).select(key, *[F.col(f"s.{a}").alias(a) for a in attrs],
                                                       F.lit(1).alias(active), day.alias(valid_from),
                                                       F.lit(None).cast("date").alias(valid_to))
    return closed.unionByName(keep_open).unionByName(close).unionByName(opened)
