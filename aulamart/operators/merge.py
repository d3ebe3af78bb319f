"""Merges of a source batch into a table state, as ``(target, source) → new target``.

Parquet tables have no MERGE, so every incremental load is written as one full outer join
between the target and the source on the business key, with presence markers telling which
side matched (never key nullness, since key parts may legitimately be NULL). The result is the
new table state as a lazy DataFrame; writing it is the caller's single write.

Source batches must be unique on the key. The check is part of the plan: a count per key
over the same hash partitioning the join uses, so it costs no extra shuffle, and a repeated
key fails the job instead of silently multiplying rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.operators.windows import pick_per_key

Condition = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def _key_expr(df_col: Callable[[str], Column], key: str, nulls_equal: bool) -> Column:
    c = df_col(key)
    return F.coalesce(c.cast("string"), F.lit("")) if nulls_equal else c


def reject_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str = "source",
                          nulls_equal: bool = False) -> DataFrame:
    """``df`` unchanged, but the job fails if any key occurs more than once."""
    part = [_key_expr(F.col, k, nulls_equal) for k in keys]
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    guard = F.when(F.col("_key_rows") > 1,
                   F.raise_error(F.concat(F.lit(f"repeated key in {what} batch: "),
                                          F.to_json(F.struct(*[F.col(k) for k in keys])))))
    return counted.filter(F.coalesce(guard.cast("boolean"), F.lit(True))).drop("_key_rows")


def null_safe_changed(columns: Sequence[str]) -> Condition:
    """Condition: some column differs, NULL equal to NULL and different from any value."""
    def cond(t, s):
        diffs = [~t(c).eqNullSafe(s(c)) for c in columns]
        out = diffs[0]
        for d in diffs[1:]:
            out = out | d
        return out
    return cond


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
          update: bool = True, update_when: Condition | None = None, insert: bool = True,
          columns: Sequence[str] | None = None, nulls_equal: bool = False,
          evolve: bool = False, created_col: str | None = None, updated_col: str | None = None,
          as_of: Column | None = None, check_unique: bool = True) -> DataFrame:
    """New state of ``target`` after merging ``source`` on ``keys``.

    update       replace matched rows (only where ``update_when(t, s)`` holds, if given)
    insert       add source rows whose key is not in the target
    columns      write only these columns on update (others keep their value) and insert
                 (others NULL); default: every target column
    nulls_equal  NULL and '' key parts compare equal
    evolve       source columns missing from the target are added to it as typed NULLs
    created_col / updated_col / as_of
                 audit stamps: both set to ``as_of`` on insert; the updated stamp moves to
                 ``as_of`` on update while the created stamp is kept
    """
    if evolve:
        tcols = set(target.columns)
        for f in source.schema.fields:
            if f.name not in tcols:
                target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    if check_unique:
        source = reject_duplicate_keys(source, keys, nulls_equal=nulls_equal)
    all_cols = target.columns
    stamp_cols = {c for c in (created_col, updated_col) if c}
    written = [c for c in (columns or all_cols) if c not in stamp_cols]
    tgt = target.select(*[F.col(c).alias(f"t__{c}") for c in all_cols], F.lit(True).alias("_in_t"))
    src_cols = [c for c in source.columns if c in set(all_cols) | set(keys)]
    src = source.select(*[F.col(c).alias(f"s__{c}") for c in src_cols], F.lit(True).alias("_in_s"))

    def t(c: str) -> Column:
        return F.col(f"t__{c}")

    def s(c: str) -> Column:
        return F.col(f"s__{c}")

    cond = None
    for k in keys:
        eq = _key_expr(t, k, nulls_equal) == _key_expr(s, k, nulls_equal)
        cond = eq if cond is None else cond & eq
    joined = tgt.join(src, cond, "full")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    matched = in_t & in_s
    do_update = matched & (update_when(t, s) if update_when else F.lit(True)) if update else F.lit(False)
    do_insert = in_s & ~in_t if insert else F.lit(False)
    kept = joined.filter(in_t | do_insert)
    stamp = as_of if as_of is not None else F.current_date()
    out = []
    for c in all_cols:
        if c == created_col:
            val = F.when(do_insert, stamp).otherwise(t(c))
        elif c == updated_col:
            val = F.when(do_insert | do_update, stamp).otherwise(t(c))
        elif c in written and c in src_cols:
            val = F.when(do_update | do_insert, s(c)).otherwise(t(c))
        elif c in keys:
            val = F.when(do_insert, s(c)).otherwise(t(c))
        else:
            val = F.when(do_insert, F.lit(None)).otherwise(t(c))
        out.append(val.cast(target.schema[c].dataType).alias(c))
    return kept.select(*out)


def stamp_changes(new: DataFrame, old: DataFrame | None, keys: Sequence[str], as_of: Column,
                  newest: Sequence[str] = (), carried: Sequence[str] = (),
                  place: Callable[[DataFrame], DataFrame] = lambda rows: rows, placed_by: Sequence[str] = (),
                  created_col: str = "created_stamp", updated_col: str = "updated_stamp") -> DataFrame:
    """Rows with the day on which each came and the day of its last real change.

    ``old`` is the stamped state before. With ``newest``, new and old rows are versions, and of each key
    the one with the greatest ``newest`` columns stays. Without, ``new`` is the whole table, and old rows
    that it lacks are gone. NULL equals NULL, and the ``carried`` columns don't count as changes.

    ``place`` deals the rows out by the columns ``placed_by``, which it adds and which follow from the
    keys. Versions are then picked and compared where they lie, so no row moves more than once.
    """
    if old is None:
        rows = place(new)
        rows = pick_per_key(rows, [*placed_by, *keys], newest) if newest else rows
        return rows.withColumn(created_col, as_of).withColumn(updated_col, as_of)
    unknown = F.lit(None).cast("date")
    rows = place(new.withColumns({created_col: unknown, updated_col: unknown, "_stored": F.lit(False)})
                 .unionByName(old.withColumn("_stored", F.lit(True))))
    of_key = Window.partitionBy(*placed_by, *keys).orderBy(*([F.col(c).desc() for c in newest] or ["_stored"]))
    values = F.struct(*[c for c in new.columns if c not in keys and c not in carried])
    was = F.first(F.when(F.col("_stored"), F.struct(values.alias("values"), created_col, updated_col)), ignorenulls=True)
    rows = rows.withColumns({"_was": was.over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
                             "_place": F.row_number().over(of_key)})
    kept = values.eqNullSafe(F.col("_was.values"))
    return rows.filter("_place = 1" if newest else "not _stored").withColumns({
        created_col: F.coalesce(f"_was.{created_col}", as_of),
        updated_col: F.coalesce(F.when(kept, F.col(f"_was.{updated_col}")), as_of)}).drop("_stored", "_was", "_place")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest."""
    return merge(target, source, keys)


def upsert_changed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], created_col: str | None = None,
                   updated_col: str | None = None, as_of: Column | None = None) -> DataFrame:
    """Update a row only when a tracked column changed (NULL-safely); move only its updated stamp."""
    return merge(target, source, keys, update_when=null_safe_changed(tracked),
                 created_col=created_col, updated_col=updated_col, as_of=as_of)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert unseen keys; never update existing rows."""
    return merge(target, source, keys, update=False)


def upsert_if(target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Condition) -> DataFrame:
    """Update when ``condition`` holds; NULL and '' key parts are equal."""
    return merge(target, source, keys, update_when=condition, nulls_equal=True)


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Write only ``columns``: others are kept on update, NULL on insert."""
    return merge(target, source, keys, columns=columns)


def upsert_evolving(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert, adding source columns the target lacks."""
    return merge(target, source, keys, evolve=True)


def high_water_mark(df: DataFrame, col: str, by: Sequence[str] = (),
                    default: str = "1900-01-01") -> DataFrame:
    """Latest loaded value, overall or per ``by``; ``default`` when there is none."""
    agg = F.coalesce(F.max(col), F.lit(default).cast(df.schema[col].dataType)).alias("mark")
    return df.groupBy(*by).agg(agg)


def incremental_slice(source: DataFrame, target: DataFrame, ts: str, target_ts: str | None = None,
                      default: str = "1900-01-01") -> DataFrame:
    """Source rows strictly later than the target's high-water mark.

    The mark is a scalar subquery, so the plan stays lazy and no cross join is needed.
    """
    mark = high_water_mark(target, target_ts or ts, default=default)
    return source.filter(F.col(ts) > mark.scalar())


def soft_delete_missing(target: DataFrame, live_ids: DataFrame, keys: Sequence[str],
                        flag: str = "active") -> DataFrame:
    """Set ``flag`` to 0 on rows whose key is absent from the live snapshot, 1 otherwise.

    The snapshot is reduced to distinct non-NULL keys first, so a NULL id cannot blank out
    the whole comparison the way ``NOT IN`` would.
    """
    live = (live_ids.select(*keys).dropna().distinct().withColumn("_live", F.lit(1)))
    return (target.join(live, list(keys), "left")
            .withColumn(flag, F.coalesce(F.col("_live"), F.lit(0)).cast("int"))
            .drop("_live").select(*target.columns, *([flag] if flag not in target.columns else [])))


def drop_superseded(df: DataFrame, left_key: str, right_key: str, scope: Sequence[str] = ()) -> DataFrame:
    """Drop left-only and right-only rows once a paired row shares their id."""
    paired = df.filter(F.col(left_key).isNotNull() & F.col(right_key).isNotNull())
    left_ids = paired.select(*scope, left_key).distinct()
    right_ids = paired.select(*scope, right_key).distinct()
    left_only = df.filter(F.col(right_key).isNull() & F.col(left_key).isNotNull()).join(
        left_ids, [*scope, left_key], "left_anti")
    right_only = df.filter(F.col(left_key).isNull() & F.col(right_key).isNotNull()).join(
        right_ids, [*scope, right_key], "left_anti")
    return paired.unionByName(left_only).unionByName(right_only)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; NULL keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def update_from(target: DataFrame, lookup: DataFrame, keys: Sequence[str], cols: Sequence[str],
                keep_on_miss: bool = True) -> DataFrame:
    """Overwrite ``cols`` from a lookup that is unique on ``keys``; a miss keeps the old value."""
    lk = lookup.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(lk, list(keys), "left")
    for c in cols:
        new = F.coalesce(F.col(f"_new_{c}"), F.col(c)) if keep_on_miss else F.col(f"_new_{c}")
        joined = joined.withColumn(c, new)
    return joined.select(*target.columns)


def seed_table(target: DataFrame, rows: list[tuple], schema: str, keys: Sequence[str],
               update: bool = False) -> DataFrame:
    """Merge literal reference rows (legal entities, tenants, verticals) into a table.

    The seed is a handful of rows given in code; by default seeds only fill missing keys.
    """
    seed = target.sparkSession.createDataFrame(rows, schema)
    return merge(target, seed.select(*target.columns), keys, update=update)
