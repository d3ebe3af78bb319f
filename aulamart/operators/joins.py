"""Join patterns of the warehouse: dimension lookups, reconciliations and key tests.

Broadcast decisions are left to Spark's size-checked planner: the session's
``autoBroadcastJoinThreshold`` and adaptive execution broadcast a side only once its
measured size is under the limit and fall back to a sort-merge join above it. Lookups make
the dimension side unique on the join key first, so a lookup can never multiply fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unique_lookup(dim: DataFrame, key: str | Column, values: dict[str, str | Column],
                  prefer: Sequence[str | Column] = ()) -> DataFrame:
    """Dimension reduced to one row per join key: the row with the least ``prefer`` tuple.

    Returns columns ``_lk`` (the key) and one column per entry of ``values``. The reduction is
    an aggregate, so it combines partially before shuffling.
    """
    payload = F.struct(*[_c(v).alias(n) for n, v in values.items()])
    order = F.struct(*[_c(p) for p in prefer], payload) if prefer else payload
    picked = (dim.select(_c(key).alias("_lk"), payload.alias("_p"), order.alias("_o"))
              .filter(F.col("_lk").isNotNull())
              .groupBy("_lk").agg(F.min_by("_p", "_o").alias("_p")))
    return picked.select("_lk", *[F.col(f"_p.{n}").alias(n) for n in values])


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str | Column,
           values: dict[str, str | Column], defaults: dict[str, object] | None = None,
           prefer: Sequence[str | Column] = ()) -> DataFrame:
    """Left-join ``values`` of ``dim`` onto ``fact``; a miss takes the default (−1, 'n/a', …).

    Row count of ``fact`` is preserved because the dimension is made unique on the key.
    """
    lk = unique_lookup(dim, dim_key, values, prefer)
    joined = fact.join(lk, _c(fact_key) == F.col("_lk"), "left")
    defaults = defaults or {}
    added = [F.coalesce(F.col(n), F.lit(defaults[n])).alias(n) if n in defaults else F.col(n) for n in values]
    return joined.select(*[F.col(f"`{c}`") for c in fact.columns if c not in values], *added)


def reconcile(left: DataFrame, right: DataFrame, left_id: str, right_link: str,
              right_id: str, scope: Sequence[str] = ()) -> DataFrame:
    """Full outer equi-join of two id sets tagged 1 (left only), 2 (both), 3 (right only).

    ``left`` carries ``left_id``; ``right`` carries ``right_id`` and ``right_link`` (its
    pointer to a left id). Blank or NULL links match nothing and stay out of the join. Output: scope columns,
    ``left_id``, ``right_id``, ``record_type``.
    """
    lf = left.select(*scope, F.col(left_id).alias("_l"))
    rt = right.select(*scope, F.col(right_id).alias("_r"),
                      F.when(F.trim(F.col(right_link)) != "", F.col(right_link)).alias("_link"))
    cond = [lf["_l"] == rt["_link"]] + [lf[s] == rt[s] for s in scope]
    j = lf.join(rt.filter("_link is not null"), cond, "full")
    scope_cols = [F.coalesce(lf[s], rt[s]).alias(s) for s in scope]
    rtype = (F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), 2)
             .when(F.col("_l").isNotNull(), 1).when(F.col("_r").isNotNull(), 3).otherwise(-1))
    found = j.select(*scope_cols, F.col("_l").alias(left_id), F.col("_r").alias(right_id), rtype.alias("record_type"))
    unlinked = rt.filter("_link is null").select(
        *scope, F.lit(None).cast(lf.schema["_l"].dataType).alias(left_id), F.col("_r").alias(right_id),
        F.when(F.col("_r").isNotNull(), 3).otherwise(-1).alias("record_type"))
    return found.unionByName(unlinked)


def reconcile_any(left: DataFrame, right: DataFrame, left_id: str, left_link: str,
                  right_id: str, right_link: str, scope: Sequence[str] = ()) -> DataFrame:
    """Full outer join where either side may hold the link, without a nested-loop join.

    Equivalent to ``left FULL JOIN right ON right.link = left.id OR left.link = right.id``:
    the matching pairs are the distinct union of two equi-joins, and a row is unmatched only
    if it matches by neither link (two anti joins). Blank links are dropped before joining
    so they cannot pile into one hot partition. Output: scope, ``left_id``, ``right_id``,
    ``record_type`` (1 left only, 2 pair, 3 right only).
    """
    def nonblank(c):
        return F.when(F.trim(F.col(c)) != "", F.col(c))

    lf = left.select(*scope, F.col(left_id).alias("_l"), nonblank(left_link).alias("_ll"))
    rt = right.select(*scope, F.col(right_id).alias("_r"), nonblank(right_link).alias("_rl"))
    by_right = (lf.select(*scope, "_l").join(
        rt.filter(F.col("_rl").isNotNull()).select(*scope, "_r", F.col("_rl").alias("_l")),
        [*scope, "_l"]))
    by_left = (lf.filter(F.col("_ll").isNotNull()).select(*scope, "_l", F.col("_ll").alias("_r"))
               .join(rt.select(*scope, "_r"), [*scope, "_r"]))
    pairs = by_right.select(*scope, "_l", "_r").unionByName(by_left.select(*scope, "_l", "_r")).distinct()
    left_only = lf.select(*scope, "_l").join(pairs.select(*scope, "_l"), [*scope, "_l"], "left_anti")
    right_only = rt.select(*scope, "_r").join(pairs.select(*scope, "_r"), [*scope, "_r"], "left_anti")
    out = (pairs.withColumn("record_type", F.lit(2))
           .unionByName(left_only.withColumn("_r", F.lit(None).cast("string")).withColumn("record_type", F.lit(1)))
           .unionByName(right_only.withColumn("_l", F.lit(None).cast("string")).withColumn("record_type", F.lit(3))))
    return out.select(*scope, F.col("_l").alias(left_id), F.col("_r").alias(right_id), "record_type")


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def rows_with_match(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (each row once)."""
    return df.join(other.select(*keys), list(keys), "left_semi")


def segment(code: str | Column, start: int, length: int) -> Column:
    """Fixed-position segment of a code (1-based); NULL when the code is NULL or too short."""
    c = _c(code)
    return F.when(F.length(c) >= start + length - 1, F.substring(c, start, length))


def coalesce_sources(a: DataFrame, b: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full join of two sources on ``key``; each shared column prefers ``a``'s value."""
    shared = [c for c in a.columns if c in b.columns and c not in key]
    only_a = [c for c in a.columns if c not in b.columns]
    only_b = [c for c in b.columns if c not in a.columns]
    j = a.alias("a").join(b.alias("b"), list(key), "full")
    return j.select(*key, *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in shared],
                    *[F.col(f"a.{c}") for c in only_a], *[F.col(f"b.{c}") for c in only_b])


def lookup_with_fallback(fact: DataFrame, routes: Sequence[tuple[DataFrame, str | Column, str]],
                         value: str, name: str, default: object = -1) -> DataFrame:
    """Resolve ``name`` through the first route that hits: each route is (dim, fact key, dim key).

    Every route is a left lookup of its own (dimensions made unique on their key); the result
    is the first non-NULL, otherwise ``default``.
    """
    out = fact
    hits = []
    for i, (dim, fkey, dkey) in enumerate(routes):
        out = lookup(out, dim, fkey, dkey, {f"_route{i}": value})
        hits.append(F.col(f"_route{i}"))
    return out.withColumn(name, F.coalesce(*hits, F.lit(default))).drop(*[f"_route{i}" for i in range(len(routes))])


def map_then_lookup(fact: DataFrame, raw: str, mapping: DataFrame, map_from: str, map_to: str,
                    dim: DataFrame, dim_key: str, value: str, name: str, default: Column | object = -1) -> DataFrame:
    """Raw label → mapping table → dimension value; unmapped labels are looked up as they are."""
    m = lookup(fact, mapping, raw, map_from, {"_mapped": map_to})
    m = m.withColumn("_mapped", F.coalesce(F.col("_mapped"), F.col(raw)))
    m = lookup(m, dim, "_mapped", dim_key, {name: value})
    dflt = default if isinstance(default, Column) else F.lit(default)
    return m.withColumn(name, F.coalesce(F.col(name), dflt)).drop("_mapped")


def validate_domain(df: DataFrame, col: str, domain: DataFrame, domain_col: str,
                    aliases: dict[str, str] | None = None, unknown: str = "n/a") -> DataFrame:
    """Recode aliases, then keep values found in the domain; others → ``unknown``; NULL stays NULL."""
    c = F.col(col)
    if aliases:
        amap = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        c = F.coalesce(F.try_element_at(amap, c), c)
    d = domain.select(F.col(domain_col).alias("_dv")).distinct().withColumn("_hit", F.lit(True))
    j = df.withColumn("_rec", c).join(d, F.col("_rec") == F.col("_dv"), "left")
    return j.withColumn(col, F.when(F.col("_rec").isNull(), F.lit(None))
                        .when(F.col("_hit"), F.col("_rec")).otherwise(F.lit(unknown))).drop("_rec", "_dv", "_hit")


def lookup_aggregate(df: DataFrame, other: DataFrame, key: str, agg: Column, name: str,
                     default: object | None = None) -> DataFrame:
    """Attach an aggregate of ``other`` per key (a correlated scalar subquery as a join)."""
    a = other.groupBy(key).agg(agg.alias(name))
    out = df.join(a, key, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(default))) if default is not None else out


def attach_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Attach constant columns as literals, without a join."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def lookup_version(fact: DataFrame, history: DataFrame, key: str, day: str, values: Sequence[str],
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """``fact`` with the ``values`` that its ``key`` had on ``day``, from a type-2 history; NULL if none held then.

    Both bounds of a version belong to it, and an open end is NULL. The history becomes one row per
    key with its versions in order, so no row is joined with all of them, nor multiplied. Of
    versions that overlap the later one counts.
    """
    versions = (history.filter(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).groupBy(F.col(key).alias("_lk"))
                .agg(F.sort_array(F.collect_list(F.struct(valid_from, valid_to, *values))).alias("_versions")))
    held = F.filter("_versions", lambda v: (v[valid_from] <= F.col(day)) & (v[valid_to].isNull() | (v[valid_to] >= F.col(day))))
    joined = fact.join(versions, F.col(key) == F.col("_lk"), "left").withColumn("_version", F.try_element_at(held, F.lit(-1)))
    return joined.select(*[F.col(f"`{c}`") for c in fact.columns if c not in values], *[F.col(f"_version.{v}").alias(v) for v in values])
