"""Generic operators on small rows built here, including odd rows (NULLs, blanks, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aulamart.operators import clean, dimensions, joins, merge, windows


def test_scd2_step_day_by_day_equals_replay(spark, sf0001):
    from aulamart.session import cut_lineage
    from aulamart.sources.tables import read_raw
    raw = read_raw(spark, sf0001, "crm_users")
    attrs = ["full_name", "email", "team", "site"]
    tracked = F.upper(F.trim("team"))
    dates = [r[0] for r in raw.select("extract_date").distinct().orderBy("extract_date").collect()]
    empty = raw.limit(0).select(F.col("id"), *attrs, F.lit(1).alias("active"),
                                F.col("extract_date").alias("valid_from"), F.col("extract_date").alias("valid_to"))
    hist = empty
    for d in dates:
        hist = cut_lineage(dimensions.scd2_step(hist, raw.filter(F.col("extract_date") == d), "id", tracked,
                                                d.isoformat(), attrs))
    replay = dimensions.scd2_replay(raw, "id", "extract_date", tracked, attrs)
    cols = ["id", *attrs, "active", "valid_from", "valid_to"]
    a, b = hist.select(*cols), replay.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scd2_step_worked_example(spark):
    d = dt.date
    hist = spark.createDataFrame([("a1", "North", 1, d(2024, 1, 1), None)],
                                 "id string, team string, active int, valid_from date, valid_to date")
    snap = spark.createDataFrame([("a1", "South"), ("a2", "East")], "id string, team string")
    out = dimensions.scd2_step(hist, snap, "id", F.upper(F.trim("team")), "2024-03-10", ["team"]).collect()
    got = sorted((r.id, r.team, r.active, r.valid_from, r.valid_to) for r in out)
    assert got == [("a1", "North", 0, d(2024, 1, 1), d(2024, 3, 9)), ("a1", "South", 1, d(2024, 3, 10), None),
                   ("a2", "East", 1, d(2024, 3, 10), None)]
    same = spark.createDataFrame([("a1", "NORTH ")], "id string, team string")
    out2 = dimensions.scd2_step(hist, same, "id", F.upper(F.trim("team")), "2024-03-10", ["team"])
    assert out2.count() == 1


def test_upsert_is_idempotent_and_null_safe(spark):
    t = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "k int, v string, w string")
    s = spark.createDataFrame([(1, "a", "new"), (3, "c", None)], "k int, v string, w string")
    once = merge.upsert_changed(t, s, ["k"], ["v", "w"])
    twice = merge.upsert_changed(once, s, ["k"], ["v", "w"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", "new"), (2, "b", "x"), (3, "c", None)]


def test_merge_variants(spark):
    t = spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], "k int, v string, w string")
    s = spark.createDataFrame([(1, "z", "r"), (3, "c", "s")], "k int, v string, w string")
    assert sorted(tuple(r) for r in merge.insert_missing(t, s, ["k"]).collect()) == [
        (1, "a", "p"), (2, "b", "q"), (3, "c", "s")]
    assert sorted(tuple(r) for r in merge.upsert_columns(t, s, ["k"], ["k", "v"]).collect()) == [
        (1, "z", "p"), (2, "b", "q"), (3, "c", None)]
    wide = spark.createDataFrame([(1, "z", "r", 9)], "k int, v string, w string, extra int")
    ev = merge.upsert_evolving(t, wide, ["k"])
    assert "extra" in ev.columns and sorted(r.extra for r in ev.collect() if r.extra) == [9]
    nk = spark.createDataFrame([(None, "n", "o")], "k string, v string, w string")
    tk = spark.createDataFrame([("", "old", "o")], "k string, v string, w string")
    guard = merge.upsert_if(tk, nk, ["k"], lambda a, b: F.lit(True)).collect()
    assert [(r.v) for r in guard] == ["n"]


def test_soft_delete_worked_example(spark):
    deals = spark.createDataFrame([("A", 1), ("A", 2), ("B", 2)], "source string, id int")
    live = spark.createDataFrame([("A", 1), ("B", 2), ("B", None)], "source string, id int")
    out = {(r.source, r.id): r.active for r in merge.soft_delete_missing(deals, live, ["source", "id"]).collect()}
    assert out == {("A", 1): 1, ("A", 2): 0, ("B", 2): 1}


def test_drop_superseded_promotes(spark):
    # Day 1 had (L1, -) and (-, D1); day 2 pairs them.
    df = spark.createDataFrame([("L1", None), (None, "D1"), ("L1", "D1"), ("L2", None)], "l string, d string")
    out = sorted((r.l or "", r.d or "") for r in merge.drop_superseded(df, "l", "d").collect())
    assert out == [("L1", "D1"), ("L2", "")]


def test_delete_where_keeps_null(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted((r.x or 0) for r in merge.delete_where(df, F.col("x") > 2).collect()) == [0, 1]


def test_collapse_first_and_pivot(spark):
    df = spark.createDataFrame([("e", 2, None, "b"), ("e", 1, "x", None), ("e", 3, "y", "c")],
                               "k string, o int, a string, b string")
    r = windows.collapse_first(df, ["k"], ["o"]).first()
    assert (r.o, r.a, r.b) == (1, "x", "b")
    long = spark.createDataFrame([("e", "fee", 1), ("e", "tuition", 2), ("f", "fee", 3)], "k string, n string, v int")
    wide = {r.k: (r.fee, r.tuition) for r in windows.pivot_first(long, ["k"], "n", "v", ["fee", "tuition"], 0).collect()}
    assert wide == {"e": (1, 2), "f": (3, 0)}


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    assert windows.union_distinct([a, b]).count() == 2
    c = spark.createDataFrame([(3,)], "k int")
    assert windows.union_batches([a, c]).filter(F.col("v").isNull()).count() == 1
    u = windows.union_sources([a, c], [{"id": "k", "label": "v"}, {"id": "k", "label": F.lit("n/a")}])
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x"), (3, "n/a")]


def test_number_rows_with_payload_columns(spark):
    n = 2_000_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("payload"))
    low, high, distinct = windows.number_rows(df, ["k"]).agg(F.min("row_number"), F.max("row_number"), F.countDistinct("row_number")).first()
    assert (low, high, distinct) == (1, n, n)


def test_number_rows_is_consecutive_and_stable(spark):
    df = spark.range(1000).select(F.format_string("k%04d", "id").alias("k")).repartition(9)
    out = windows.number_rows(df, ["k"], offset=10).collect()
    nums = {r.k: r.row_number for r in out}
    assert sorted(nums.values()) == list(range(11, 1011))
    assert nums["k0000"] == 11 and nums["k0999"] == 1010


def test_lookup_keeps_row_count_and_prefers_lowest(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "code string")
    dim = spark.createDataFrame([("a", 5), ("a", 2), ("c", 1)], "code string, id int")
    out = joins.lookup(fact, dim, "code", "code", {"id": "id"}, {"id": -1}, prefer=["id"]).collect()
    assert sorted((r.code or "", r.id) for r in out) == [("", -1), ("a", 2), ("a", 2), ("b", -1)]


def test_coalesce_sources_and_fallback(spark):
    a = spark.createDataFrame([(1, "x", None), (2, None, "p")], "k int, v string, w string")
    b = spark.createDataFrame([(2, "y", "q"), (3, "z", "r")], "k int, v string, w string")
    got = sorted(tuple(r) for r in joins.coalesce_sources(a, b, ["k"]).collect())
    assert got == [(1, "x", None), (2, "y", "p"), (3, "z", "r")]
    fact = spark.createDataFrame([("P1", "FP"), ("P9", "Grado"), ("P8", "x")], "product string, line string")
    by_product = spark.createDataFrame([("P1", 10)], "product string, inst int")
    by_line = spark.createDataFrame([("Grado", 20)], "line string, inst int")
    out = joins.lookup_with_fallback(fact, [(by_product, "product", "product"), (by_line, "line", "line")],
                                     "inst", "institution")
    assert sorted((r.product, r.institution) for r in out.collect()) == [("P1", 10), ("P8", -1), ("P9", 20)]


def test_validate_domain_and_map_then_lookup(spark):
    df = spark.createDataFrame([("Espana",), ("Francia",), (None,), ("Narnia",)], "pais string")
    dom = spark.createDataFrame([("España",), ("Francia",)], "nombre string")
    out = [r.pais for r in joins.validate_domain(df, "pais", dom, "nombre", {"Espana": "España"}).collect()]
    assert sorted(out, key=str) == sorted(["España", "Francia", None, "n/a"], key=str)
    facts = spark.createDataFrame([("online ",), ("Presencial",)], "raw string")
    mapping = spark.createDataFrame([("online ", "Online")], "raw string, norm string")
    dim = spark.createDataFrame([("Online", 1), ("Presencial", 2)], "name string, id int")
    got = sorted((r.raw, r.mod_id) for r in joins.map_then_lookup(
        facts, "raw", mapping, "raw", "norm", dim, "name", "id", "mod_id").collect())
    assert got == [("Presencial", 2), ("online ", 1)]


def test_survive_and_names(spark):
    df = spark.createDataFrame([("", "lead"), (None, "lead2"), ("deal", "x")], "d string, l string")
    plain = [r.v for r in clean.survive(df, {"v": ["d", "l"]}).collect()]
    blank = [r.v for r in clean.survive(df, {"v": ["d", "l"]}, blank_as_null=True).collect()]
    assert plain == ["", "lead2", "deal"] and blank == ["lead", "lead2", "deal"]
    names = clean.normalize_column_names(spark.createDataFrame([(1, 2, 3)], "`Año Inicio` int, `ano.inicio` int, `utm-Src` int"),
                                         strip_prefixes=("utm_",)).columns
    assert names == ["ano_inicio", "ano_inicio_2", "src"]


def test_promote_header(spark):
    from aulamart.sources.sheets import promote_header
    sheet = spark.createDataFrame([(0, "Report", None), (1, "fecha", None), (2, "01/09/2023", "x")],
                                  "_row long, c0 string, c1 string")
    out = promote_header(sheet, "_row", 1)
    assert out.columns == ["fecha", "col_1"] and out.count() == 1


def test_seed_table_fills_missing_only(spark):
    t = spark.createDataFrame([("S1", "old")], "code string, name string")
    out = merge.seed_table(t, [("S1", "new"), ("S2", "two")], "code string, name string", ["code"])
    assert sorted(tuple(r) for r in out.collect()) == [("S1", "old"), ("S2", "two")]


@pytest.mark.parametrize("text, value", [("1.234,56", "1234.56"), ("12,5", "12.50"), ("40%", "40.00"),
                                         (" 1234.50 ", "1234.50"), ("n/a", None), ("", None), ("1,2,3", None)])
def test_european_numbers(spark, text, value):
    from aulamart.functions.parse import european_decimal
    got = spark.createDataFrame([(text,)], "s string").select(european_decimal("s").alias("v")).first().v
    assert (str(got) if got is not None else None) == value
