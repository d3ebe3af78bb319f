"""Sinks against an in-process SQLite database file (no server)."""

from __future__ import annotations

import functools
import os
import sqlite3
import tempfile

import pytest

from aulamart.sources import sinks


@pytest.fixture()
def db():
    folder = tempfile.mkdtemp(prefix="aulamart-sink-")
    path = os.path.join(folder, "serving.db")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE dim (k TEXT, g INTEGER, v TEXT, PRIMARY KEY (k, g))")
    con.execute("CREATE TABLE acc (k TEXT, v TEXT)")
    con.execute("CREATE TABLE acc_staging (k TEXT, v TEXT)")
    con.commit()
    con.close()
    return path


def _rows(path, sql):
    con = sqlite3.connect(path)
    try:
        return sorted(con.execute(sql).fetchall())
    finally:
        con.close()


def test_upsert_updates_and_inserts(spark, db):
    connect = functools.partial(sqlite3.connect, db)
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, g int, v string")
    sinks.publish_upsert(first, "dim", ["k", "g"], connect, partitions=2, batch_size=1)
    second = spark.createDataFrame([("a", 1, "z"), ("c", 2, "w")], "k string, g int, v string")
    sinks.publish_upsert(second, "dim", ["k", "g"], connect)
    assert _rows(db, "SELECT * FROM dim") == [("a", 1, "z"), ("b", 1, "y"), ("c", 2, "w")]
    sinks.publish_insert_new(spark.createDataFrame([("a", 1, "q"), ("d", 1, "n")], "k string, g int, v string"),
                             "dim", ["k", "g"], connect)
    assert _rows(db, "SELECT * FROM dim") == [("a", 1, "z"), ("b", 1, "y"), ("c", 2, "w"), ("d", 1, "n")]


def test_replace_never_doubles(spark, db):
    connect = functools.partial(sqlite3.connect, db)
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    sinks.publish_append(df, "acc", connect, replace=True)
    sinks.publish_append(df, "acc", connect, replace=True)
    assert _rows(db, "SELECT * FROM acc") == [("a", "1"), ("b", "2")]
    sinks.publish_append(df, "acc", connect)
    assert len(_rows(db, "SELECT * FROM acc")) == 4


def test_sink_errors_fail_the_job(spark, db):
    connect = functools.partial(sqlite3.connect, db)
    df = spark.createDataFrame([("a", "1")], "k string, v string")
    with pytest.raises(Exception):
        sinks.publish_append(df, "missing_table", connect)


def test_delete_keys_matches_null_parts(spark, db):
    connect = functools.partial(sqlite3.connect, db)
    con = sqlite3.connect(db)
    con.executemany("INSERT INTO dim VALUES (?, ?, ?)", [("a", None, "x"), ("a", 1, "y")])
    con.commit()
    con.close()
    keys = spark.createDataFrame([("a", None)], "k string, g int")
    sinks.delete_keys(keys, "dim", ["k", "g"], connect)
    assert _rows(db, "SELECT * FROM dim") == [("a", 1, "y")]


def test_funnel_published_twice_leaves_the_same_rows(spark, db):
    from aulamart.plans import publish
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE funnel (tenant TEXT, lead_id TEXT, deal_id TEXT, stage TEXT, PRIMARY KEY (tenant, lead_id, deal_id))")
    con.execute("INSERT INTO funnel VALUES ('A', 'l1', '', 'old')")
    con.commit()
    con.close()
    plan = spark.createDataFrame([("A", "l1", "d1", "won", "upsert"), ("A", "l2", None, "open", "upsert"),
                                  ("B", None, "d3", "open", "upsert"), ("A", "l1", None, None, "delete")],
                                 "tenant string, lead_id string, deal_id string, stage string, action string")
    for _ in range(2):
        publish.send_funnel(plan, "funnel", functools.partial(sqlite3.connect, db))
        assert _rows(db, "SELECT * FROM funnel") == [("A", "l1", "d1", "won"), ("A", "l2", "", "open"), ("B", "", "d3", "open")]


def test_funnel_plan_deletes_only_superseded_rows(spark, sf0001):
    from aulamart.plans import publish
    rows = publish.publish_funnel(spark, sf0001).select("action", *publish.FUNNEL_KEYS).collect()
    current = {tuple(r)[1:] for r in rows if r.action == "upsert"}
    gone = [tuple(r)[1:] for r in rows if r.action == "delete"]
    leads, deals = {(t, lead) for t, lead, deal in current if lead and deal}, {(t, deal) for t, lead, deal in current if lead and deal}
    assert len(gone) == len(set(gone)) and not current & set(gone)
    assert all((t, lead) in leads or (t, deal) in deals for t, lead, deal in gone)


def test_facts_published_twice_are_in_the_database_once(spark, sf0001, db):
    from aulamart.plans import publish
    con = sqlite3.connect(db)
    facts = {table: build(spark, sf0001) for table, (build, _) in publish.FACTS.items()}
    for table, fact in facts.items():
        con.execute(f"CREATE TABLE {table} ({', '.join(fact.columns)}, PRIMARY KEY ({', '.join(publish.FACTS[table][1])}))")
    con.commit()
    con.close()
    connect = functools.partial(sqlite3.connect, db, timeout=60)
    for _ in range(2):
        publish.send_facts(spark, sf0001, connect)
        for table, fact in facts.items():
            assert _rows(db, f"SELECT count(*) FROM {table}") == [(fact.count(),)]
    most = facts["fct_matricula"].agg({"net_amount": "sum"}).first()[0]
    assert abs(_rows(db, "SELECT sum(net_amount) FROM fct_matricula")[0][0] - float(most)) < 0.01


def test_facts_without_a_part_of_their_key_are_not_doubled(spark, db):
    from aulamart.plans import publish
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE budget (budget_date, scenario, product_code, leads, PRIMARY KEY (budget_date, scenario, product_code))")
    con.commit()
    con.close()
    keys = publish.FACTS["fct_budget"][1]
    for leads in (5, 6):
        rows = spark.sql(f"select * from values (date'2025-01-01', 'Base', null, {leads}), (null, 'Base', 'P1', {leads}) as t(budget_date, scenario, product_code, leads)")
        sinks.publish_upsert(publish.fact_rows(rows, keys), "budget", keys, functools.partial(sqlite3.connect, db, timeout=60))
    assert sorted(_rows(db, "SELECT * FROM budget")) == [("1900-01-01", "Base", "P1", 6), ("2025-01-01", "Base", "n/a", 6)]
