"""Dimension and report jobs against reference SQL, and dimension operator properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.plans import catalog, reference
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (catalog.site_dim, catalog.SITE_DIM_SQL),
    (catalog.vertical_dim, catalog.VERTICAL_DIM_SQL),
    (catalog.business_type_dim, catalog.BUSINESS_TYPE_DIM_SQL),
    (catalog.charge_concept_dim, catalog.CHARGE_CONCEPT_DIM_SQL),
    (catalog.modality_dim, catalog.MODALITY_DIM_SQL),
    (catalog.enrollment_status_dim, catalog.ENROLLMENT_STATUS_DIM_SQL),
    (catalog.programme_dim, catalog.PROGRAMME_DIM_SQL),
    (catalog.product_dim, catalog.PRODUCT_DIM_SQL),
    (catalog.student_dim, catalog.STUDENT_DIM_SQL),
    (catalog.date_dimension, catalog.DATE_DIMENSION_SQL),
    (reference.load_countries, reference.COUNTRIES_SQL),
    (reference.country_dim, reference.COUNTRY_DIM_SQL),
    (reference.nationality_dim, reference.NATIONALITY_DIM_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_fiscal_calendar_examples(spark):
    from aulamart.operators.dimensions import date_dimension
    rows = {r.date_key.isoformat(): r for r in date_dimension(spark, "2024-08-31", "2024-09-01").collect()}
    a, b = rows["2024-08-31"], rows["2024-09-01"]
    assert (a.fiscal_year, a.fiscal_quarter, a.fiscal_month) == (2023, 4, 12)
    assert (b.fiscal_year, b.fiscal_quarter, b.fiscal_month, b.academic_year) == (2024, 1, 1, "2024/2025")
    assert (b.weekday_name, b.weekday_number, b.is_weekend) == ("Sunday", 1, True)


def test_time_dimension_examples(spark):
    from aulamart.operators.dimensions import time_dimension
    t = {r.time_key: r for r in time_dimension(spark).collect()}
    assert len(t) == 1440
    assert (t[5].label, t[5].hour12, t[5].am_pm) == ("00:05:00", 12, "AM")
    assert (t[1200].hour12, t[1200].am_pm) == (12, "PM")


def test_unknown_member_is_unique(spark):
    from aulamart.operators.dimensions import ensure_unknown
    dim = spark.createDataFrame([(-1, "n/a"), (5, "n/a"), (1, "a")], "key long, name string")
    out = ensure_unknown(dim, "key", "name").collect()
    assert sorted((r.key, r.name) for r in out) == [(-1, "n/a"), (1, "a")]


def test_assign_keys_survives_repartitioning(spark):
    from aulamart.operators.dimensions import assign_keys
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "name string, key long")
    members = spark.createDataFrame([(x,) for x in "abcdefgh"], "name string")
    one = assign_keys(existing, members.repartition(1), "name", "key")
    many = assign_keys(existing, members.repartition(7), "name", "key")
    assert sorted(one.collect()) == sorted(many.collect())
    keys = {r.name: r.key for r in one.collect()}
    assert keys == {"b": 1, "d": 2, "a": 3, "c": 4, "e": 5, "f": 6, "g": 7, "h": 8}


def test_parse_mixed_dates_examples(spark):
    from aulamart.functions.parse import mixed_date
    df = spark.createDataFrame([("3/4/1990",), ("03/04/1990",), ("1990-04-03 00:00:00",), ("-",), ("",),
                                ("31/02/1990",), ("1990-04-03T10:00:00.000Z",)], "raw string")
    got = [r.d for r in df.select(mixed_date("raw").alias("d")).collect()]
    iso = [d.isoformat() if d else None for d in got]
    assert iso == ["1990-04-03", "1990-04-03", "1990-04-03", None, None, None, "1990-04-03"]
