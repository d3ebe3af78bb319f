"""Values of the catalogue dimensions and the budget merge on hand-written rows."""

from __future__ import annotations

from aulamart.plans import budget, catalog


def test_training_type_codes(spark):
    rows = spark.sql("select * from values ('Máster'), (' máster '), ('CFGS'), ('Gran Grado'), ('Curso de Idiomas'), (null) as t(v)")
    got = [r.code for r in rows.select(catalog.training_type_code(rows.v).alias("code")).collect()]
    assert got == ["02", "02", "12", "14", "00", "00"]


def test_specialties_meet_their_canonical_name(spark, tmp_path):
    # made-up programmes, named with accents, plurals and an alias
    names = ["Enfermería", "ENFERMERIA", "Deportes", "Tecnología", "Astrología", "  ", None]
    values = ", ".join("(null)" if n is None else f"('{n}')" for n in names)
    spark.sql(f"select named_struct('especialidad', cast(v as string)) metas from values {values} as t(v)").write.parquet(f"{tmp_path}/sis_programs.parquet")
    got = {r.specialty: (r.code, r.variants) for r in catalog.specialty_dim(spark, str(tmp_path)).collect()}
    assert got == {"ENFERMERÍA": ("NU", ["ENFERMERIA", "Enfermería"]), "DEPORTE": ("SP", ["Deportes"]), "INFORMÁTICA": ("IT", ["Tecnología"]),
                   "ASTROLOGÍA": ("n/a", ["Astrología"]), "n/a": ("n/a", [])}


def test_budget_reruns_replace_rows_and_insert_none_twice(spark):
    def rows(*values):
        return spark.createDataFrame(values, "budget_date string, scenario string, product_code string, leads int")

    stored = rows(("2025-01-01", "Base", "P1", 1), ("2025-01-01", "Base", None, 2), ("2025-02-01", "Base", "P1", 3))
    batch = rows(("2025-01-01", "Base", "P1", 10), ("2025-01-01", "Base", None, 20), ("2025-01-01", "Alto", "P1", 30))
    want = {("2025-01-01", "Base", "P1", 10), ("2025-01-01", "Base", None, 20), ("2025-02-01", "Base", "P1", 3), ("2025-01-01", "Alto", "P1", 30)}
    once = budget.merge_budget_fact(stored, batch)
    for state in (once, budget.merge_budget_fact(once, batch)):
        found = [tuple(r) for r in state.select("budget_date", "scenario", "product_code", "leads").collect()]
        assert len(found) == 4 and set(found) == want
