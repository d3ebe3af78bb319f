"""Reference tables: countries, nationality, the study catalogue and mapping sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.operators.clean import fill_by_type
from aulamart.operators.dimensions import UNKNOWN, ensure_unknown
from aulamart.operators.merge import upsert
from aulamart.operators.windows import pick_per_key, union_distinct
from aulamart.plans.crm import campaign_origin_mapping
from aulamart.sources.tables import read_raw, read_side_file

COUNTRY_COLUMNS = ["id", "nombre", "name", "nombre_nacionalidad", "iso2", "iso3"]


def countries_table(raw: DataFrame) -> DataFrame:
    """Silver country table: one row per id, NULL text as ''."""
    return fill_by_type(pick_per_key(raw.select(*COUNTRY_COLUMNS), ["id"], ["nombre"]))


def load_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country reference as the silver country table."""
    return countries_table(read_raw(spark, root, "countries"))


def merge_countries(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a country drop into the country table by id."""
    return upsert(target, batch, ["id"])


def country_dim(spark: SparkSession, root: str) -> DataFrame:
    """Gold country dimension with the unknown member −1."""
    c = load_countries(spark, root).select("id", "nombre", "name", "iso2", "iso3")
    return ensure_unknown(c, "id", "nombre", {"name": UNKNOWN, "iso2": UNKNOWN, "iso3": UNKNOWN})


def nationality_dim(spark: SparkSession, root: str) -> DataFrame:
    """The country dimension reused as nationality."""
    c = load_countries(spark, root).select("id", F.col("nombre_nacionalidad").alias("nationality"), "iso2")
    return ensure_unknown(c, "id", "nationality", {"iso2": UNKNOWN})


def load_reference_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Reference tables in one long table of (table, key, value, attribute), one row per table and key.

    countries (id, name, ISO code), the study catalogue (code, programme, training type), the study,
    modality and site mappings (label in lower case and trimmed, canonical name) and the campaign
    origins (source, channel, type and medium). Of several canonical names of a label the least stays.
    """
    def rows(df: DataFrame, table: str | Column, key: str | Column, value: str, attribute: str | Column) -> DataFrame:
        return df.select((F.lit(table) if isinstance(table, str) else table).alias("table"), key.alias("key"),
                         F.col(value).alias("value"), (F.col(attribute) if isinstance(attribute, str) else attribute).alias("attribute"))

    none = F.lit(None).cast("string")
    labels = read_side_file(spark, root, "label_mappings")
    parts = [
        rows(load_countries(spark, root), "country", F.col("id").cast("string"), "nombre", "iso2"),
        rows(read_side_file(spark, root, "studies"), "study", F.upper(F.trim("study_code")), "programme_name", "training_type"),
        rows(labels, F.concat("sheet", F.lit("_mapping")), F.lower(F.trim("label")), "canonical", none),
        rows(campaign_origin_mapping(read_side_file(spark, root, "campaign_origins")), "campaign_origin_mapping",
             F.col("origin"), "channel", F.concat_ws("|", "type", "medium"))]
    return pick_per_key(union_distinct(parts).filter(F.col("key") != ""), ["table", "key"], ["value", "attribute"], latest=False)


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

COUNTRIES_SQL = """
SELECT id, coalesce(nombre, '') AS nombre, coalesce(name, '') AS name,
       coalesce(nombre_nacionalidad, '') AS nombre_nacionalidad, coalesce(iso2, '') AS iso2, coalesce(iso3, '') AS iso3
FROM countries"""

COUNTRY_DIM_SQL = """
SELECT id, nombre, name, iso2, iso3 FROM countries WHERE id <> -1 AND nombre <> 'n/a'
UNION ALL SELECT -1, 'n/a', 'n/a', 'n/a', 'n/a'"""

NATIONALITY_DIM_SQL = """
SELECT id, nombre_nacionalidad AS nationality, iso2 FROM countries WHERE id <> -1 AND nombre_nacionalidad <> 'n/a'
UNION ALL SELECT -1, 'n/a', 'n/a'"""
