"""JSON drops from the source APIs: one day's folder, or a numbered series of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_path(root: str, run_date: str, name: str = "") -> str:
    """Folder (or file / prefix glob) of one day's drop: ``<root>/yyyy/MM/dd/<name>``."""
    y, m, d = run_date.split("-")
    return f"{root.rstrip('/')}/{y}/{m}/{d}/{name}".rstrip("/")


def read_json_drop(spark: SparkSession, root: str, run_date: str, name: str = "", schema: str | None = None,
                   multiline: bool = True) -> DataFrame:
    """One day's JSON drop as a DataFrame, with an explicit schema when given."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema:
        reader = reader.schema(schema)
    return reader.json(drop_path(root, run_date, name))


def read_paged_json(spark: SparkSession, path: str, record_schema: str, records: str = "data",
                    token: str = "next_page_token", page_pattern: str = r"page[=_-]?([0-9]+)") -> DataFrame:
    """Records of a numbered series of JSON pages, up to where the series breaks off.

    Each file is one page: ``{records: [...], "info": {token: ...}}``; its number comes from the
    file path (``page_pattern``). Pages are taken in number order from 1 and the series stops
    at the first missing number, at the first malformed page (not included), or after the first
    page whose next-page token is empty (included). The stopping point is found from the small
    per-page table with anti joins and a scalar subquery; the records are exploded only for the
    pages kept, all on the executors. Output: the record fields plus ``page``.
    """
    schema = (f"{records} ARRAY<STRUCT<{record_schema}>>, info STRUCT<{token}: STRING, more_records: BOOLEAN>, "
              "_corrupt_record STRING")
    raw = (spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").schema(schema).json(path)
           .withColumn("page", F.regexp_extract(F.col("_metadata.file_path"), page_pattern, 1).cast("int")))
    bad = F.col("_corrupt_record").isNotNull() | F.col(records).isNull()
    pages = raw.select("page", bad.alias("bad"),
                       (F.coalesce(F.trim(F.col(f"info.{token}")), F.lit("")) == "").alias("is_last"))
    present = pages.select("page").distinct()
    after = present.select((F.col("page") + 1).alias("page"))
    gaps = after.join(present, "page", "left_anti").unionByName(
        present.sparkSession.range(1).select(F.lit(1).alias("page")).join(present, "page", "left_anti"))
    stops = (gaps.select("page")
             .unionByName(pages.filter(F.col("bad")).select("page"))
             .unionByName(pages.filter(F.col("is_last") & ~F.col("bad")).select((F.col("page") + 1).alias("page"))))
    cut = stops.agg(F.min("page"))
    kept = raw.filter((F.col("page") >= 1) & (F.col("page") < cut.scalar()))
    return kept.select("page", F.inline(F.col(records)))
