"""Read the raw extract tables of one warehouse root.

A root is a folder holding one Parquet dataset per raw table (``<root>/<table>.parquet``),
as the daily loads deliver them. Each read uses the declared schema, so a job that touches
three columns scans three columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.session import ensure_utc
from aulamart.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Extracts:
    """The extracts under ``root`` that were delivered later than ``after`` and not later than ``until``.

    Every job takes it in place of the root folder and then sees only those rows; the dates reach
    the Parquet scan as filters. Tables without an extract date are read whole, unless
    ``changed_at`` names the instant that dates their rows.
    """
    root: str
    after: str | None = None
    until: str | None = None
    changed_at: dict[str, str] = field(default_factory=dict)

    def of(self, df: DataFrame, name: str) -> DataFrame:
        if name in self.changed_at:
            day = F.to_date(self.changed_at[name])
        elif "extract_date" in df.columns and name != SIDE_FILES:
            day = F.col("extract_date")
        else:
            return df
        if self.after:
            df = df.filter(day > F.lit(self.after).cast("date"))
        return df.filter(day <= F.lit(self.until).cast("date")) if self.until else df


SIDE_FILES = "side_files"


def read_raw(spark: SparkSession, root: str | Extracts, name: str) -> DataFrame:
    """One raw extract table with its declared schema."""
    ensure_utc(spark)
    if isinstance(root, Extracts):
        return root.of(read_raw(spark, root.root, name), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_side_file(spark: SparkSession, root: str | Extracts, name: str) -> DataFrame:
    """The rows of one sheet among the files that arrive beside the extracts."""
    return read_raw(spark, root, SIDE_FILES).filter(F.col(name).isNotNull()).select(f"{name}.*")


def read_parquet_drop(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A budget or lookup drop in Parquet, dated or not; the schema is optional for sheets."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _new_version_path(base_path: str) -> str:
    import time
    import uuid
    return f"{base_path.rstrip('/')}/version={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, base_path: str,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Replace catalog table ``name`` with ``df`` in one switch; readers never see it empty.

    The new state is written to a fresh version folder under ``base_path`` first. The name is a
    view of one version, and is pointed at the new one only after that write has committed, so
    its columns and partitions change with it in one metastore operation. A failed write leaves
    the previous version in place, and the new state may read the current table, since it never
    overwrites the files it reads. Earlier version folders are kept for the caller's retention
    policy. Returns the new folder.
    """
    path = _new_version_path(base_path)
    df.write.mode("error").partitionBy(*partition_by).parquet(path)
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in partition_by
                     else f"`{f.name}`" for f in df.schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")
    return path


def merge_into_table(spark: SparkSession, name: str, base_path: str, new_state, initial: DataFrame) -> str:
    """Apply ``new_state(current) -> DataFrame`` to table ``name`` and switch to the result.

    ``initial`` is the (usually empty) state used when the table does not exist yet.
    """
    current = spark.table(name) if table_exists(spark, name) else initial
    return replace_table(spark, new_state(current), name, base_path)
