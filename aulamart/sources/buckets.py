"""Tables kept in buckets of neighbouring keys, so that a merge rewrites only the buckets it touches.

Ids are given out in order, so the rows that one day adds or changes lie close together. A bucket
holds the rows whose ids share all but their last bits. Its files are never changed: a merge
writes the buckets it touches to a new folder, and the new state of the table names that folder for
them and the old ones for all others.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Rows that a bucket should hold at most when a table is first stored.
BUCKET_ROWS = 1_000_000
BUCKET = "key_bucket"
#: A bucket's rows are dealt out in so many parts, which can go to different tasks.
SLICES = 8
SLICE = "key_slice"
#: Rows that one task places, about.
TASK_ROWS = 100_000
#: Parts a folder into the rows of a table and those that it leaves out.
LISTED = "listed"
#: How a state is stored as a column.
STATE = "STRUCT<schema: STRING, shift: INT, buckets: ARRAY<STRUCT<bucket: BIGINT, folder: STRING, rows: BIGINT>>>"


def key_number(df: DataFrame, key: str | Column) -> Column:
    """A key column as a number: itself where it is one, else a hash. An expression has to be a number."""
    if isinstance(key, str) and isinstance(df.schema[key].dataType, StringType):
        return F.coalesce(F.col(key).try_cast("bigint"), F.xxhash64(key))
    return F.coalesce((F.col(key) if isinstance(key, str) else key).cast("bigint"), F.lit(0))


def choose_shift(df: DataFrame, key: str | Column, bucket_rows: int = BUCKET_ROWS) -> int:
    """The most bits that buckets can leave out of the key and still hold ``bucket_rows`` rows on average.

    Ids may come from several ranges with wide gaps, so what counts is how many buckets would have rows.
    """
    shifts = range(0, 64, 3)
    number = key_number(df, key)
    used = df.agg(F.count("*").alias("rows"), *(F.approx_count_distinct(F.shiftright(number, shift)).alias(f"s{shift}") for shift in shifts)).first()
    return max((shift for shift in shifts if used["rows"] <= bucket_rows * used[f"s{shift}"]), default=0)


@dataclass(frozen=True)
class BucketedTable:
    """One state of a table: for each bucket its folder and how many rows it has."""

    schema: str
    shift: int
    buckets: dict[int, tuple[str, int]] = field(default_factory=dict)

    @classmethod
    def empty(cls, df: DataFrame, shift: int) -> BucketedTable:
        return cls(df.schema.json(), shift)

    @classmethod
    def from_row(cls, row) -> BucketedTable:
        return cls(row["schema"], row["shift"], {b["bucket"]: (b["folder"], b["rows"]) for b in row["buckets"]})

    def to_row(self) -> tuple:
        return self.schema, self.shift, [(bucket, *where) for bucket, where in sorted(self.buckets.items())]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.buckets.values())

    def buckets_of(self, df: DataFrame, key: str | Column) -> set[int]:
        """The buckets in which the keys of ``df`` belong."""
        return {row[0] for row in df.select(F.shiftright(key_number(df, key), self.shift)).distinct().collect()}

    def read(self, spark: SparkSession, only: Collection[int] | None = None) -> DataFrame:
        """The rows of the table, or of some buckets."""
        schema = StructType.fromJson(json.loads(self.schema))
        folders = [f"{folder}/{BUCKET}={bucket}" for bucket, (folder, rows) in sorted(self.buckets.items())
                   if rows and (only is None or bucket in only)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def rows_in(self, only: Collection[int]) -> int:
        """How many rows some buckets have."""
        return sum(rows for bucket, (_, rows) in self.buckets.items() if bucket in only)

    def place(self, df: DataFrame, key: str | Column, rows: int) -> DataFrame:
        """``df``, which has about so many ``rows``, dealt out by bucket and slice; these follow as columns."""
        number = key_number(df, key)
        placed = df.withColumns({BUCKET: F.shiftright(number, self.shift), SLICE: F.pmod(F.xxhash64(number), F.lit(SLICES))})
        return placed.repartition(max(1, -(-rows // TASK_ROWS)), BUCKET, SLICE)

    def replace(self, placed: DataFrame, touched: Collection[int], folder: str) -> BucketedTable:
        """The table with the rows of the buckets ``touched`` replaced by ``placed`` rows, written to the new ``folder``."""
        _write(placed, folder, BUCKET)
        return self._moved(placed.drop(BUCKET, SLICE), touched, folder, _count(placed.sparkSession, folder))

    def _moved(self, df: DataFrame, touched: Collection[int], folder: str, rows: dict[int, int]) -> BucketedTable:
        return BucketedTable(df.schema.json(), self.shift, self.buckets | {bucket: (folder, rows.get(bucket, 0)) for bucket in touched})


def replace_both(table: BucketedTable, left_out: BucketedTable, placed: DataFrame, listed: Column, touched: Collection[int],
                 folder: str) -> tuple[BucketedTable, BucketedTable]:
    """Replace buckets of a table by the ``listed`` of the ``placed`` rows, and those of a second one by the others, in one write."""
    _write(placed.withColumn(LISTED, F.coalesce(listed, F.lit(False))), folder, LISTED, BUCKET)
    rows = placed.drop(BUCKET, SLICE)
    parts = {part: f"{folder}/{LISTED}={part}" for part in ("true", "false")}
    found = _count(placed.sparkSession, folder, LISTED)
    return tuple(state._moved(rows, touched, parts[part], {bucket: n for (of, bucket), n in found.items() if of == part})
                 for state, part in ((table, "true"), (left_out, "false")))


def _write(placed: DataFrame, folder: str, *by: str) -> None:
    placed.drop(SLICE).write.partitionBy(*by).option("compression", "zstd").parquet(folder)


def _count(spark: SparkSession, folder: str, *by: str) -> dict:
    """Written rows by bucket, or by the columns ``by`` and the bucket."""
    schema = StructType([*(StructField(name, StringType()) for name in by), StructField(BUCKET, LongType())])
    found = spark.read.schema(schema).parquet(folder).groupBy(*by, BUCKET).count().collect()
    return {tuple(row[:-1]) if by else row[0]: row[-1] for row in found}
