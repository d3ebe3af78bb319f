"""Keep the current-state calls table up to date while call extracts arrive as a stream.

Each micro-batch of raw deliveries is reduced to one row per call and merged into the calls
table with the load's ordering (latest extract, final end time, longest duration). That
merge is a maximum, so it is idempotent and order-free: a batch replayed after a restart,
late deliveries, or batches arriving out of extract order all end in the same table as a
single load of everything.

The table is partitioned by the month a call started in. A call's start never changes
between deliveries (only its end and duration do), and re-deliveries come within weeks, so a
micro-batch touches a few recent months and rewrites only those partitions (dynamic
partition overwrite), after its merge result has been written to the checkpoint folder so
the overwrite never reads the files it replaces. Progress is kept by the streaming
checkpoint, so a stopped query resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.plans.calls import CALL_COLUMNS, CALL_ORDER, apply_call_batch, call_rows
from aulamart.operators.windows import pick_per_key
from aulamart.session import checkpoint_root
from aulamart.sources.schemas import RAW_SCHEMAS

PARTITION = "start_month"
STATE_COLUMNS = ["id", "extract_date", *[c for c in CALL_COLUMNS if c != "id"]]


def _start_month():
    return F.date_format(F.col("started_at"), "yyyy-MM")


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the calls table has been written (its first batch committed)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def upsert_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one micro-batch of raw call deliveries into the month-partitioned calls table."""
    spark = batch.sparkSession
    rows = pick_per_key(call_rows(batch), ["id"], CALL_ORDER).select(*STATE_COLUMNS).withColumn(PARTITION, _start_month())
    touched = [r[0] for r in rows.select(PARTITION).distinct().collect()]
    if not touched:
        return
    checkpoint_root(spark)
    if _table_exists(spark, table_path):
        current = spark.read.parquet(table_path).filter(F.col(PARTITION).isin(touched))
    else:
        current = rows.limit(0)
    merged = apply_call_batch(current.drop(PARTITION), rows.drop(PARTITION)).withColumn(PARTITION, _start_month())
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(table_path))


def start_current_state(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from a folder of call extracts into the calls table at ``table_path``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["call_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, _id: upsert_batch(df, table_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The calls table as the stream maintains it, in the columns of the batch load."""
    return spark.read.parquet(table_path).select(*CALL_COLUMNS)
