"""How many different people called, over any span of days, from one small summary per day.

A summary holds a sketch of the day's callers. Sketches of several days merge into that of all
their callers, where a person who called on many of them counts once. So no report rereads the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.functions.parse import epoch_to_timestamp, utc_date
from aulamart.plans.calls import load_calls
from aulamart.plans.people import PHONE_DIGITS
from aulamart.session import scratch_path
from aulamart.sources.tables import Extracts, read_raw

#: Bits of a sketch's size. The usual error is 0.8 %, and three times that is rare.
SKETCH_BITS = 14
SPANS = {"callers_day": 1, "callers_30d": 30, "callers_365d": 365}


def day_summaries(calls: DataFrame) -> DataFrame:
    """Inbound calls per day, with a sketch of their callers. Callers are told apart by the end of their number."""
    digits = F.regexp_replace("raw_digits", "[^0-9]", "")
    caller = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    inbound = F.col("direction") == "inbound"
    rows = calls.select(utc_date("started_at").alias("day"), inbound.alias("inbound"), F.when(inbound, caller).alias("caller"))
    return rows.groupBy("day").agg(F.count_if("inbound").alias("calls"), F.hll_sketch_agg("caller", SKETCH_BITS).alias("callers"))


def store_summaries(spark: SparkSession, root: str | Extracts, path: str, after: str | None = None) -> None:
    """Bring the stored summaries up to date with the extracts delivered later than ``after``.

    Only days that have a call in these extracts are counted again, from all deliveries of their
    calls, and only their folders are written. The start of a call never changes, so no other day can.
    """
    calls = load_calls(spark, root)
    if after:
        late = root if isinstance(root, Extracts) else Extracts(root)
        days = (read_raw(spark, Extracts(late.root, after=after, until=late.until), "call_log")
                .select(utc_date(epoch_to_timestamp("started_at")).alias("day")).distinct())
        calls = calls.withColumn("day", utc_date("started_at")).join(days, "day", "left_semi").drop("day")
    (day_summaries(calls).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def _merged(one: Column, other: Column) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def count_callers(summaries: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Every day from the first to the last with its calls, and the callers of each span that ends with it.

    There is one row per calendar day, however many calls there are, so one window takes them all.
    Merging a sketch twice changes nothing. So sketches of 2, 4, 8, … days are made from two halves
    each, and any span is covered by two of them that may overlap.
    """
    summaries = summaries.filter("calls > 0")
    days = summaries.agg(F.explode(F.sequence(F.min("day"), F.max("day"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    in_order, length = Window.orderBy("day"), 1
    table = days.join(summaries, "day", "left").withColumnRenamed("callers", "last 1")
    while length <= max(spans.values()):
        last = F.col(f"last {length}")
        for name, span in spans.items():
            if length <= span < 2 * length:
                earlier = F.lag(last, span - length).over(in_order) if span > length else last
                table = table.withColumn(name, F.coalesce(F.hll_sketch_estimate(_merged(last, earlier)), F.lit(0)).cast("double"))
        table = table.withColumn(f"last {2 * length}", _merged(last, F.lag(last, length).over(in_order)))
        length *= 2
    return table.select("day", F.coalesce("calls", F.lit(0)).alias("calls"), *spans)


def caller_reach(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Inbound calls of every day, and how many different people called on it and in the 30 and 365 days up to it."""
    path = path or f"{scratch_path(spark, 'caller-summaries')}/days"
    store_summaries(spark, root, path)
    return count_callers(spark.read.schema("calls bigint, callers binary, day date").parquet(path), SPANS)
