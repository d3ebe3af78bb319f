"""Folds of labelled rows, and bounded samples of them to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a row by its key, the same on every run."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_texts(labelled: DataFrame, label: str, most: int) -> tuple[list[str], list]:
    """At most ``most`` different texts with their labels: those with the least hashes.

    Only hashes are sorted; the texts are read again for the rows chosen. Rows without a text
    or a label are left out, and of rows with equal texts the least label counts.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull()).select(F.xxhash64("text").alias("order"), "text", label)
    last = rows.select("order").distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]
    if last is None:
        return [], []
    chosen = rows.where(F.col("order") <= last).groupBy("order").agg(F.min(F.struct(label, "text")).alias("row")).orderBy("order").collect()
    return [row["row"]["text"] for row in chosen], [row["row"][label] for row in chosen]
