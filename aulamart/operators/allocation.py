"""Settle debts with payments, the oldest debt first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM = "decimal(28,2)"


def running_spans(df: DataFrame, account: str, day: str, within: str, amount: str) -> DataFrame:
    """Where the ``amount`` of each row lies in the running sum of its account: ``sum_from`` to ``sum_to``.

    Rows count by ``day``, then by ``within``. The sum goes over the days first and then within
    each, so no task gets more than one day of an account with very many rows.
    """
    by_day = df.groupBy(account, day).agg(F.sum(amount).cast(SUM).alias("_day_sum"))
    days = by_day.withColumn("_before", F.sum("_day_sum").over(Window.partitionBy(account).orderBy(day)) - F.col("_day_sum")).drop("_day_sum")
    rows = df.join(days, [account, day])
    upto = (F.col("_before") + F.sum(amount).over(Window.partitionBy(account, day).orderBy(within))).cast(SUM)
    return rows.withColumn("sum_to", upto).withColumn("sum_from", (F.col("sum_to") - F.col(amount)).cast(SUM)).drop("_before")


def settle(debts: DataFrame, payments: DataFrame, account: str = "account") -> DataFrame:
    """Which payment pays how much of which debt: ``account``, ``debt``, ``payment``, ``amount``.

    ``debts`` has ``account``, ``debt`` and ``amount``, with few debts an account, oldest first by ``debt``.
    ``payments`` has ``account``, ``day``, ``payment``, ``place`` and ``amount``, and counts by day, then place. All amounts
    are above 0. Both are laid along one line per account, and a payment pays the debts that it
    overlaps. Open debts have a row without ``payment``, unused payments one without ``debt``.
    """
    line = Window.partitionBy(account).orderBy("debt")
    upto = F.sum("amount").over(line).cast(SUM)
    lines = (debts.withColumn("to", upto).withColumn("from", (F.col("to") - F.col("amount")).cast(SUM))
             .groupBy(account).agg(F.sort_array(F.collect_list(F.struct("to", "from", "debt"))).alias("debts"), F.max("to").alias("owed")))

    def part(debt: Column, amount: Column) -> Column:
        return F.struct(debt.alias("debt"), amount.cast(SUM).alias("amount"))

    paid = running_spans(payments, account, "day", "place", "amount").join(lines, account, "left")
    met = F.transform(F.filter("debts", lambda d: (d["to"] > F.col("sum_from")) & (d["from"] < F.col("sum_to"))),
                      lambda d: part(d["debt"], F.least(d["to"], F.col("sum_to")) - F.greatest(d["from"], F.col("sum_from"))))
    unused = part(F.lit(None).cast(debts.schema["debt"].dataType), F.col("sum_to") - F.greatest("sum_from", F.coalesce("owed", F.lit(0).cast(SUM))))
    uses = paid.select(account, "payment", F.inline(F.concat(F.coalesce(met, F.array().cast(f"array<struct<debt:{debts.schema['debt'].dataType.simpleString()},amount:{SUM}>>")), F.array(unused))))
    total = payments.groupBy(account).agg(F.sum("amount").cast(SUM).alias("paid"))
    unpaid = (lines.select(account, "owed", F.explode("debts").alias("d")).join(total, account, "left")
              .select(account, F.lit(None).cast(payments.schema["payment"].dataType).alias("payment"), "d.debt",
                      (F.col("d.to") - F.greatest(F.col("d.from"), F.coalesce("paid", F.lit(0).cast(SUM)))).cast(SUM).alias("amount")))
    return uses.unionByName(unpaid).filter("amount > 0").select(account, "debt", "payment", "amount")


def unbalanced(parts: DataFrame, wholes: DataFrame, keys: list[str]) -> DataFrame:
    """Keys for which the amounts of ``parts`` don't add up to those of ``wholes``, with both sums."""
    of_parts = parts.groupBy(*keys).agg(F.sum("amount").alias("parts"))
    of_wholes = wholes.groupBy(*keys).agg(F.sum("amount").alias("whole"))
    return of_parts.join(of_wholes, keys, "full").filter(~F.col("parts").eqNullSafe(F.col("whole")))
