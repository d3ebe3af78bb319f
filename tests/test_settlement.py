"""Receipts matched to charges against reference SQL and a payment-by-payment loop."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from aulamart.operators import allocation
from aulamart.plans import settlement
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001"])
def test_matches_reference_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same(settlement.match_receipts_to_charges(spark, root), settlement.MATCH_RECEIPTS_TO_CHARGES_SQL, root)


def _one_by_one(debts, payments):
    rows, open_debts = [], {}
    for account, debt, amount in sorted(debts):
        open_debts.setdefault(account, []).append([debt, amount])
    for account, _, _, payment, amount in sorted(payments, key=lambda p: (p[1], p[2])):
        for owed in open_debts.get(account, []):
            part = min(owed[1], amount)
            if part:
                rows.append((account, owed[0], payment, part))
            owed[1], amount = owed[1] - part, amount - part
        if amount:
            rows.append((account, None, payment, amount))
    return rows + [(account, debt, None, left) for account, owed in open_debts.items() for debt, left in owed if left]


def test_settles_like_a_loop(spark):
    pick = random.Random(5)
    money = lambda: Decimal(pick.randrange(1, 9000)).scaleb(-2)
    debts = [(f"a{a}", dt.date(2024, month, 1), money()) for a in range(30) for month in pick.sample(range(1, 13), pick.randrange(9))]
    payments = [(f"a{pick.randrange(35)}" if i % 3 else "a1", dt.date(2024, 1, 1 + pick.randrange(9)), i, f"p{i}", money()) for i in range(300)]
    got = allocation.settle(spark.createDataFrame(debts, "account string, debt date, amount decimal(18,2)"),
                            spark.createDataFrame(payments, "account string, day date, place int, payment string, amount decimal(18,2)"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _one_by_one(debts, payments)))


def test_sums_that_differ_are_named(spark):
    rows = spark.createDataFrame([("x", 1), ("x", 2), ("y", 1)], "payment string, amount int")
    assert allocation.unbalanced(rows, rows, ["payment"]).isEmpty()
    assert [r.payment for r in allocation.unbalanced(rows, rows.filter("amount = 1"), ["payment"]).collect()] == ["x"]
