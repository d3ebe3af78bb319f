"""Texts with typing errors against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from aulamart.operators.matching import similar_texts
from aulamart.plans import people


def _distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_equals_a_comparison_of_all_pairs(spark, most):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("aéb ", k=pick.randrange(8)))
    left, right = {word() for _ in range(150)} | {""}, {word() for _ in range(150)} | {"", "ab"}
    frames = [spark.createDataFrame([(text,) for text in [*texts, None]], f"{name} string") for texts, name in ((left, "typed"), (right, "known"))]
    got = [tuple(row) for row in similar_texts(*frames, "typed", "known", most).collect()]
    assert sorted(got) == sorted((a, b, _distance(a, b)) for a in left for b in right if _distance(a, b) <= most)


def test_names_of_students(spark, sf0001):
    names = people.student_names(spark, sf0001)
    known = {row.name: row.students for row in names.collect()}
    assert all(name == " ".join(name.upper().split(" ")) != "" for name in known)
    typed = sorted(known)[:40]
    rows = people.find_names(spark.createDataFrame([(name[1:] + "X",) for name in typed] * 2, "typed_name string"), names).collect()
    want = {(name[1:] + "X", other): (_distance(name[1:] + "X", other), known[other]) for name in typed for other in known}
    assert {(r.typed_name, r.name): (r.distance, r.students) for r in rows} == {pair: found for pair, found in want.items() if found[0] <= 2}
    assert len(rows) >= len(typed)


def test_forms_are_not_broadcast(spark):
    typed, known = (spark.createDataFrame([("ana",), ("eva",)], f"{name} string") for name in ("typed", "known"))
    plan = similar_texts(typed, known, "typed", "known")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
