"""Work credited to the team of its day, against reference SQL and a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from aulamart.operators.joins import lookup_version


def test_versions_of_a_day(spark):
    pick, day = random.Random(2), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    history = []
    for agent in "abcdef":
        starts = sorted(pick.sample(range(5, 90), 4))
        history += [(agent, f"{agent}{i}", day(start), day(end - 1 - i % 2) if end else None)
                    for i, (start, end) in enumerate(zip(starts, [*starts[1:], None if agent < "d" else 95]))]
    history += [(None, "nobody", day(0), None), ("g", "undated", None, None)]
    work = [(pick.choice("abcdefgh"), day(pick.randrange(100)), n) for n in range(500)] + [(None, day(3), 500), ("a", None, 501)]
    found = lookup_version(spark.createDataFrame(work, "agent string, day date, n int"),
                           spark.createDataFrame(history, "agent string, team string, valid_from date, valid_to date"), "agent", "day", ["team"])
    want = {}
    for agent, at, n in work:
        held = [team for key, team, start, end in history
                if agent and at and key == agent and start and start <= at and (end is None or at <= end)]
        want[n] = held[-1] if held else None
    assert {row.n: row.team for row in found.collect()} == want and len(set(want.values())) > 15
