"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from aulamart.operators.graph import connected_components


def _brute(pairs):
    root = {}
    for a, b in pairs:
        root.setdefault(a, {a})
        root.setdefault(b, {b})
        merged = root[a] | root[b]
        for node in merged:
            root[node] = merged
    return {node: min(group) for node, group in root.items()}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)]            # one long chain
    pairs += [(5000, 5001 + i) for i in range(60)]                # one hub
    pairs += pairs[:5]
    rows = [*pairs, (None, 3), (7, None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _brute([p for p in pairs if p[0] != p[1]])


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
