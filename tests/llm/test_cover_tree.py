"""Links of embeddings against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from aulamart.llm import cover_tree, links


def _brute(rows, similar):
    sound = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    out = {i: [0, r[0]] for i, r in enumerate(rows)}
    at = [i for i, r in enumerate(rows) if any(r is s for s in sound)]
    x = np.array([rows[i][1] for i in at], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in at])
    near = (x @ x.T >= similar) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = links.local_components(len(at), *np.nonzero(near))
    for k, i in enumerate(at):
        out[i] = [int(near[k].sum()), min(rows[at[m]][0] for m in np.flatnonzero(root == root[k]))]
    return sorted((rows[i][0], *v) for i, v in out.items())


@pytest.mark.parametrize("block", [1024, 25])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", block)
    monkeypatch.setattr(links, "BLOCK_ROWS", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(np.float32(v)) for v in centres[rng.integers(12)] + rng.normal(0, 0.09, 8)], int(rng.integers(3) // 2)) for i in range(500)]
    rows += [(600 + i, rows[i][1], rows[i][2]) for i in range(20)] + [(700 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(800 + i, v, 1) for i, v in enumerate(odd)] + [(810, rows[0][1], None), (3, rows[3][1], rows[3][2])]
    rows += [(820, [1e30] * 8, 5), (821, [2e30] * 8, 5)]
    found = cover_tree.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == _brute(rows, 0.98)


def test_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    found = cover_tree.near_duplicate_vectors(spark, root).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == _brute(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_rows(spark):
    assert cover_tree.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_that_lie_apart_stay_in_one_node():
    x = np.random.default_rng(3).normal(size=(3000, 64))
    x[2990:] = x[:10]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = cover_tree.cover_tree(x, np.arange(len(x)), 0.2)
    assert len(tree.children) <= cover_tree.TRIED + 1
    found = cover_tree.close_pairs(x, tree, None, 0.98)
    assert sorted(zip(*map(list, found))) == [(i, 2990 + i) for i in range(10)]
