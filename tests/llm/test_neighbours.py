"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from tabinsight.llm.neighbours import BLOCK_VECTORS, Tree, nearest, shelved, unit


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    x = np.round(centres[rng.integers(0, 30, 3000)] + rng.normal(scale=0.5, size=(3000, 16)), 4)
    x[100:160] = x[100]  # many copies
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [None] + [1.0] * 15), (5004, [float("nan")] * 16), (5005, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>").repartition(5)
    found: dict = {}
    for r in nearest(df, df.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3000, 20))
    for q, rows in found.items():
        rows.sort()
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        true = np.lexsort((np.arange(3000), -near))[:5]
        hits += len({v for _, v, _ in rows} & set(true.tolist()))
        assert [r for r, _, _ in rows] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[q] @ unit[v]) < 1e-12 for _, v, s in rows)
    assert [v for _, v, _ in found[120]] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 5 * len(found)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest(df, df.where("vec_id = 2")).collect()] == [(2, 1)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_shelves_hold_neighbouring_leaves_and_split_large_ones():
    third, large = BLOCK_VECTORS // 3, 5 * BLOCK_VECTORS
    assert shelved({2: third, 0: third, 1: third, 3: large, 5: 1}) == {0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (1, 5), 5: (2, 1)}


def test_search_goes_on_until_enough_vectors_are_held():
    x = unit(np.random.default_rng(2).normal(size=(2000, 8)))
    tree = Tree(x, 100)
    order = tree.search(x[0], tree.leaves)
    # Leaves made small for the test: the nearest holds one vector, the next none, all others two.
    sizes = {leaf: 2 for leaf in order[2:]} | {order[0]: 1}
    assert tree.search(x[0], 1, sizes, 6) == order[:5]
    assert tree.search(x[0], 7, sizes, 6) == order[:7]
    assert tree.search(x[0], 1, sizes, 10**6) == order
