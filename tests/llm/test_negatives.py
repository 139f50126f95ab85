"""Hard negatives against brute force, and the tree that finds them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostalytics.llm import negatives


def brute_force(rows):
    """Negatives of anchors (ids divisible by 4) among (id, label, vector), two for each of three positives."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, found = np.array([r[2] for r in rows]), []
    for i in np.nonzero(ids % 4 == 0)[0]:
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:3]:
            near = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:2])]
    return sorted(tuple(map(int, f)) for f in found)


@pytest.fixture
def small_parts(monkeypatch):
    """Bounds so low that the test's rows fill many leaves, pieces and blocks."""
    for name, value in {"SAMPLE": 150, "PIECE": 20, "BLOCK": 40, "STEP": 16}.items():
        monkeypatch.setattr(negatives, name, value)
    monkeypatch.setattr(negatives.fit, "__defaults__", (4, 12, 3))


def test_negatives_equal_brute_force(spark, small_parts):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 60, (6, 5))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(0, 9, 5)).astype(int).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[4][2]) for i in range(90)] + [(500, 7, [0] * 5), (501, 7, [1, 0, 0, 0, 0]), (504, 8, [-9] * 5)]
    odd = [(600, None, [1] * 5, 1), (604, 1, None, 1), (None, 1, [1] * 5, 1)] + [(*row, 1) for row in rows[:9]]
    table = spark.createDataFrame([(*row, 0) for row in rows] + odd, "vec_id long, label int, vector array<long>, rank int")
    got = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0, 3, 2).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_out_what_rings_do_not_reach():
    rng = np.random.default_rng(6)
    rows = rng.normal(0, 60, (20, 4))[rng.integers(0, 20, 4000)] + rng.normal(0, 2, (4000, 4))
    root = negatives.fit(rows[:1000], leaf=50)
    leaves, ranges = negatives.place(root, rows)
    nodes = {node.number: node for node in root.nodes()}
    for node, split, below, least, greatest in ranges:
        nodes[node].least[split, below], nodes[node].greatest[split, below] = least, greatest
    distances = np.sqrt(((rows[:50, None] - rows[None]) ** 2).sum(2))
    inner, outer = np.full(50, 5.0), np.full(50, 20.0)
    reached = np.zeros((50, max(nodes) + 1), bool)
    for leaf, at in negatives.reachable(root, rows[:50], inner, outer):
        reached[at, leaf] = True
    assert reached[np.nonzero((distances >= 5) & (distances <= 20))[0], leaves[np.nonzero((distances >= 5) & (distances <= 20))[1]]].all()
    assert reached[:, np.unique(leaves)].mean() < 0.5
