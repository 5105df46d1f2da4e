"""Hard negatives against a plain search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanscope.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, place string, high int"


def plain(rows, positives=5, negatives=5, percent=80, step=10):
    """The expected rows for whole-number vectors, from the scores of all pairs."""
    width = max((len(v) for _, v, _ in rows), default=0)
    rows = sorted({(i, tuple(v) + (0,) * (width - len(v)), label) for i, v, label in rows})
    out = []
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        near = [(s, i) for s, i, other in scored if other == label][:positives]
        for high, positive in near:
            hard = [(s, i) for s, i, other in scored
                    if other != label and percent * -high <= 100 * -s <= 100 * -high][:negatives]
            out += [(anchor, positive, n + 1, i, -high, -s) for n, (s, i) in enumerate(hard)]
    return sorted(out)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)
    vectors = hard_negatives.quantised(frame, 1)
    return sorted(tuple(r) for r in hard_negatives.mine(
        vectors, F.col("vec_id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("seed, spread", [(1, 1), (2, 3), (3, 40)])
def test_clusters_copies_and_ties(spark, monkeypatch, seed, spread):
    monkeypatch.setattr(hard_negatives, "SPARSE", 10)
    random = np.random.default_rng(seed)
    middles = random.integers(-60, 60, (6, 8))
    points = middles[random.integers(0, 6, 900)] + random.integers(-spread, spread + 1, (900, 8))
    points[:200] = points[0]  # one very common vector
    rows = [(i, [float(x) for x in p], int(random.integers(0, 3))) for i, p in enumerate(points)]
    expected = plain(rows)
    assert expected and mined(spark, rows, block=150) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [3.0, 4.0], 1), (0, [3.0, 4.0], 1), (1, [3.0], 1), (2, [3.0, 3.0], 2), (3, [], 2),
            (4, [2.0, 4.0, 9.0], 2), (5, [2.0, 4.0], 1), (10, [0.0, 0.0], 2), (20, [-1.0, 0.0], 3)]
    bad = [(6, None, 1), (7, [1.0, None], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 2),
           (11, [3.0, 4.0], None), (None, [3.0, 4.0], 2)]
    assert mined(spark, rows + bad) == plain(rows) != []
    assert mined(spark, bad) == mined(spark, []) == []


def test_tree_passes_over_far_balls():
    random = np.random.default_rng(5)
    middles = random.normal(size=(20, 16)) * 100
    points = np.floor(np.repeat(middles, 1000, 0) + random.normal(size=(20_000, 16)))
    tree = hard_negatives.CoverTree(points, np.zeros(20_000, int), np.arange(20_000))
    looked = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            looked.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    def watch(node):
        node.points = node.points.view(Counted)
        for child in node.children:
            watch(child)

    watch(tree.top)
    best = tree.search(points[0], (0, 0), True, [(-np.inf, np.inf)], 5)[0]
    scores = points @ points[0]
    assert [s for s, _ in best] == sorted(scores[1:].astype(int), reverse=True)[:5]
    assert sum(looked) < 4000
