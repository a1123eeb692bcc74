"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlytics.llm.hard_negatives import TOGETHER, hard_negatives, spanning_tree, tree_levels


def mined(rows: list[tuple], every: int, most: int = 90) -> list[tuple]:
    """Expected rows from (id, vector, label), by sorting all scores of every anchor."""
    found = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, l) for i, v, l in rows if i != anchor)
        for ps, positive in [(-s, i) for s, i, l in scores if l == label][:5]:
            fits = [(i, -s) for s, i, l in scores if l != label and 30 * ps <= -100 * s <= most * ps]
            found += [(anchor, positive, n + 1, i, ps, s) for n, (i, s) in enumerate(fits[:10])]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 100_000])
def test_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + 0.5 * rng.standard_normal((900, 16))
    vectors = np.round(vectors * 4 * size) / 4   # coarse numbers: many equal scores
    vectors[:150] = vectors[0]                   # copies of one vector, of all labels
    labels = rng.integers(0, 4, 900)
    rows = [(i, np.floor(v * 256).astype(int), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(2000, None, 1), (2010, [], 1), (2020, [None] + [1.0] * 15, 1), (2030, [float("nan")] * 16, 1),
           (2040, [float("-inf")] * 16, 1), (2050, [1.0] * 16, None), (None, [1.0] * 16, 1), (2060, [1.0, 2.0], 1),
           (0, vectors[0].tolist(), int(labels[0])), (2070, [1e300] * 16, 2)]
    df = spark.createDataFrame([(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))] + odd,
                               "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("extra"))
    found = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert found == mined(rows, 10) and len(found) > 1000
    if size == 1:
        assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_joins_all_points_with_parents_first():
    points = np.random.default_rng(1).standard_normal((50, 3))
    seen = set()
    for child, parent, length in spanning_tree(points):
        assert (parent in seen and np.isclose(length, np.linalg.norm(points[child] - points[parent]))) or not seen
        seen.add(child)
    assert seen == set(range(50))


@pytest.mark.parametrize("points", [np.random.default_rng(2).standard_normal((300, 3)), np.ones((300, 3))])
def test_anchors_of_one_depth_are_scored_together_after_their_parents(points):
    seen, levels = {-1}, tree_levels(points)
    for children, parents, lengths in levels:
        assert len(children) <= TOGETHER and set(parents) <= seen and np.isfinite(lengths).all()
        seen |= set(children)
    assert seen == set(range(-1, 300)) and len(levels) < 100


def test_negatives_of_equal_and_zero_vectors(spark):
    rows = [(i, np.array([256 * (i % 3 > 0)] * 4), i % 2) for i in range(400)]
    df = spark.createDataFrame([(i, (v / 256).tolist(), label) for i, v, label in rows],
                               "vec_id long, embedding array<double>, label int")
    found = hard_negatives(df, F.col("vec_id") % 4 == 0, window=(30, 100))
    assert sorted(tuple(r) for r in found.collect()) == mined(rows, 4, most=100)
