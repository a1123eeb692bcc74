"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from bizlytics.llm.vector_links import linked_vectors


def test_links_and_components_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 32))
    vectors = np.concatenate([centres + 0.05 * rng.standard_normal(centres.shape) for _ in range(4)]
                             + [centres[0] + 0.05 * rng.standard_normal((700, 32)), rng.standard_normal((200, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    for _ in range(10):
        component = np.array([component[row].min() for row in links])
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None] + [1.0] * 31), (5004, [float("nan")] * 32),
           (5005, [1.0, 2.0]), (None, [1.0] * 32), (0, vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in linked_vectors(df).collect()}
    expected = {i: (int(links[i].sum()) - 1, int(c), i == c) for i, c in enumerate(component)}
    assert found == expected | {i: (0, i, True) for i in range(5000, 5006)}
    assert linked_vectors(df.limit(0)).count() == 0
