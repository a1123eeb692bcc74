"""Divide rows into a few groups by two measures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells to one standard deviation near the mean; they widen further out.
CELLS = 24


def best_centres(points: np.ndarray, weights: np.ndarray, groups: int, tries: int = 40) -> np.ndarray:
    """Centres of the division of weighted points with the least spread, out of several tries."""
    rng, best = np.random.default_rng(1), (np.inf, points[:1])
    groups = min(groups, len(points))
    for _ in range(tries):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < groups:  # spread the first centres out
            far = weights * ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.append(centres, points[[rng.choice(len(points), p=far / far.sum())]], axis=0)
        spread = np.inf
        for _ in range(200):
            away = ((points[:, None] - centres) ** 2).sum(2)
            own, last = away.argmin(1), spread
            spread = float((weights * away.min(1)).sum())
            if spread >= last * (1 - 1e-9):
                break
            held = np.bincount(own, weights, len(centres))
            means = np.stack([np.bincount(own, weights * x, len(centres)) for x in points.T], 1)
            centres = np.where(held[:, None] > 0, means / np.maximum(held, 1e-300)[:, None], centres)
        if spread < best[0]:
            best = spread, centres
    return best[1]


def nearest_group(rows: DataFrame, x: str, y: str, groups: int) -> Column:
    """Number (from 0) of the group of each row, with close to the least possible sum of
    squared distances to the groups' means.

    Rows are first counted in cells of a grid that is fine near zero and coarser further out,
    so it has a bounded number of cells whatever the number of rows.  The centres are
    found from the cells' means; every row then takes the nearest one.  ``x`` and ``y``
    should be standardised."""
    cell = [F.round(F.asinh(F.col(c)) * CELLS) for c in (x, y)]
    cells = rows.groupBy(*cell).agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.count("*").alias("n")).select("x", "y", "n")
    found = np.array([tuple(r) for r in cells.orderBy("x", "y").collect()], float).reshape(-1, 3)
    if not len(found):
        return F.lit(0)
    centres = best_centres(found[:, :2], found[:, 2], groups)
    away = [F.struct(((F.col(x) - a) ** 2 + (F.col(y) - b) ** 2).alias("away"), F.lit(i).alias("group"))
            for i, (a, b) in enumerate(centres.tolist())]
    return F.array_min(F.array(*away))["group"]
