"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction, and it holds the vectors that point closely enough
towards it.  Vectors with a high cosine share filters; others hardly ever do.
Directions are products of two short codes, one for each half of the vector's
components, so the few filters that a vector passes are read off two short
lists of products instead of testing all ``codes ** 2`` of them.  Several such
codes make the number of filters alike for all vectors.

Vectors that share a filter are compared exactly.  Their links are joined into
components, and links are then counted within each component, where every
link lies; all comparisons run in blocks, and no list of pairs is made.

Defined results: a vector that is null, empty, zero or holds a null or
non-finite number links with nothing, and neither do vectors of different
length.  Rows with a null id are left out; of several rows with one id the
smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import connected_components, in_blocks, map_groups, saved

#: Vectors compared at once.
BLOCK = 512


def code_books(width: int, codes: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for the two halves of vectors with ``width`` components;
    sums of one from each have length one."""
    rng = np.random.default_rng([width, turn])
    books = []
    for size in (width - width // 2, width // 2):
        book = rng.standard_normal((codes, max(size, 1)))
        books.append(book / np.linalg.norm(book, axis=1, keepdims=True) * np.sqrt(size / width))
    return books[0], books[1]


def passed_filters(vectors: np.ndarray, codes: int, turns: int, cap: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter whose product with a vector is at
    least ``cap`` standard deviations of that of a random vector."""
    width = vectors.shape[1]
    least = min(cap / np.sqrt(width), 0.9)
    rows, filters = [], []
    for turn in range(turns):
        first, second = code_books(width, codes, turn)
        # each turn halves the components differently
        turned = vectors[:, np.random.default_rng(turn).permutation(width)]
        left = turned[:, :first.shape[1]] @ first.T
        right = turned[:, first.shape[1]:] @ second[:, :width // 2].T
        # only codes that reach the cap with the best one of the other half
        row, i = np.nonzero(left >= least - right.max(1, keepdims=True))
        at, j = np.nonzero(left[row, i][:, None] + right[row] >= least)
        rows.append(row[at])
        filters.append((turn * codes + i[at]) * codes + j)
    return np.concatenate(rows), np.concatenate(filters)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.stack(vectors).astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar(columns: dict[str, np.ndarray], least: float) -> np.ndarray:
    """Which rows of the lower block link with which of the higher one."""
    vectors = unit(columns["vector"])
    links = vectors @ vectors.T >= least
    np.fill_diagonal(links, False)
    if columns["low"][0] != columns["high"][0]:
        links &= columns["block"][:, None] != columns["block"]
    return links


def spanning_edges(links: np.ndarray, ids: np.ndarray) -> pd.DataFrame | None:
    """One edge from each linked row to the first row of its component."""
    used = np.flatnonzero(links.any(1))
    if not len(used):
        return None
    links, ids = links[np.ix_(used, used)], ids[used]
    label = np.full(len(used), -1)
    for start in range(len(used)):
        if label[start] < 0:
            label[start], edge = start, links[start] & (label < 0)
            while edge.any():
                label[edge] = start
                edge = links[edge].any(0) & (label < 0)
    inner = label != np.arange(len(used))
    return pd.DataFrame({"a": ids[label[inner]], "b": ids[inner]})


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = 0.9,
                   codes: int = 100, turns: int = 40, cap: float = 3.6) -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    With the defaults a vector passes about 35 of 400,000 filters, and two
    vectors at the least cosine share one with a probability of 0.998.  A filter
    holds one vector in 12,000; raise ``cap`` and ``codes`` for billions of them."""
    given = vectors.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector"))

    def usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tops = [np.abs(np.array(v, dtype=float)).max() if v is not None and len(v) else 0.0
                    for v in batch["vector"]]
            yield batch[np.isfinite(tops) & (np.array(tops) > 0)]

    units = saved(given.mapInPandas(usable, given.schema))

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                rows, filters = passed_filters(unit(part["vector"]), codes, turns, cap)
                yield pd.DataFrame({"width": width, "filter": filters, "id": part["id"].to_numpy()[rows]})

    members = saved(units.mapInPandas(filtered, "width int, filter long, id long"))
    shared = in_blocks(members, ["width", "filter"], "id", BLOCK).join(units, "id")
    edges = map_groups(shared, ["width", "filter", "low", "high"],
                       lambda c: spanning_edges(similar(c, least_cosine), c["id"]), "a long, b long").distinct()
    components = saved(connected_components(edges))

    together = in_blocks(components, ["component"], "node", BLOCK).join(units, F.col("node") == F.col("id"))
    counts = map_groups(together, ["component", "low", "high"],
                        lambda c: pd.DataFrame({"id": c["id"], "n": similar(c, least_cosine).sum(1)}),
                        "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))
    found = components.join(counts, F.col("node") == F.col("id")).select("id", "n_links", "component")
    return given.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
