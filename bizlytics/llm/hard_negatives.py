"""Hard negatives: for an anchor and a row like it, rows of other labels that are almost as close.

Rows score by the inner product of their vectors.  An anchor's positives are the
best rows of its own label.  Its hard negatives for a positive are the best rows
of other labels whose score lies in a window below that of the positive.

Scoring every row against every anchor is avoided by a spanning tree over the
anchors that joins each to a near one.  A row's scores at two joined anchors
differ at most by the length of the edge times the length of the row's vector.
So the score at the parent bounds that at the child.  Anchors of one depth are
scored together, with only the rows whose bounds meet a window of one of them.

The anchors, a stated set of queries, meet all other rows in blocks: a task holds
one block of rows and one chunk of anchors, and passes on a few best rows of each
anchor.  So the size of a label, or of a group of equal vectors, makes no task larger.

Scores are whole numbers (components are multiplied by ``scale`` and rounded
down), and are exact.  Defined results: rows with a null id, label or vector, or
a null or non-finite component, take no part, nor do those whose scores could
pass the range of a long.  Vectors of different length have no score.  Of several
rows with one id, the smallest label and vector counts.  Equal scores are
ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .groups import saved

#: Most rows in a block and anchors in a chunk; both are held by one task.
ROWS, ANCHORS = 1 << 16, 1 << 14
#: Anchors joined by one tree, those of them scored together, and rows whose bounds are held at once.
TREE, TOGETHER, SLICE = 512, 64, 4096


def matrix(vectors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets of whole-number vectors in a type that holds their products exactly."""
    a, b = np.stack(vectors), np.stack(others)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    return (a.astype(float), b.astype(float)) if largest < 2**53 else (a, b)


def first(scores: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Positions of the ``size`` highest scores, the smaller id first where equal."""
    at = np.arange(len(scores))
    if len(scores) > size:
        at = np.flatnonzero(scores >= np.partition(scores, -size)[-size])
    return at[np.lexsort((ids[at], -scores[at]))[:size]]


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Edges of a minimum spanning tree: child, parent and length, parents first.

    The first child is the root, whose parent is -1."""
    points = points.astype(float)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    waiting = np.ones(len(points), bool)
    child = 0
    for _ in range(len(points)):
        yield child, int(parent[child]), float(nearest[child])
        waiting[child] = False
        away = np.linalg.norm(points - points[child], axis=1)
        closer = waiting & (away < nearest)
        nearest[closer], parent[closer] = away[closer], child
        child = int(np.where(waiting, nearest, np.inf).argmin())


def best_positives(anchors: dict, rows: dict, size: int) -> pd.DataFrame:
    """The ``size`` best rows of a block for every anchor with their label."""
    found = []
    for label in np.intersect1d(anchors["label"], rows["label"]):
        mine, others = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] == label)
        ids = rows["id"][others]
        a, b = matrix(anchors["vector"][mine], rows["vector"][others])
        for start in range(0, len(mine), TREE):
            for at, scores in zip(mine[start:start + TREE], a[start:start + TREE] @ b.T):
                other = ids != anchors["id"][at]
                best = first(scores[other], ids[other], size)
                found.append((np.full(len(best), anchors["id"][at]), ids[other][best], scores[other][best]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["anchor", "positive", "score"], columns)))


class Windows:
    """The best rows found so far in each window of one anchor.

    ``lows`` and ``highs`` are the least and the greatest score that count."""

    def __init__(self, lows: list[int], highs: list[int], size: int):
        self.lows, self.highs, self.size = lows, highs, size
        self.ids = [np.zeros(0, np.int64) for _ in lows]
        self.scores = [np.zeros(0, np.int64) for _ in lows]

    def span(self) -> tuple[float, float]:
        """Least and greatest score that can still change a window."""
        return min(self.lows), max(self.highs)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for i, (low, high) in enumerate(zip(self.lows, self.highs)):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                scores_i = np.concatenate([self.scores[i], scores[fits]])
                ids_i = np.concatenate([self.ids[i], ids[fits]])
                best = first(scores_i, ids_i, self.size)
                self.scores[i], self.ids[i] = scores_i[best], ids_i[best]
                if len(best) == self.size:
                    self.lows[i] = int(scores_i[best[-1]])


def tree_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The edges of the spanning tree as arrays of children, parents and lengths, parents first.

    Each triple holds up to ``TOGETHER`` edges of one depth.  The first is the root, at no distance."""
    depths, levels = {-1: -1}, []
    for child, parent, length in spanning_tree(points):
        depths[child] = depths[parent] + 1
        if depths[child] == len(levels):
            levels.append([])
        levels[depths[child]].append((child, parent, length if parent >= 0 else 0.0))
    return [tuple(np.array(column) for column in zip(*level[start:start + TOGETHER]))
            for level in levels for start in range(0, len(level), TOGETHER)]


def tree_negatives(anchors: dict, vectors: np.ndarray, rows: dict, row_vectors: np.ndarray,
                   windows: list[Windows]) -> None:
    """Put the rows of other labels into the windows of the anchors of one tree.

    Anchors of one depth are scored in one product, with the rows whose bounds meet
    a window of any of them."""
    lengths = np.linalg.norm(row_vectors.astype(float), axis=1)
    levels = tree_levels(vectors)
    # widens the bounds a little, since lengths and large scores are rounded
    rounding = 1e-9 * np.abs(vectors).max() * vectors.shape[1]
    for start in range(0, len(lengths), SLICE):
        part = slice(start, start + SLICE)
        ids, labels, block, length = rows["id"][part], rows["label"][part], row_vectors[part], lengths[part]
        low, high = np.empty((2, len(vectors) + 1, len(ids)))
        # the last place stands for the root's parent, -1, which bounds nothing
        low[-1], high[-1] = -np.inf, np.inf
        for children, parents, edges in levels:
            reach = np.outer(edges + rounding, length)
            lows, highs = low[parents] - reach, high[parents] + reach
            least, most = np.array([windows[child].span() for child in children], float).T[:, :, None]
            scored = np.flatnonzero(((highs >= least) & (lows <= most)).any(axis=0))
            scores = vectors[children] @ block[scored].T
            lows[:, scored] = highs[:, scored] = scores
            low[children], high[children] = lows, highs
            fits = (scores >= least) & (scores <= most) & (labels[scored] != anchors["label"][children][:, None])
            for child, fit, found in zip(children, fits, scores):
                if fit.any():
                    windows[child].add(ids[scored[fit]], found[fit].astype(np.int64))


def best_negatives(anchors: dict, rows: dict, size: int, least: int, most: int) -> pd.DataFrame:
    """The ``size`` best rows of a block in the window of every positive of every anchor."""
    vectors, row_vectors = matrix(anchors["vector"], rows["vector"])
    # anchors of one label are nearer to each other
    order = np.lexsort((anchors["id"], anchors["label"]))
    pairs, ids, scores = [], [], []
    for start in range(0, len(order), TREE):
        mine = order[start:start + TREE]
        windows = [Windows([-(-least * int(p["score"]) // 100) for p in positives],
                           [most * int(p["score"]) // 100 for p in positives], size)
                   for positives in anchors["positives"][mine]]
        tree_negatives({"label": anchors["label"][mine]}, vectors[mine], rows, row_vectors, windows)
        for at, window in zip(mine, windows):
            pairs += [(anchors["id"][at], p["id"], p["score"]) for p in anchors["positives"][at]]
            ids += window.ids
            scores += window.scores
    pairs = np.repeat(np.array(pairs, np.int64), [len(i) for i in ids], axis=0)
    return pd.DataFrame({"anchor_id": pairs[:, 0], "positive_id": pairs[:, 1], "positive_score": pairs[:, 2],
                         "negative_id": np.concatenate(ids), "negative_score": np.concatenate(scores)})


def in_tasks(anchors: DataFrame, rows: DataFrame, blocks: int, chunks: int, function, schema: str) -> DataFrame:
    """``function`` of every chunk of anchors and every block of rows, both as columns."""
    def columns(frame: pd.DataFrame) -> dict[str, np.ndarray]:
        return {name: frame[name].to_numpy() for name in frame}

    def spread(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        # new names, since both sides may stem from one frame
        return frame.toDF(*frame.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    keys = ["width", "block", "chunk"]
    empty = pd.DataFrame()

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return function(columns(left), columns(right)) if len(left) and len(right) else empty

    return spread(anchors, "chunk", chunks, "block", blocks).groupBy(*keys) \
        .cogroup(spread(rows, "block", blocks, "chunk", chunks).groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """One row per anchor, positive and hard negative, with ``rank`` from 1.

    ``is_anchor`` is a condition on the columns of ``vectors``.  ``window`` holds the least and
    the greatest score of a negative, in percent of the positive's."""
    number = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("raw"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"), number.alias("vector"))
    finite = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fits = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < 2.0**62
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0) & finite & fits)
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = saved(one.withColumn("width", F.size("vector")))

    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    parallel = 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-sizes["rows"] // ROWS), min(parallel, -(-sizes["rows"] // 1024)), 1)
    chunks = max(-(-sizes["anchors"] // ANCHORS), 1)
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    close = in_tasks(anchors, rows, blocks, chunks, lambda a, r: best_positives(a, r, positives),
                     "anchor long, positive long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "positive"))
    chosen = close.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor") \
        .agg(F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("positives"))
    known = saved(anchors.join(chosen, F.col("id") == F.col("anchor")).drop("anchor"))

    least, most = window
    found = in_tasks(known, rows, blocks, chunks, lambda a, r: best_negatives(a, r, negatives, least, most),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id")
                               .orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
