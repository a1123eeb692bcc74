"""Quality rules, with an isolation forest over their statistics.

Two fixed rules reject a text outright: too few words, or mostly repeated
phrases.  The forest judges the rest: random splits of the rules' statistics
isolate an unusual document after few splits, so a short mean path marks an
anomaly.  Each tree places its cuts by a small random draw from all documents, as
large draws would hide anomalies behind each other; how many documents a leaf
isolates is then counted over all of them.  The path length below which documents are
rejected comes from all labelled rows held back: the one that catches the most bad
documents while rejecting at most ``max_loss`` of the good ones.

Defined results: a null text counts as one without words, which the first
rule rejects.  Without labelled rows of both kinds the forest rejects nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import saved
from .lines import DIGIT, LOWER, PUNCTUATION, SPACE, SYMBOL, UPPER, character_classes, class_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Usual rates: symbols a word, repeated lines, repeated words, then shares of
#: capitals among letters and of punctuation, other signs and digits in words.
USUAL = np.array([0.1, 0.5, 0.3, 0.2, 0.1, 0.05, 0.15])
#: Result of the statistics, in the order of ``text_statistics``.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words that lie in a
    three-word window found at least twice."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = text.split("\n")
    twice = 0
    if len(set(lines)) < len(lines):
        twice = sum(n - 1 for line, n in Counter(lines).items() if n > 1 and WORD.search(line))
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), twice, repeated


def base_failed(n_words, n_repeat_words):
    """The two fixed rules, for numbers or columns of them."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def forest_features(text: str, counts: tuple, table: np.ndarray) -> list[float]:
    """The statistics as rates, which do not depend on a text's length.

    Rates that ordinary prose reaches, through an address or a repeated heading,
    count as zero; only what exceeds them can be unusual."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counts
    kinds = class_counts(text, table).sum(0)
    size, letters = max(word_chars, 1), max(kinds[LOWER] + kinds[UPPER], 1)
    rates = np.array([n_symbols / max(n_words, 1), n_dup_lines / (text.count("\n") + 1),
                      n_repeat_words / max(n_words, 1), kinds[UPPER] / letters, kinds[PUNCTUATION] / size,
                      kinds[SYMBOL] / size, kinds[DIGIT] / size])
    return [abs(word_chars / max(n_words, 1) - 6) // 3, *np.maximum(rates - USUAL, 0)]


@dataclass
class Forest:
    feature: np.ndarray    # trees x nodes; -1 at leaves
    threshold: np.ndarray
    depth: np.ndarray      # path length at leaves
    least_path: float      # shorter mean paths are anomalies


def unsuccessful_search(n: int) -> float:
    """Mean further path length among ``n`` points that were not split."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(points: np.ndarray, trees: int, sample: int, seed: int = 7) -> Forest:
    """Trees in heap order: the children of node i are 2i + 1 and 2i + 2.

    Paths end at their leaf's level until ``count_leaves`` completes them."""
    rng = np.random.default_rng(seed)
    height = int(np.ceil(np.log2(max(sample, 2))))
    shape = (trees, 2 ** (height + 1) - 1)
    feature, threshold = np.full(shape, -1), np.zeros(shape)
    for tree in range(trees):
        todo = [(0, 0, points[rng.choice(len(points), min(sample, len(points)), replace=False)])]
        while todo:
            node, level, rows = todo.pop()
            low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
            open_features = np.flatnonzero(high > low)
            if level == height or not len(open_features):
                continue
            chosen = rng.choice(open_features)
            # the range is widened so that values just outside it are split off too
            margin = 0.1 * (high[chosen] - low[chosen])
            cut = rng.uniform(low[chosen] - margin, high[chosen] + margin)
            feature[tree, node], threshold[tree, node] = chosen, cut
            left = rows[:, chosen] < cut
            todo += [(2 * node + 1, level + 1, rows[left]), (2 * node + 2, level + 1, rows[~left])]
    levels = np.floor(np.log2(np.arange(shape[1]) + 1))
    return Forest(feature, threshold, np.tile(levels, (trees, 1)), 0.0)


def leaves(forest: Forest, points: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, the leaf that every point reaches."""
    at = np.arange(len(points))
    for feature, threshold in zip(forest.feature, forest.threshold):
        node = np.zeros(len(points), np.int64)
        while (inner := feature[node] >= 0).any():
            right = points[at, np.maximum(feature[node], 0)] >= threshold[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        yield node


def mean_path(forest: Forest, points: np.ndarray) -> np.ndarray:
    total = np.zeros(len(points))
    for depth, leaf in zip(forest.depth, leaves(forest, points)):
        total += depth[leaf]
    return total / len(forest.feature)


def count_leaves(forest: Forest, rows: DataFrame, total: int, sample: int) -> None:
    """Complete the paths by the share of all ``rows`` that each leaf holds, as if
    every tree had drawn ``sample`` documents with exactly these shares."""

    def arrivals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(forest.feature.shape, np.int64)
        for batch in batches:
            for tree, leaf in enumerate(leaves(forest, np.array(batch["_f"].to_list()))):
                counts[tree] += np.bincount(leaf, minlength=counts.shape[1])
        tree, node = counts.nonzero()
        yield pd.DataFrame({"tree": tree, "node": node, "n": counts[tree, node]})

    found = rows.select("_f").mapInPandas(arrivals, "tree int, node int, n long") \
        .groupBy("tree", "node").agg(F.sum("n").alias("n")).toPandas()
    drawn = np.rint(found["n"] * (min(sample, total) / total))
    forest.depth[found["tree"], found["node"]] += [unsuccessful_search(n) for n in drawn]


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
              max_loss: float = 0.002, trees: int = 100, sample: int = 256) -> Forest:
    """Grow the forest and set its threshold, from all labelled documents that pass
    the fixed rules.  Half of them, by hash, grow the trees, whatever their labels,
    and the other half sets the threshold."""
    table = character_classes()

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        counts = [text_statistics(t) for t in texts]
        return pd.Series([None if base_failed(c[0], c[4]) else forest_features(t, c, table)
                          for t, c in zip(texts, counts)], dtype=object)

    @F.pandas_udf("double")
    def path(points: pd.Series) -> pd.Series:
        return pd.Series(mean_path(forest, np.array(points.to_list())))

    # the statistics meet the labels, so that no text is shuffled
    rated = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) > 0).alias("_good"))
    rows = saved(docs.select(key, features(text).alias("_f")).join(rated, key)
                 .select(F.xxhash64(key).alias("_order"), "_good", "_f")).where("_f is not null")
    growing, held_back = rows.where("_order % 2 = 0"), rows.where("_order % 2 <> 0")
    counts = {(r["grows"], r["_good"]): r["count"]
              for r in rows.groupBy((F.col("_order") % 2 == 0).alias("grows"), "_good").count().collect()}
    total, good = counts.get((True, True), 0) + counts.get((True, False), 0), counts.get((False, True), 0)
    if not total or good < 2 or all(is_good for _, is_good in counts):
        return Forest(np.full((1, 1), -1), np.zeros((1, 1)), np.ones((1, 1)), 0.0)
    drawn = growing.orderBy("_order", "_f").limit(trees * sample).toPandas()
    forest = grow_forest(np.array(drawn["_f"].to_list()), trees, sample)
    count_leaves(forest, growing, total, sample)
    paths = saved(held_back.select("_good", path("_f").alias("path")))
    # the longest path below which at most max_loss of the good documents lie
    limit = paths.where("_good").orderBy("path").offset(int(max_loss * good)).limit(1).first()["path"]
    caught = paths.where(~F.col("_good") & (F.col("path") < limit)).agg(F.max("path")).first()[0]
    forest.least_path = (caught + limit) / 2 if caught is not None else 0.0
    return forest


def rule_verdict(forest: Forest, text: str | Column = "text") -> Column:
    """Struct of the five counts, ``base_failed``, the mean ``path`` and ``kept``."""
    table = character_classes()

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, path double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        counts = [text_statistics(t) for t in texts]
        out = pd.DataFrame(counts, columns=COUNTS, dtype="int64")
        out["base_failed"] = base_failed(out["n_words"], out["n_repeat_words"])
        points = np.array([forest_features(t or "", c, table) for t, c in zip(texts, counts)], float)
        out["path"] = mean_path(forest, points.reshape(len(out), -1)) if len(out) else 0.0
        out["kept"] = ~out["base_failed"] & (out["path"] >= forest.least_path)
        return out

    return verdict(text)
