"""Near-duplicate texts found with order min-hash sketches.

A text is the sequence of its five-word shingles; the second occurrence of a
shingle counts as another one.  Each of several random orders picks the
``picked`` shingles that come first in it and keeps them in text order.  Two
texts agree on such a pick only if they share its shingles in the same order,
which makes agreement a sign of a small edit distance, not just of common
content.  Picks are also made from first occurrences alone, so that texts which
differ in how often a passage repeats can agree.

Texts that agree on a pick are candidates if their similarity, as estimated from
min-hash values, is not far below ``least``.  A candidate is verified by a banded
alignment of the whole texts: distinct shingles aligned in order, over those of
either text, must reach ``least``.  Within a group of candidates each text is
first verified against its most similar few, and those that connect it to the
rest of the group (a maximum spanning tree).  These links join most copies; then
the candidates that they leave in different components are verified until each
is in one component or found to be no link, so the result is that of verifying
all candidates.

Defined results: texts that differ in white space alone are copies.  A null
text or one without a word is in no group.  A text under five words is one
shingle.  Rows that repeat both id and text count as one document; different texts
with one id are different documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import connected_components, in_blocks, map_groups, saved

WORDS = 5
SKETCHES = 10
PICKED = 2
#: Min-hash values from which similarity is estimated, and how far below the
#: least similarity an estimate may lie (about five standard deviations).
VALUES = 128
MARGIN = 0.18
NEIGHBOURS = 4
BLOCK = 2048


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles in text order, those that repeat an earlier one told
    apart by their number, and which shingles are the first of their kind."""
    words = pd.util.hash_array(np.array(text.split(), object), categorize=False)
    size = min(WORDS, len(words))
    if not size:
        return words, np.zeros(0, bool)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + words[i:len(words) - size + 1 + i])
    order = np.argsort(out, kind="stable")
    ordered, place = out[order], np.arange(len(out))
    new = np.append(True, ordered[1:] != ordered[:-1])
    number = place - np.maximum.accumulate(np.where(new, place, 0))
    out[order] = np.where(new, ordered, mixed(ordered + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    first = np.empty(len(out), bool)
    first[order] = new
    return out, first


def order_sketches(hashes: np.ndarray) -> np.ndarray:
    """For each random order, a hash of the first shingles in it, in text order."""
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    picked = np.broadcast_to(np.arange(len(hashes)), (SKETCHES, len(hashes)))
    if len(hashes) > PICKED:
        picked = np.sort(np.argpartition(mixed(hashes ^ seeds[:, None]), PICKED - 1, axis=1)[:, :PICKED], axis=1)
    for place in picked.T:
        seeds = mixed(seeds ^ hashes[place])
    return seeds


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    factors = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), 1024):
        products = (hashes[at:at + 1024, None] * factors) >> np.uint64(32)
        out = np.minimum(out, products.min(0).astype(np.uint32))
    return out


def estimates(columns: dict[str, np.ndarray], least: float) -> np.ndarray:
    """Estimated similarities in one pair of blocks; -1 where a pair is no candidate or belongs to another pair of blocks."""
    ids = columns["id"]
    values = np.frombuffer(b"".join(columns["values"]), np.uint32).reshape(len(ids), VALUES)
    alike = np.stack([(values == row).mean(1, dtype=np.float32) for row in values])
    alike[alike < least - MARGIN] = -1
    np.fill_diagonal(alike, -1)
    if columns["low"][0] != columns["high"][0]:
        alike[columns["block"][:, None] == columns["block"]] = -1
    return alike


def ordered_pairs(a: np.ndarray, b: np.ndarray) -> pd.DataFrame | None:
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates() if len(a) else None


def first_pairs(columns: dict[str, np.ndarray], least: float) -> pd.DataFrame | None:
    """Candidates most likely to join the texts of one pair of blocks: a linear number of them."""
    ids, alike = columns["id"], estimates(columns, least)
    few = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(-alike, few - 1, axis=1)[:, :few]
    a, b = np.repeat(np.arange(len(ids)), few), near.ravel()
    if len(ids) > NEIGHBOURS + 1:
        tree = spanning_tree(alike)
        a, b = np.append(a, tree[0]), np.append(b, tree[1])
    good = alike[a, b] >= 0
    return ordered_pairs(ids[a[good]], ids[b[good]])


def separate_links(columns: dict[str, np.ndarray], least: float) -> pd.DataFrame | None:
    """Links that join the components of one pair of blocks, found among all its candidates.

    Shingles in common are counted first: no more than those can be aligned."""
    ids, part = columns["id"], np.unique(columns["part"], return_inverse=True)[1]
    wanted = (estimates(columns, least) >= 0) & (part[:, None] != part)
    used = np.flatnonzero(wanted.any(1))
    if not len(used):
        return None
    ids, part, wanted = ids[used], part[used], wanted[np.ix_(used, used)]
    texts = [np.frombuffer(columns["hashes"][i], np.uint64) for i in used]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(texts), return_inverse=True)[1]
    held = np.zeros(codes.max() + 1, np.int32)
    links = []
    for i, own in enumerate(np.split(codes, ends[:-1])):
        if not (wanted[i, i:] & (part[i:] != part[i])).any():
            continue
        held[own] = 1
        shared = np.add.reduceat(held[codes], ends - sizes)
        held[own] = 0
        alike = shared / (sizes[i] + sizes - shared)
        for k in np.flatnonzero(wanted[i, i:] & (alike[i:] >= least)) + i:
            if part[i] != part[k] and aligned_share(texts[i], texts[k], least) >= least:
                links.append((ids[i], ids[k]))
                part[part == part[k]] = part[i]
    return pd.DataFrame(links, columns=["a", "b"]) if links else None


def spanning_tree(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a maximum spanning tree (Prim)."""
    best, source = alike[0].copy(), np.zeros(len(alike), np.int64)
    outside = np.ones(len(alike), bool)
    outside[0] = False
    ends = np.empty((2, len(alike) - 1), np.int64)
    for i in range(len(alike) - 1):
        node = int(np.where(outside, best, -2).argmax())
        ends[:, i] = source[node], node
        outside[node] = False
        closer = outside & (alike[node] > best)
        best[closer], source[closer] = alike[node][closer], node
    return ends[0], ends[1]


def distinct_shingles(text: str | None) -> np.ndarray:
    hashes, first = shingles(text or "")
    return hashes[first]


def aligned_share(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """Distinct shingles aligned in order over those of either text.

    Texts that reach ``least`` can only align positions this far apart: the band."""
    total = len(left) + len(right)
    band = total - 2 * np.ceil(least * total / (1 + least))
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(j) and (np.diff(j) > 0).all():
        matched = len(j)
    else:
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    return matched / (total - matched) if total else 0.0


def document_number(key: str, text: str) -> Column:
    """A number for each pair of key and text (a 64-bit hash)."""
    return F.xxhash64(key, text)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per document: its key, ``group_id`` (the smallest key of its group),
    ``kept``, true for one document of each group, and ``document``.

    Different texts with the same key are different documents; ``document``, the value of
    ``document_number``, tells them apart.  Rows with a null key are left out."""
    given = docs.where(F.col(key).isNotNull()).select(
        document_number(key, text).alias("id"), F.col(key).alias("key"), F.col(text).alias("text"))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value in zip(batch["id"], batch["text"]):
                hashes, first = shingles(value or "")
                if len(hashes):
                    same = mixed(hashes + np.arange(len(hashes), dtype=np.uint64)).sum(dtype=np.uint64)
                    rows.append((name, int(same.view(np.int64)), int(hashes.sum(dtype=np.uint64).view(np.int64)),
                                 np.union1d(order_sketches(hashes), order_sketches(hashes[first])).view(np.int64),
                                 min_hashes(hashes[first]).tobytes()))
                else:
                    rows.append((name, None, None, None, None))
            yield pd.DataFrame(rows, columns=["id", "same", "sum", "keys", "values"]).astype(
                {"same": "Int64", "sum": "Int64"})

    sketches = saved(given.select("id", "text").mapInPandas(
        sketched, "id long, same long, sum long, keys array<long>, values binary"))
    # equal texts: one of them stands for all from here on
    copies = saved(sketches.where("same is not null").groupBy("same", "sum").agg(F.min("id").alias("first")))
    texts = sketches.join(copies, ["same", "sum"]).where("id = first").select("id", "keys", "values")
    texts = saved(texts.dropDuplicates(["id"]))

    members = texts.select("id", F.explode("keys").alias("pick"))
    together = in_blocks(members, ["pick"], "id", BLOCK).join(texts.select("id", "values"), "id")
    pairs = map_groups(together, ["pick", "low", "high"], lambda c: first_pairs(c, least),
                       "a long, b long").distinct()

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [aligned_share(distinct_shingles(x), distinct_shingles(y), least) >= least
                    for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[good, ["a", "b"]]

    pairs = saved(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = saved(given.join(ends, "id"))
    links = pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b") \
        .mapInPandas(verified, "a long, b long")
    joined = saved(connected_components(links))

    # groups so small that all their pairs were verified above have nothing left
    parts = members.join(joined, F.col("id") == F.col("node"), "left") \
        .select("id", "pick", F.coalesce("component", "id").alias("part"))
    split = parts.groupBy("pick").agg(F.count("*").alias("n"), F.min("part").alias("least"), F.max("part").alias("most")) \
        .where((F.col("n") > NEIGHBOURS + 1) & (F.col("least") < F.col("most"))).select("pick")
    parts = saved(parts.join(split, "pick"))

    @F.pandas_udf("binary")
    def hashes_of(values: pd.Series) -> pd.Series:
        return values.map(lambda value: distinct_shingles(value).tobytes())

    whole = given.join(parts.select("id").distinct(), "id").select("id", hashes_of("text").alias("hashes")) \
        .where(F.length("hashes") > 0).join(texts.select("id", "values"), "id")
    apart = map_groups(in_blocks(parts, ["pick"], "id", BLOCK).join(saved(whole), "id"), ["pick", "low", "high"],
                       lambda c: separate_links(c, least), "a long, b long")
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(apart)
    same_text = sketches.join(copies, ["same", "sum"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(same_text))
    placed = given.select("id", "key").distinct().join(groups, F.col("id") == F.col("node"), "left") \
        .select("id", "key", F.coalesce("component", "id").alias("component"))
    first = placed.groupBy("component").agg(F.min(F.struct("key", "id")).alias("first"))
    return placed.join(first, "component").select(
        F.col("key").alias(key), F.col("first.key").alias("group_id"), (F.col("first.id") == F.col("id")).alias("kept"),
        F.col("id").alias("document"))
