"""Best-fit packing of token sequences in bulk-synchronous steps.

Documents are cut into pieces of at most ``size`` tokens, and pieces are packed
whole.  Pieces and the free gaps of sequences are both kept in order of length.
In each step the longest pieces left look for their successor, the smallest gap
that holds them.  Pieces of one length compete for the same gaps, so their rank
decides: the first fill the smallest gap, the next the following one, and what
finds no gap opens new sequences.  Then the gaps are updated and the next
length follows.

Equal lengths are interchangeable, so the order of pieces and of gaps is held as
runs of equal ones, at most ``size`` of pieces and a few thousand of gaps
whatever the number of documents.  Steps match runs; each piece then finds its
place from its length and its rank, which Spark counts in a distributed way.

Defined results: a null text is an empty one and still gives its end token.
Rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import saved

#: How byte-level vocabularies split a text before merging pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks within a length are counted in this many parts.
PARTS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", size: int = 1024,
                 end: int = 2, special: tuple[str, int] = ("<|endoftext|>", 50256)) -> DataFrame:
    """Token ids of each text and ``end``, cut into pieces of ``size``; the first may
    be shorter.  Ids are returned as bytes of little-endian 32-bit numbers."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks.value,
                                  special_tokens=dict([special]))
        for batch in batches:
            rows = []
            for name, value in zip(batch["id"], batch["text"]):
                ids = coder.encode_to_numpy(value or "", allowed_special="all")
                ids = np.append(ids, end).astype("<u4")
                first = (len(ids) - 1) % size + 1
                ends = range(first, len(ids) + 1, size)
                for number, stop in enumerate(ends):
                    start = max(stop - size, 0) if number else 0
                    part = ids[start:stop]
                    rows.append((name, number, start, len(part), zlib.crc32(part.tobytes()), part.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, "id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit_runs(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of length, first and last rank,
    first sequence, pieces to a sequence and offset of the first of them.

    ``counts`` holds the number of pieces of each length."""
    placed, sequences = [], 0
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of sequences; in order
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                free, first, number = gaps.pop(at)
            else:
                free, first, number = size, sequences, -(-left // (size // length))
                sequences += number
            each = free // length
            full = min(number, left // each)
            used = full
            if full:
                placed.append((length, rank, rank + full * each, first, each, size - free))
                rank, left = rank + full * each, left - full * each
                keep(gaps, free - each * length, first, full)
            if left and full < number:
                placed.append((length, rank, rank + left, first + full, left, size - free))
                keep(gaps, free - left * length, first + full, 1)
                used, left = full + 1, 0
            keep(gaps, free, first + used, number - used)
    return placed


def keep(gaps: list[tuple[int, int, int]], free: int, first: int, number: int) -> None:
    if free and number:
        gaps.insert(bisect_left(gaps, (free, first, number)), (free, first, number))


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which holds a
    ``length`` of 1 to ``size`` and no rows but whole pieces."""
    pieces = saved(pieces.withColumn("_part", F.pmod(F.xxhash64("id", "piece", "start"), F.lit(PARTS))))
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit_runs(totals, size), "length long, _from long, _to long, _first long, _each long, _offset long")
    within = Window.partitionBy("length", "_part").orderBy("id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1) \
        .join(F.broadcast(counts.drop("_n")), ["length", "_part"]) \
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    place = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(runs), "length").where("_rank >= _from and _rank < _to") \
        .withColumn("sequence_id", F.col("_first") + F.floor(place / F.col("_each"))) \
        .withColumn("offset", F.col("_offset") + F.pmod(place, F.col("_each")) * F.col("length")) \
        .select(*[c for c in pieces.columns if c != "_part"], "sequence_id", "offset")
