"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_hashes(keys: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows of ``keys`` with the smallest hash of ``key``: a random
    sample that is the same in every run and needs no count of the table."""
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    return keys.where(F.col(key).isNotNull()).orderBy(order, key).limit(size)


def smallest_hashes_of_each(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """The keys of the ``size`` rows of each ``group`` with the smallest hash of ``key``.

    Up to a size of 1,000 Spark cuts every partition to that many rows of a group
    before it moves them."""
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    turn = F.row_number().over(Window.partitionBy(group).orderBy(order, key))
    return rows.where(F.col(key).isNotNull()).select(key, group, turn.alias("_turn")).where(F.col("_turn") <= size) \
        .select(key).distinct()


def attach_text(docs: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose key is in ``sample``, with the sample's columns.

    The sample has a fixed size, so it is broadcast and the texts of all other
    documents never leave their scan tasks."""
    return docs.join(F.broadcast(sample), key)
