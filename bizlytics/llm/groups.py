"""Groups of rows compared in blocks, and the components of a graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_base


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def in_blocks(rows: DataFrame, group: Sequence[str], spread: str, size: int) -> DataFrame:
    """Rows of groups with two members or more, laid out for comparing all pairs.

    A group is cut into blocks of about ``size`` rows by the hash of ``spread``,
    and each row goes once to every pair of blocks that holds its own.  Columns
    ``low`` and ``high`` name the pair and ``block`` the row's own block, so that
    no task needs more than two blocks of the largest group."""
    counts = rows.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    own = F.pmod(F.xxhash64(spread), blocks).cast("int")
    placed = rows.join(counts, list(group)).withColumn("block", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return placed.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}) \
        .drop("_n", "_other")


def map_groups(rows: DataFrame, keys: Sequence[str], function: Callable[[dict[str, np.ndarray]], pd.DataFrame],
               schema: str) -> DataFrame:
    """Apply ``function`` to the columns of each group of rows with equal ``keys``.

    Like ``applyInPandas``, at a small cost for each group: groups are read from
    sorted partitions, many to a batch."""
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            marks = batch[keys].to_numpy()
            starts = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]).any(1))) if len(batch) else []
            if len(starts):
                yield from results(batch, starts[:-1], starts[1:])
                rest = batch.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield from results(rest, [0], [len(rest)])

    def results(batch: pd.DataFrame, starts, ends) -> Iterator[pd.DataFrame]:
        columns = {name: batch[name].to_numpy() for name in batch}
        found = [function({name: values[a:b] for name, values in columns.items()}) for a, b in zip(starts, ends)]
        found = [f for f in found if f is not None and len(f)]
        if found:
            yield pd.concat(found, ignore_index=True)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that edges ``a``-``b``
    lead to, for every node with an edge to another.

    Each round moves every node to its neighbour of lowest priority and redraws
    the edges between the nodes that remain.  Priorities scramble the ids, so that
    long chains shrink by a constant factor a round whatever their numbering."""
    def scrambled(name: str):
        x = F.col(name).cast("long")
        x = x.bitwiseXOR(F.shiftleft(x, 21))
        x = x.bitwiseXOR(F.shiftrightunsigned(x, 35))
        return x.bitwiseXOR(F.shiftleft(x, 4))

    edges = saved(edges.where("a <> b").select(scrambled("a").alias("u"), scrambled("b").alias("v"), "a", "b"))
    nodes = edges.select(F.explode(F.array(F.struct(F.col("u").alias("at"), F.col("a").alias("node")),
                                           F.struct(F.col("v").alias("at"), F.col("b").alias("node")))).alias("n"))
    labels = nodes.select("n.node", "n.at").distinct()
    edges = edges.select("u", "v")
    while not edges.isEmpty():
        both = edges.union(edges.select("v", "u"))
        moved = saved(both.groupBy("u").agg(F.min("v").alias("to")).where("to < u").withColumnRenamed("u", "was"))
        labels = saved(labels.join(moved.withColumnRenamed("was", "at"), "at", "left")
                       .select("node", F.coalesce("to", "at").alias("at")))
        for end in ("u", "v"):
            edges = edges.join(moved.withColumnRenamed("was", end), end, "left") \
                .withColumn(end, F.coalesce("to", end)).select("u", "v")
        edges = saved(edges.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                      .distinct())
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
