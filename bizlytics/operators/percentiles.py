"""Exact nearest-rank and approximate percentiles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, by: Sequence[str], value: str,
                 percentiles: dict[str, float], slice_width: int = 4096) -> DataFrame:
    """Observed value at position ceil(p × n) of each group's ascending order.

    Exact and distributed, with no assumption on how many distinct values
    there are:

    1. rows are reduced to a histogram (group, value, count), combined
       map-side, so repeated values cost nothing further;
    2. values are cut into ordered slices ``slice_width`` wide, and each slice's
       total count is computed; a slice follows from the value alone, so it is
       the same however often Spark computes it;
    3. the totals of earlier slices of the same group (a tiny table: one row
       per group and slice) give each slice its starting rank, and a running
       count inside each slice completes every value's cumulative rank;
    4. for each p the answer is the smallest value whose cumulative rank
       reaches ceil(p × n), with ``p`` applied as an exact decimal.

    No step orders more than one slice in a task, so a group holding most of
    the rows is spread over many slices.
    """
    by = list(by)
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("__c"))
    ranged = hist.withColumn("__slice", F.floor(F.col(value) / slice_width))
    totals = ranged.groupBy(*by, "__slice").agg(F.sum("__c").alias("__slice_total"))
    earlier = Window.partitionBy(*by).orderBy("__slice") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(*by, "__slice",
                            (F.sum("__slice_total").over(earlier) - F.col("__slice_total")).alias("__offset"),
                            F.sum("__slice_total").over(Window.partitionBy(*by)).alias("__n"))
    within = Window.partitionBy(*by, "__slice").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.withColumn("__run", F.sum("__c").over(within))
    joined = cum.join(offsets, [*by, "__slice"]) if by else cum.join(offsets, "__slice")
    ranked = joined.select(*by, value, (F.col("__offset") + F.col("__run")).alias("__cum"), "__n")
    aggs = []
    for name, p in percentiles.items():
        target = F.ceil(F.lit(Decimal(str(p))).cast("decimal(10,4)") * F.col("__n"))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)


def approx_percentiles(df: DataFrame, by: Sequence[str], value: str,
                       percentiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate observed percentiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and
    partition, merges the summaries after the shuffle and returns observed
    values whose rank is within ``n / accuracy`` of the exact rank.
    """
    ps = list(percentiles.items())
    arr = F.percentile_approx(value, [p for _, p in ps], accuracy).alias("__q")
    agg = df.groupBy(*by).agg(arr) if by else df.agg(arr)
    return agg.select(*by, *[F.col("__q")[i].alias(name) for i, (name, _) in enumerate(ps)])
