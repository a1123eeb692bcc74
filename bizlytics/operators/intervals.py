"""Look up days in intervals of days, by equality instead of comparison.

An interval is unfolded into its days.  Points that carry a day then meet it in an
ordinary equi-join, which Spark can broadcast or shuffle, where a condition such as
``day BETWEEN start AND end`` would compare every point with every interval.  One row is
made per interval and day, so give open intervals an end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_of(intervals: DataFrame, first: str | Column, last: str | Column, day: str = "day") -> DataFrame:
    """``intervals`` once for each day from ``first`` to ``last``, both inclusive.

    An interval that ends before it starts, or lacks an end, has no days."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (first, last))
    return intervals.where(start <= end).withColumn(day, F.explode(F.sequence(start, end)))


def winner_by_day(intervals: DataFrame, first: str, last: str, order: list[str], day: str = "day") -> DataFrame:
    """One row per day that any interval covers: the columns ``order`` of the interval
    where they are greatest, compared one after the other."""
    best = days_of(intervals, first, last, day).groupBy(day).agg(F.max(F.struct(*order)).alias("__best"))
    return best.select(day, "__best.*")
