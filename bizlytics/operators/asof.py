"""Join every row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
               found: str = "found", same_time: bool = False) -> DataFrame:
    """``left`` with a struct ``found`` of the latest ``right`` row before it with equal ``on`` columns.

    ``same_time`` lets a row at the very same time count as well.  Of right rows with equal
    keys and time, the smallest counts, compared by its columns in their order.  ``found``
    is NULL where nothing precedes, and where a key or time is NULL.

    Both tables are put together and sorted by time within each key and day, and the last
    right row is carried forward.  What a day starts with comes from a second pass over one
    row per key and day, so a key that holds a large share of all rows is
    spread over its days.
    """
    on = list(on)
    keys = [F.col(k).alias(f"__{i}") for i, k in enumerate(on)]
    names = [f"__{i}" for i in range(len(on))]
    known = right.dropna(subset=[*on, right_time])
    others = known.groupBy(*keys, F.col(right_time).alias("__time")).agg(F.min(F.struct(*right.columns)).alias("__right"))
    both = left.select(*keys, F.col(left_time).alias("__time"), F.struct(*left.columns).alias("__left")) \
        .unionByName(others, allowMissingColumns=True).withColumn("__day", F.to_date("__time"))
    # rows with a right part come first at the same time only if that counts
    is_left = F.col("__left").isNotNull()
    order = Window.partitionBy(*names, "__day").orderBy("__time", is_left if same_time else ~is_left)
    carried = both.withColumn("__last", F.last("__right", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(is_left)
    days = both.groupBy(*names, "__day").agg(
        F.max_by("__right", F.when(~is_left, F.col("__time"))).alias("__newest"))
    before = Window.partitionBy(*names).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(*names, "__day", F.last("__newest", ignorenulls=True).over(before).alias("__start"))
    joined = carried.join(starts, [*names, "__day"], "left")
    return joined.select("__left.*", F.coalesce("__last", "__start").alias(found))
