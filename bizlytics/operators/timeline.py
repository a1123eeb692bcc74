"""Per-entity timelines: state changes, state as of a date, running balances.

All windows here are partitioned by the entity and run over inputs that are
either short per entity (plan changes) or first aggregated to one row per
entity and month (ledger), so a very active entity still yields a small
sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, order: str, columns: Sequence[str],
              prefix: str = "next_") -> DataFrame:
    """Add the next row's ``columns`` (NULL on the last row) within each key."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in columns})


def with_position(df: DataFrame, key: str, order: str, name: str = "position") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (``order`` must be unique per key)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(order)))


def state_as_of(df: DataFrame, key: str, time: str, state: str, at) -> DataFrame:
    """Each key's ``state`` from its latest row with ``time <= at``.

    A grouped ``max_by`` rather than a window: one partial aggregate per key
    and task, then one row per key after the shuffle.
    """
    return (df.where(F.col(time) <= F.lit(at))
            .groupBy(key).agg(F.max_by(state, time).alias(state)))


def first_time_between(df: DataFrame, key: str, time: str, start: Column, end: Column,
                       name: str = "days") -> DataFrame:
    """Days from each key's first ``start`` row to its first ``end`` row; keys
    lacking either are left out."""
    firsts = df.groupBy(key).agg(F.min(F.when(start, F.col(time))).alias("__s"),
                                 F.min(F.when(end, F.col(time))).alias("__e"))
    return (firsts.where(F.col("__s").isNotNull() & F.col("__e").isNotNull())
            .select(key, F.datediff("__e", "__s").alias(name)))


def monthly_running_balance(df: DataFrame, key: str, date: str, amount: Column) -> DataFrame:
    """Closing balance per key and calendar month with activity.

    Rows are first summed to one net amount per (key, year, month) — a map-side
    combined aggregate — and only these monthly rows are ordered per key for
    the running sum.  Months without rows get no output row.
    """
    monthly = (df.groupBy(key, F.year(date).alias("year_number"), F.month(date).alias("month_number"))
               .agg(F.sum(amount).cast("long").alias("net")))
    w = Window.partitionBy(key).orderBy("year_number", "month_number") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("closing_balance", F.sum("net").over(w).cast("long"))
