"""Shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_ratio


def share_of_total(df: DataFrame, within: Sequence[str], measure: str, out: str,
                   places: int = 2) -> DataFrame:
    """Add ``out`` = 100 × measure / (sum of measure within ``within``), half up.

    ``df`` is already aggregated to one row per reported key, so the totals are
    small.  Group totals are joined back on the ``within`` keys; a grand total
    is a scalar subquery.
    """
    within = list(within)
    if within:
        totals = df.groupBy(*within).agg(F.sum(measure).alias("__total"))
        joined = df.join(totals, [df[k].eqNullSafe(totals[k]) for k in within], "inner")
        joined = joined.select(df["*"], totals["__total"])
    else:
        # a grand total is an uncorrelated scalar subquery: computed once and
        # substituted as a value, no join at all
        joined = df.withColumn("__total", df.agg(F.sum(measure)).scalar())
    return joined.withColumn(out, half_up_ratio(F.col(measure), F.col("__total"), places, 100)) \
        .drop("__total")
