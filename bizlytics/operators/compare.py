"""Before-and-after comparisons around a change date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_ratio


def before_after(df: DataFrame, time: str, measure: str, pivot: dt.date, weeks: Sequence[int],
                 dimensions: Sequence[str] | None = None) -> DataFrame:
    """Sum ``measure`` over [pivot − 7w, pivot) and [pivot, pivot + 7w) for each w.

    One filter keeps only the widest span, so partitioned or sorted inputs
    prune everything else, and all spans are conditional sums of one
    aggregate.  With ``dimensions`` the comparison is made per (dimension,
    value): the rows in the window are first summed per time and combination of
    values, and only these sums are repeated for each dimension.  Empty sides are 0 and
    the growth is NULL when the before side is 0.
    """
    widest = 7 * max(weeks)
    start, end = F.date_sub(F.lit(pivot), widest), F.date_add(F.lit(pivot), widest)
    t = F.col(time)
    window = df.where((t >= start) & (t < end))
    keys: list[str] = []
    if dimensions:
        pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                          for d in dimensions])
        window = window.groupBy(time, *dimensions).agg(F.sum(measure).alias(measure))
        window = window.select(t.alias(time), F.col(measure), F.explode(pairs).alias("__d")) \
            .select(time, measure, "__d.dimension", "__d.value")
        keys = ["dimension", "value"]
    aggs = []
    for w in weeks:
        lo, hi = F.date_sub(F.lit(pivot), 7 * w), F.date_add(F.lit(pivot), 7 * w)
        b = F.sum(F.when((t >= lo) & (t < F.lit(pivot)), F.col(measure)))
        a = F.sum(F.when((t >= F.lit(pivot)) & (t < hi), F.col(measure)))
        aggs += [F.coalesce(b, F.lit(0)).cast("long").alias(f"__b{w}"),
                 F.coalesce(a, F.lit(0)).cast("long").alias(f"__a{w}")]
    sums = window.groupBy(*keys).agg(*aggs) if keys else window.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(w).alias("weeks"), F.col(f"__b{w}").alias("before_sales"),
                                        F.col(f"__a{w}").alias("after_sales")) for w in weeks]))
    out = sums.select(*keys, rows.alias("__r")).select(*keys, "__r.*")
    diff = F.col("after_sales") - F.col("before_sales")
    return out.select(*keys, "weeks", "before_sales", "after_sales",
                      diff.cast("long").alias("sales_difference"),
                      half_up_ratio(diff, F.col("before_sales"), 2, 100).alias("percentage_change"))
