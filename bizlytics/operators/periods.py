"""Calendar spines and fixed-width buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def missing_periods(spark: SparkSession, df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Integers from ``first`` to ``last`` that never occur in ``column``.

    The spine comes from ``spark.range``; the observed values are reduced to
    distinct values before the anti-join, so the join is as small as the spine.
    """
    seen = df.select(F.col(column).cast("long").alias("__v")).distinct()
    spine = spark.range(first, last + 1).select(F.col("id").alias("__v"))
    return spine.join(seen, "__v", "left_anti").select(F.col("__v").cast("int").alias(column))


def bucket_counts(df: DataFrame, value: str, width: int, unit: str = "", origin: int = 0) -> DataFrame:
    """Rows per half-open bucket [origin + k·width, origin + (k+1)·width).

    Returns the bucket label 'lo-hi<unit>' and the count; only non-empty
    buckets appear.
    """
    k = F.floor((F.col(value) - origin) / width).cast("long")
    counted = df.where(F.col(value).isNotNull()).groupBy(k.alias("__k")).agg(F.count("*").alias("__n"))
    lo = F.col("__k") * width + origin
    label = F.concat(lo.cast("string"), F.lit("-"), (lo + width).cast("string"), F.lit(unit))
    return counted.select(label.alias("bucket"), F.col("__n").alias("rows"))
