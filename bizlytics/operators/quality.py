"""Data-quality profiles: NULL counts and keys without a partner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Sequence[str], suffix: str = "_nulls") -> DataFrame:
    """One row with the NULL count of every column, in a single pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}{suffix}") for c in columns])


def orphan_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                left_name: str = "left_not_in_right", right_name: str = "right_not_in_left") -> DataFrame:
    """Distinct keys of each side that the other side lacks, counted in one row.

    Both sides are reduced to distinct keys first; one full outer join on the
    key then shows, per key, which side holds it.
    """
    a = left.select(F.col(left_key).alias("__k")).where(F.col("__k").isNotNull()).distinct() \
        .withColumn("__in_left", F.lit(True))
    b = right.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull()).distinct() \
        .withColumn("__in_right", F.lit(True))
    both = a.join(b, "__k", "full_outer")
    return both.agg(F.count_if(F.col("__in_right").isNull()).alias(left_name),
                    F.count_if(F.col("__in_left").isNull()).alias(right_name))
