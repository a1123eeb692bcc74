"""Top-k and leader selection.

Leaders are found with an aggregate and a join back instead of a window over
raw rows: a window places every row of a group in one task, while the
aggregate combines map-side and the join lets adaptive execution split a hot
group.  Windows are used only over already aggregated, bounded inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def leaders_with_ties(df: DataFrame, by: Sequence[str] | str, measure: str,
                      largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the extreme of their ``by`` group; ties kept."""
    keys = _cols(by)
    pick = F.max if largest else F.min
    if not keys:
        return df.where(F.col(measure) == df.agg(pick(measure)).scalar())
    best = df.groupBy(*keys).agg(pick(measure).alias("__best"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[measure] == best["__best"]]
    return df.join(best, cond, "left_semi")


def top_n_per_group(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column],
                    n: int, position: str | None = None) -> DataFrame:
    """First ``n`` rows of each group in ``order``; ``order`` must be total.

    Spark turns the rank filter into a ``WindowGroupLimit`` that keeps only
    ``n`` rows per group before the shuffle.  Use on aggregated inputs.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    name = position or "__pos"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if position else ranked.drop(name)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Global top ``n``: a distributed ``TakeOrderedAndProject``, no full sort."""
    return df.orderBy(*order).limit(n)
