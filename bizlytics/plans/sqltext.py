"""Text fragments for the reference SQL that sits beside each job.

Each job module keeps a DuckDB statement per question as a constant; it states
the question independently of the Spark plan, and the test suite compares the
two.  The fragments here spell exact half-away-from-zero rounding of a ratio
with 128-bit integers, the SQL twin of ``functions.numeric.half_up_ratio``.
"""

from __future__ import annotations


def half_up_sql(num: str, den: str, places: int = 2, multiplier: int = 1) -> str:
    """round(multiplier * num / den, places) half away from zero; NULL on 0."""
    scale = 10 ** places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {multiplier * scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {scale}.0 END)")


MISSING_SQL = "({col} IS NULL OR lower(trim({col})) IN ('', 'null'))"


def missing_sql(col: str) -> str:
    """True when a text column spells a missing value."""
    return MISSING_SQL.format(col=col)
