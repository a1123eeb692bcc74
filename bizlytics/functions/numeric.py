"""Exact arithmetic helpers.

Published figures are rounded half away from zero.  Rounding a double
quotient can go the wrong way at a tie (1.005 is stored as 1.00499...), and
dividing decimals first and rounding later rounds twice.  ``half_up_ratio``
avoids both: it works on integral numerators and denominators held as
``decimal(38,0)`` and decides the last digit from the exact remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of two non-negative ``decimal(38,0)`` columns."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_ratio(numerator, denominator, places: int = 2, multiplier: int = 1) -> Column:
    """``round(multiplier * numerator / denominator, places)``, half away from zero.

    Both inputs must be integral (integer, long or decimal with scale 0).  The
    result is a double; it is NULL when the denominator is 0 or an input is NULL.
    """
    num = as_column(numerator).cast(_WIDE)
    den = as_column(denominator).cast(_WIDE)
    scaled = F.abs(num) * F.lit(multiplier * 10 ** places).cast(_WIDE)
    mag = F.abs(den)
    whole = _floor_div(scaled * 2 + mag, mag * 2)
    signed = F.when((num < 0) != (den < 0), -whole).otherwise(whole)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** places)))


def half_up_decimal_ratio(numerator, denominator, scale: int, places: int = 2,
                          multiplier: int = 1) -> Column:
    """``half_up_ratio`` for decimal inputs that carry ``scale`` fractional digits.

    Both sides are shifted by ``10**scale`` to integers first, so the result is
    still exact.
    """
    shift = F.lit(10 ** scale).cast(f"decimal(38,{scale})")
    num = (as_column(numerator).cast(f"decimal(38,{scale})") * shift).cast(_WIDE)
    den = (as_column(denominator).cast(f"decimal(38,{scale})") * shift).cast(_WIDE)
    return half_up_ratio(num, den, places, multiplier)


def round_half_up(value, places: int = 2) -> Column:
    """Round a decimal or double half away from zero.

    Decimal inputs are rounded exactly; doubles are rounded on their shortest
    decimal representation, which is what Spark's ``round`` does.
    """
    return F.round(as_column(value), places).cast("double")
