"""Exact half-away-from-zero rounding of ratios."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_decimal_ratio, half_up_ratio


def _expected(n: int, d: int, places: int, mult: int):
    """Brute force with Python fractions."""
    if d == 0:
        return None
    exact = Fraction(n * mult, d)
    scaled = abs(exact) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (-1 if exact < 0 else 1) * whole / 10 ** places


def test_ties_round_away_from_zero(spark):
    rows = [(1005, 1000), (-1005, 1000), (1, 8), (-1, 8), (2, 3), (5, 0), (0, 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 0.13, -0.13, 0.67, None, 0.0]


def test_percentage_of_large_sums(spark):
    big = 3_000_000_000_000  # sums well beyond 32 bits
    df = spark.createDataFrame([(big + 5, 2 * big)], "n long, d long")
    assert df.select(half_up_ratio("n", "d", 2, 100)).first()[0] == 50.0


def test_decimal_inputs_round_at_the_true_tie(spark):
    # 4.02 / 4 is exactly 1.005; as doubles the quotient sits just below the tie
    df = spark.createDataFrame([(Decimal("4.02"), Decimal("4"))], "a decimal(10,2), b decimal(10,2)")
    assert df.select(half_up_decimal_ratio("a", "b", 2, 2)).first()[0] == 1.01


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=30))
def test_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2, 100)).collect()]
    assert got == [_expected(n, d, 2, 100) for n, d in pairs]
