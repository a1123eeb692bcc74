"""Shared operators against brute-force versions on small rows built here."""

from __future__ import annotations

import pytest

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from bizlytics.functions.text import id_list_is_valid, leading_decimal_text, leading_integer_text, parse_id_list
from bizlytics.operators.baskets import item_sets, top_item_set
from bizlytics.operators.percentiles import approx_percentiles, nearest_rank
from bizlytics.operators.ranking import leaders_with_ties, top_n_per_group
from bizlytics.operators.timeline import monthly_running_balance


def test_nearest_rank_is_observed_value_at_ceil_position(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 40)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    rows += [("d", 5), ("d", 9)]  # an even-sized group
    df = spark.createDataFrame(rows, "g string, v int")
    ps = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", ps).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        for name, p in ps.items():
            pos = math.ceil(p * len(values))
            assert got[g][name] == values[pos - 1], (g, name)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_nearest_rank_of_many_values_does_not_depend_on_shuffle_reuse(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(400_000).selectExpr("id * 7 AS v")
        assert nearest_rank(df, [], "v", {"p": 0.5}).first()["p"] == 199_999 * 7
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_nearest_rank_across_range_slices(spark):
    rng = random.Random(11)
    # one group holds most rows, values mostly distinct, so every slice is busy
    rows = [("hot", rng.randint(0, 10**6)) for _ in range(3000)]
    rows += [("cold", rng.randint(0, 50)) for _ in range(40)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    ps = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    for slices in (1, 3, 4096):
        got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", ps, slice_width=slices).collect()}
        for g in ("hot", "cold", "one"):
            values = sorted(v for k, v in rows if k == g)
            for name, p in ps.items():
                assert got[g][name] == values[math.ceil(p * len(values)) - 1], (slices, g, name)
    ungrouped = nearest_rank(df, [], "v", ps, slice_width=5).first()
    values = sorted(v for _, v in rows)
    assert [ungrouped[n] for n in ps] == [values[math.ceil(p * len(values)) - 1] for p in ps.values()]


def test_approx_percentiles_stay_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 5000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = approx_percentiles(df, [], "v", {"q": 0.25, "m": 0.5}).first()
    ordered = sorted(values)
    n = len(values)
    for name, p in (("q", 0.25), ("m", 0.5)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got[name]]
        target = math.ceil(p * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_item_sets_match_itertools(spark):
    baskets = {"t1": ["a", "b", "c", "d"], "t2": ["b", "c", "d"], "t3": ["a", "b"],
               "t4": ["d", "c", "b", "b"], "t5": []}
    rows = [(t, i) for t, items in baskets.items() for i in items]
    df = spark.createDataFrame(rows, "t string, i string")
    got = {tuple(r["__set"]): r["__count"] for r in item_sets(df, "t", "i", 3).collect()}
    want = Counter(c for items in baskets.values()
                   for c in itertools.combinations(sorted(set(items)), 3))
    assert got == dict(want)
    best = top_item_set(df, "t", "i", 3, ["x", "y", "z"], "n").collect()
    assert [tuple(best[0])] == [("b", "c", "d", 3)]


def test_leaders_keep_ties_and_top_n_cuts_them(spark):
    df = spark.createDataFrame([("x", "p", 3), ("x", "q", 3), ("x", "r", 1), ("y", "s", 2)],
                               "g string, item string, n int")
    leaders = sorted(tuple(r) for r in leaders_with_ties(df, ["g"], "n").collect())
    assert leaders == [("x", "p", 3), ("x", "q", 3), ("y", "s", 2)]
    firsts = sorted(tuple(r) for r in top_n_per_group(df, ["g"], [F.desc("n"), F.asc("item")], 1).collect())
    assert firsts == [("x", "p", 3), ("y", "s", 2)]


def test_running_balance_skips_idle_months_and_goes_negative(spark):
    import datetime as dt
    rows = [(1, dt.date(2020, 1, 5), 100), (1, dt.date(2020, 1, 9), -30), (1, dt.date(2020, 3, 1), -200),
            (2, dt.date(2020, 2, 2), 50)]
    df = spark.createDataFrame(rows, "c long, d date, a long")
    got = sorted(tuple(r) for r in monthly_running_balance(df, "c", "d", F.col("a"))
                 .select("c", "year_number", "month_number", "closing_balance").collect())
    assert got == [(1, 2020, 1, 70), (1, 2020, 3, -130), (2, 2020, 2, 50)]


def test_text_parsers(spark):
    # made-up values in the style of hand-keyed order forms, including unreadable ones
    rows = [("2, 6", "13.4 km", "32 minutes"), ("4,11", "20KM", "15minute"), ("null", "", "null"),
            ("", "7", "25"), (None, None, None), ("3, x", "abc", "40 min")]
    df = spark.createDataFrame(rows, "ids string, dist string, dur string")
    got = df.select(parse_id_list("ids").alias("ids"), id_list_is_valid("ids").alias("ok"),
                    leading_decimal_text("dist").alias("km"), leading_integer_text("dur").alias("min")).collect()
    assert [r["ids"] for r in got] == [[2, 6], [4, 11], None, None, None, [3, None]]
    assert [r["ok"] for r in got] == [True, True, True, True, True, False]
    assert [r["km"] for r in got] == ["13.4", "20", None, "7", None, None]
    assert [r["min"] for r in got] == ["32", "15", None, "25", None, "40"]


def test_tables_are_reachable_from_sql(spark):
    from bizlytics.sources.catalog import register_database, register_views
    from conftest import data_dir
    folder = data_dir("sf0.001")
    register_views(spark, folder, ["basket_lines", "product_details"])
    joined = spark.sql("SELECT count(*) FROM basket_lines b JOIN product_details p ON b.prod_id = p.product_id")
    assert joined.first()[0] > 0
    register_database(spark, folder, "shop_raw", ["product_details"])
    assert spark.sql("SELECT count(*) FROM shop_raw.product_details").first()[0] == 12


def test_quality_and_period_operators(spark):
    from bizlytics.operators.periods import bucket_counts, missing_periods
    from bizlytics.operators.quality import null_profile, orphan_keys
    df = spark.createDataFrame([(1, None, "a"), (None, 2.5, None), (3, None, "")],
                               "k int, x double, s string")
    assert tuple(null_profile(df, ["k", "x", "s"]).first()) == (1, 2, 1)
    left = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "id int")
    right = spark.createDataFrame([(2,), (3,), (4,)], "ref int")
    assert tuple(orphan_keys(left, "id", right, "ref").first()) == (2, 2)
    weeks = spark.createDataFrame([(w,) for w in (2, 3, 3, 7)], "w int")
    assert [r[0] for r in missing_periods(spark, weeks, "w", 1, 8).orderBy("w").collect()] == [1, 4, 5, 6, 8]
    days = spark.createDataFrame([(d,) for d in (0, 29, 30, 59, 60, 61, None)], "d int")
    got = {r["bucket"]: r["rows"] for r in bucket_counts(days, "d", 30, " days").collect()}
    assert got == {"0-30 days": 2, "30-60 days": 2, "60-90 days": 2}
