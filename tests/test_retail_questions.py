"""Retail questions on small baskets worked out by hand, and triples against all combinations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from bizlytics.operators.baskets import commonest_triple
from bizlytics.plans import retail, weekly
from bizlytics.sources.tables import SCHEMAS


def test_transactions_with_mixed_member_flags_count_under_each(spark, tmp_path):
    at = dt.datetime(2021, 1, 5, 10)
    rows = [("p", 1, 10, 0, True, "t1", at), ("q", 2, 10, 0, None, "t1", at), ("p", 1, 30, 0, True, "t2", at),
            ("p", 0, 30, 0, False, "t3", at), ("p", 1, 7, 0, None, "t4", at), ("p", 1, 7, 0, None, "t4", at)]
    spark.createDataFrame(rows, SCHEMAS["basket_lines"]).write.parquet(f"{tmp_path}/basket_lines.parquet")
    spark.createDataFrame([], SCHEMAS["product_details"]).write.parquet(f"{tmp_path}/product_details.parquet")
    split = {tuple(r) for r in retail.member_split(spark, str(tmp_path)).collect()}
    assert split == {(True, 2, 50.0), (False, 1, 25.0), (None, 2, 50.0)}
    revenue = {tuple(r) for r in retail.member_revenue(spark, str(tmp_path)).collect()}
    assert revenue == {(True, 20.0), (False, 0.0), (None, 17.0)}


def test_every_spelling_of_a_missing_segment(spark):
    rows = [("1/6/20", "ASIA", "Store", s, "New", 1, 1) for s in (None, "", "null", "NULL", "Null", " null", "C3")]
    found = weekly.clean_rows(spark.createDataFrame(rows, SCHEMAS["weekly_sales"])).collect()
    assert [r["segment"] for r in found] == ["unknown"] * 5 + [" null", "C3"]
    assert [r["demographic"] for r in found[5:]] == ["unknown", "Couples"]


def triple(spark, baskets: list[tuple], first_pairs: int = 3) -> list[tuple]:
    df = spark.createDataFrame(baskets, "items array<string>, baskets long")
    return [tuple(r) for r in commonest_triple(df, "items", "baskets", ["a", "b", "c"], first_pairs).collect()]


def test_commonest_triple_equals_all_combinations(spark):
    rng = random.Random(5)
    for _ in range(6):
        baskets = [(rng.sample("abcdefghijk", rng.randint(0, 7)), rng.randint(1, 4)) for _ in range(30)]
        counts = Counter()
        for items, n in baskets:
            counts.update({c: n for c in combinations(sorted(items), 3)})
        best, n = min(counts.items(), key=lambda c: (-c[1], c[0]))
        assert triple(spark, baskets) == [(*best, n)]
    assert triple(spark, [(["a", "b"], 9)]) == []


def test_commonest_triple_of_baskets_with_500_products(spark):
    rng = random.Random(6)
    products = [f"p{i:04d}" for i in range(3000)]
    baskets = [([*rng.sample(products[3:], 497), *products[:3]], 1) for _ in range(20)]
    assert triple(spark, baskets, 256) == [("p0000", "p0001", "p0002", 20)]
