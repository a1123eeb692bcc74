"""Billing, retention, node storage and basket rules on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from itertools import combinations

from bizlytics.plans import retail, subscription
from bizlytics.sources.tables import SCHEMAS, table_path


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write(spark, folder, name, rows) -> str:
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_payments_return_to_the_day_of_the_start(spark, tmp_path):
    folder = write(spark, tmp_path, "subscriptions", [
        (1, 0, day("2021-01-24")), (1, 1, day("2021-01-31")), (1, 3, day("2021-04-30")), (1, 4, day("2022-04-30")),
        (2, 2, day("2021-03-10")), (2, 9, day("2021-04-10"))])
    found = subscription.payments(spark, folder, day("2021-02-01"), day("2022-12-31")).collect()
    assert sorted((r["customer_id"], str(r["payment_date"]), str(r["amount"]), r["payment_number"]) for r in found) == [
        (1, "2021-02-28", "9.90", 2), (1, "2021-03-31", "9.90", 3), (1, "2021-04-30", "199.00", 4),
        (2, "2021-03-10", "19.90", 1)]


def test_billing_the_same_days_again_leaves_no_payment_twice(spark, tmp_path):
    folder = write(spark, tmp_path, "subscriptions", [(1, 2, day("2020-01-05"))])
    out = str(tmp_path / "out")
    paths = {subscription.write_payments(spark, folder, out) for _ in range(2)}
    assert len(paths) == 1 and spark.read.parquet(paths.pop()).count() == 12


def test_customers_who_come_back_are_retained(spark, tmp_path):
    folder = write(spark, tmp_path, "subscriptions", [
        (1, 0, day("2021-01-01")), (1, 1, day("2021-01-08")), (1, 4, day("2021-02-28")), (1, 2, day("2021-03-31")),
        (2, 0, day("2021-01-30")), (2, 4, day("2021-02-06")), (3, 1, day("2021-01-01"))])
    found = subscription.retention(spark, folder, day("2021-04-29")).orderBy("months_since").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 2, 1, 50.0), (1, 2, 0, 0.0), (2, 2, 1, 50.0)]


def test_basket_rules_equal_all_subsets(spark, tmp_path):
    baskets = ["abc", "abc", "abd", "ab", "ac", "bcd", "", "abcd", "d", "a"]
    now = dt.datetime(2021, 1, 1)
    rows = [(p, 1, 5, 0, True, str(i), now) for i, basket in enumerate(baskets) for p in basket + basket[:1]]
    rows.append(("a", 0, 5, 0, True, "6", now))
    folder = write(spark, tmp_path, "basket_lines", rows)
    holding = lambda items: sum(set(items) <= set(basket) for basket in baskets)
    expected = {}
    for size in (2, 3, 4):
        for items in combinations("abcd", size):
            for last in items:
                rest = [i for i in items if i != last]
                both, alone = holding(items), holding(rest)
                if both >= 2 and Fraction(both, alone) >= Fraction(3, 5):
                    expected[",".join(rest), last] = (both, both / 10, both / alone, both / alone / holding(last) * 10)
    found = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in retail.basket_rules(spark, folder, 0.2, 0.6).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(x - y) < 1e-9 for key in found for x, y in zip(found[key], expected[key]))
