"""A cafe's sales and a delivery service's week, made up for these tests and
small enough to work every expected value out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from bizlytics.functions.numeric import half_up_decimal_ratio
from bizlytics.plans import clickstream, delivery, loyalty, weekly
from bizlytics.plans.interest import RATIO_SCALE
from bizlytics.sources.tables import SCHEMAS, table_path

T = dt.datetime


def day(number: int) -> dt.date:
    return dt.date(2022, 3, number)


PRICES = {"scone": 4, "pie": 9, "stew": 11}  # scones earn double points
JOINED = {"K": day(10), "L": day(5)}
SALES = [("K", 2, "pie"), ("K", 2, "pie"), ("K", 10, "stew"), ("K", 12, "scone"),
         ("L", 4, "scone"), ("L", 5, "stew"), ("L", 20, "pie"),
         ("M", 3, "scone"), ("M", 9, "scone"), ("M", 9, "stew")]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(who, day(d), item, PRICES[item], item == "scone", who in JOINED, JOINED.get(who)) for who, d, item in SALES]
    return spark.createDataFrame(rows, "customer_id string, order_date date, product_name string, "
                                       "price long, bonus boolean, is_member boolean, join_date date")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cafe_spend_visits_and_items(lines):
    assert rows(loyalty.total_spend(lines)) == [("K", 33), ("L", 24), ("M", 19)]
    assert rows(loyalty.distinct_visit_days(lines)) == [("K", 3), ("L", 3), ("M", 2)]
    assert rows(loyalty.first_day_items(lines)) == [("K", "pie"), ("K", "pie"), ("L", "scone"), ("M", "scone")]
    assert rows(loyalty.most_purchased_item(lines)) == [("scone", 4)]
    assert rows(loyalty.favourite_items(lines)) == [
        ("K", "pie", 2), ("L", "pie", 1), ("L", "scone", 1), ("L", "stew", 1), ("M", "scone", 2)]


def test_cafe_membership(lines):
    assert rows(loyalty.first_member_item(lines)) == [("K", "stew"), ("L", "stew")]
    assert set(rows(loyalty.items_before_joining(lines))) == {("K", day(2), "pie"), ("L", day(4), "scone")}
    assert rows(loyalty.spend_before_joining(lines)) == [("K", 2, 18), ("L", 1, 4)]
    assert rows(loyalty.points_earned(lines)) == [("K", 370), ("L", 280), ("M", 270)]
    promo = dict(rows(loyalty.promo_points_earned(lines, cutoff=day(31))))
    assert (promo["K"], promo["L"]) == (480, 390)
    ranked = {(r["customer_id"], r["order_date"].day): (r["member"], r["ranking"])
              for r in loyalty.membership_ranking(lines).collect()}
    assert ranked == {("K", 2): ("N", None), ("K", 10): ("Y", 1), ("K", 12): ("Y", 2), ("L", 4): ("N", None),
                      ("L", 5): ("Y", 1), ("L", 20): ("Y", 2), ("M", 3): ("N", None), ("M", 9): ("N", None)}


def test_cafe_first_items_of_odd_lines(spark, lines):
    odd = [(None, day(3), "pie", None), (None, day(3), "pie", None), (None, day(4), "stew", None),
           ("K", None, "stew", day(10)), ("K", day(2), None, day(10)), ("K", day(2), None, day(10)),
           ("K", day(2), "pie", day(10)), ("L", None, "pie", day(5))]
    sold = spark.createDataFrame(odd, "customer_id string, order_date date, product_name string, join_date date")
    assert rows(loyalty.first_day_items(sold)) == sorted(
        [(None, "pie"), (None, "pie"), ("K", None), ("K", None), ("K", "pie")], key=str)
    assert rows(loyalty.first_day_items(lines.limit(0))) == []


def test_cafe_membership_of_odd_lines(spark, lines):
    odd = [(None, day(3), "pie", None), (None, day(3), "pie", None), ("K", None, "pie", day(10)),
           ("K", day(11), None, day(10)), ("K", day(11), None, day(10)), ("K", day(12), "stew", day(10))]
    sold = spark.createDataFrame([(who, on, item, 9, joined) for who, on, item, joined in odd],
                                 "customer_id string, order_date date, product_name string, price long, join_date date")
    assert rows(loyalty.membership_ranking(sold)) == sorted([
        (None, day(3), "pie", 9, "N", None), (None, day(3), "pie", 9, "N", None), ("K", None, "pie", 9, "N", None),
        ("K", day(11), None, 9, "Y", 1), ("K", day(11), None, 9, "Y", 1), ("K", day(12), "stew", 9, "Y", 3)], key=str)
    assert rows(loyalty.membership_ranking(lines.limit(0))) == []


ORDERS = [(21, 7, 1, None, "", T(2021, 5, 3, 12, 10)), (21, 7, 2, "9", "null", T(2021, 5, 3, 12, 10)),
          (22, 8, 2, "", "", T(2021, 5, 4, 19, 40, 30)), (23, 7, 1, "1,2", "4, 4", T(2021, 5, 4, 20, 5)),
          (24, 9, 2, "\t", "12", T(2021, 5, 5, 12, 55, 10))]
RUNS = [(21, 3, "2021-05-03 12:30:45", "6.5 km", "13 minutes", None),
        (22, 4, "2021-05-04 19:52:00", "9km", "18", ""),
        (23, 3, "2021-05-04 20:15:20", "4", "10mins", "null"),
        (24, 4, "null", "null", "", "Customer Cancellation")]
COURIERS = [(3, dt.date(2020, 12, 31)), (4, dt.date(2021, 1, 1)), (5, dt.date(2021, 1, 7)), (6, dt.date(2021, 1, 8)),
            (7, None)]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="bizlytics-delivery-")
    for name, data in (("customer_orders", ORDERS), ("runner_orders", RUNS), ("runners", COURIERS)):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_delivery_volumes(spark, tables):
    ask = lambda job: rows(job(spark, tables))
    assert ask(delivery.volume) == [(5, 4)]
    assert ask(delivery.completed_by_runner) == [(3, 2), (4, 1)]
    assert ask(delivery.completed_by_item) == [(1, 2), (2, 2)]
    assert ask(delivery.customer_mix) == [(7, 1, 2), (7, 2, 1), (8, 2, 1), (9, 2, 1)]
    assert ask(delivery.largest_order) == [(21, 2)]
    assert ask(delivery.changed_items) == [(7, 2, 1), (8, 0, 1)]
    assert ask(delivery.both_changes) == [(1,)]
    assert ask(delivery.by_hour) == [(12, 3), (19, 1), (20, 1)]
    assert ask(delivery.by_weekday) == [("Monday", 2), ("Tuesday", 2), ("Wednesday", 1)]


def test_delivery_timings(spark, tables):
    ask = lambda job: {r[0]: round(r[-1], 4) for r in job(spark, tables).collect()}
    assert ask(delivery.pickup_minutes) == {3: 16.6667, 4: 11.0}
    assert ask(delivery.prep_by_size) == {1: 10.5, 2: 20.0}
    assert ask(delivery.distance) == {7: 5.6667, 8: 9.0}
    assert rows(delivery.duration_range(spark, tables)) == [(10, 18, 8)]
    assert rows(delivery.speed(spark, tables)) == [(3, 21, 30.0), (3, 23, 24.0), (4, 22, 30.0)]
    assert ask(delivery.success_rate) == {3: 100.0, 4: 50.0}


def test_delivery_toppings_with_the_default_and_another_menu(spark, tables):
    assert rows(delivery.top_modifiers(spark, tables)) == [("exclusion", 1, 1), ("extra", 4, 2)]
    assert rows(delivery.item_labels(spark, tables)) == [
        (21, "Meatlovers"), (21, "Vegetarian - Exclude Peppers"), (22, "Vegetarian"),
        (23, "Meatlovers - Exclude Bacon, BBQ Sauce - Extra Cheese, Cheese"), (24, "Vegetarian - Extra Tomato Sauce")]
    lists = dict(rows(delivery.ingredient_lists(spark, tables)))
    assert lists[23] == "Meatlovers: Beef, 3xCheese, Chicken, Mushrooms, Pepperoni, Salami"
    assert lists[24] == "Vegetarian: Cheese, Mushrooms, Onions, Peppers, 2xTomato Sauce, Tomatoes"
    usage = {r[1]: r[2] for r in delivery.ingredient_usage(spark, tables).collect()}
    assert (usage["Cheese"], usage["Bacon"]) == (6, 1)

    names, toppings, recipes = {1: "Red", 2: "Green"}, {9: "Kale", 4: "Feta"}, {2: (9, 4)}
    assert (21, "Green - Exclude Kale") in rows(delivery.item_labels(spark, tables, names, toppings))
    assert dict(rows(delivery.ingredient_lists(spark, tables, names, toppings, recipes)))[22] == "Green: Feta, Kale"
    assert rows(delivery.ingredient_usage(spark, tables, toppings, recipes)) == [(4, "Feta", 4), (9, "Kale", 1)]


def test_signup_weeks_count_from_the_start(spark, tables):
    assert rows(delivery.signup_weeks(spark, tables)) == [(0, 1), (1, 2), (2, 1), (None, 1)]
    assert rows(delivery.signup_weeks(spark, tables, dt.date(2021, 1, 8))) == [(-1, 1), (0, 2), (1, 1), (None, 1)]


def test_quarantined_rows_keep_their_text(spark, tables):
    orders = spark.createDataFrame([(1, 1, 1, "3, x", "4", T(2021, 1, 1))], SCHEMAS["customer_orders"])
    bad = delivery.clean_orders_frame(orders).first()
    assert (bad["__valid"], bad["exclusions_text"]) == (False, "3, x")
    runs = spark.createDataFrame([(1, 1, "soon", "far", "32 minutes", None)], SCHEMAS["runner_orders"])
    bad = delivery.clean_runs_frame(runs).first()
    assert (bad["__valid"], bad["pickup_time_text"], bad["distance_text"]) == (False, "soon", "far")
    assert rows(delivery.clean_runs(spark, tables))[0][3:] == (6.5, 13, None)


def test_ratios_of_doubles_are_rounded_once(spark):
    pairs = spark.createDataFrame([(1.0049999, 1.0), (1.0, 0.0000004), (4.02, 4.0)], "a double, b double")
    assert [r[0] for r in pairs.select(half_up_decimal_ratio("a", "b", RATIO_SCALE, 2)).collect()] == [
        1.0, 2500000.0, 1.01]


def test_other_segments_stay_as_they_are(spark):
    raw = spark.createDataFrame([("2/4/18", "ASIA", "Store", s, "New", 1, 5) for s in (" ", "null", "", None, "C1")],
                                SCHEMAS["weekly_sales"])
    assert [r["segment"] for r in weekly.clean_rows(raw).collect()] == [" ", "unknown", "unknown", "unknown", "C1"]


def test_visits_take_another_campaign_list(spark):
    days = spark.createDataFrame([(dt.date(2020, 1, 2),), (dt.date(2020, 1, 9),)], "d date")
    named = days.select(clickstream.campaign_for(days["d"], [("Winter", "2020-01-01", "2020-01-05")]))
    assert [r[0] for r in named.collect()] == ["Winter", None]
