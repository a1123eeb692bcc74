"""Loyalty: spend, visits, favourites, membership and points.

A sale line is an order line joined to its order (for the customer and the
date) and to its part (the menu item, with its list price).  Every line is a
separate purchase; identical lines are kept.

Membership is derived from the customer key: customers whose key is not a
multiple of three are members, joining on 1997-01-01 plus ``key % 730`` days.
Because the join date is a pure expression of the key, "before joining" and
"after joining" are row filters, never joins.

Questions about single dates of a customer work on the customer's days: equal
lines of a day are counted together, and each day keeps the list of its
items.  The three tables are thus joined once, no task sorts all lines of a very
active customer, and the lines come back by repeating each item by its count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.operators.intervals import days_of
from bizlytics.operators.ranking import leaders_with_ties, top_n
from bizlytics.sources.tables import read_table

MEMBER_EPOCH = dt.date(1997, 1, 1)
MEMBER_SPREAD_DAYS = 730
BONUS_TYPE = "PROMO"
PROMO_CUTOFF = dt.date(1998, 12, 31)


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with customer, date, product, price and flags."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name", "p_type", "p_retailprice")
    joined = (items.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(parts, F.col("l_partkey") == F.col("p_partkey")))
    key = F.col("o_custkey")
    is_member = F.coalesce(key % 3 != 0, F.lit(False))
    return joined.select(
        key.alias("customer_id"),
        F.to_date("o_orderdate").alias("order_date"),
        F.col("l_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.floor("p_retailprice").cast("long").alias("price"),
        (F.col("p_type") == BONUS_TYPE).alias("bonus"),
        is_member.alias("is_member"),
        F.when(is_member, F.date_add(F.lit(MEMBER_EPOCH), (key % MEMBER_SPREAD_DAYS).cast("int")))
        .alias("join_date"),
    )


LINES_SQL = f"""
WITH lines AS (
  SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS order_date, p_name AS product_name,
         CAST(floor(p_retailprice) AS BIGINT) AS price, p_type = '{BONUS_TYPE}' AS bonus,
         coalesce(o_custkey % 3 <> 0, false) AS is_member,
         CASE WHEN o_custkey % 3 <> 0
              THEN CAST(DATE '{MEMBER_EPOCH}' + CAST(o_custkey % {MEMBER_SPREAD_DAYS} AS INTEGER) AS DATE)
         END AS join_date
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey)
"""


def shopping_days(lines: DataFrame, *details: str) -> DataFrame:
    """One row per customer and date with ``bought``: the lines' ``details`` and how often each occurs."""
    day = ["customer_id", "join_date", "order_date"]
    counted = lines.groupBy(*day, *details).agg(F.count("*").cast("int").alias("times"))
    return counted.groupBy(*day).agg(F.collect_list(F.struct(*details, "times")).alias("bought"))


def lines_of_days(days: DataFrame) -> DataFrame:
    """The lines of ``shopping_days`` again, one row each."""
    kept = [c for c in days.columns if c != "bought"]
    items = days.select(*kept, F.inline("bought"))
    return items.withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times")))).drop("times")


def total_spend(lines: DataFrame) -> DataFrame:
    """Total list price of everything each customer bought."""
    return lines.groupBy("customer_id").agg(
        F.sum("price").cast("long").alias("total_sales"))


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total_spend`` over the sale lines of ``data_dir``."""
    return total_spend(sale_lines(spark, data_dir))


SPEND_SQL = LINES_SQL + """
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_sales FROM lines GROUP BY customer_id
"""


def distinct_visit_days(lines: DataFrame) -> DataFrame:
    """Number of distinct days on which each customer bought something."""
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("total_days"))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_visit_days`` over the sale lines of ``data_dir``."""
    return distinct_visit_days(sale_lines(spark, data_dir))


VISIT_DAYS_SQL = LINES_SQL + """
SELECT customer_id, count(DISTINCT order_date) AS total_days FROM lines GROUP BY customer_id
"""


def first_day_items(lines: DataFrame) -> DataFrame:
    """Every line each customer bought on their first purchase date.

    Spark also applies the rank filter before the shuffle (``WindowGroupLimit``), so each task
    passes on only the earliest date it holds of a customer.
    """
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    dated = lines.where("order_date is not null").withColumn("date_rank", F.rank().over(by_date))
    first = shopping_days(dated.where("date_rank = 1"), "product_name")
    return lines_of_days(first).select("customer_id", "product_name")


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_day_items`` over the sale lines of ``data_dir``."""
    return first_day_items(sale_lines(spark, data_dir))


FIRST_ITEMS_SQL = LINES_SQL + """
SELECT l.customer_id, product_name FROM lines l
JOIN (SELECT customer_id, min(order_date) AS d FROM lines GROUP BY customer_id) f
  ON l.customer_id IS NOT DISTINCT FROM f.customer_id AND l.order_date = f.d
"""


def most_purchased_item(lines: DataFrame) -> DataFrame:
    """The most purchased item over all customers; a tie goes to the smaller name."""
    counts = lines.groupBy("product_name").agg(
        F.count("*").alias("most_purchased"))
    return top_n(counts, [F.desc("most_purchased"), F.asc_nulls_last("product_name")], 1)


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """``most_purchased_item`` over the sale lines of ``data_dir``."""
    return most_purchased_item(sale_lines(spark, data_dir))


TOP_ITEM_SQL = LINES_SQL + """
SELECT product_name, count(*) AS most_purchased FROM lines GROUP BY product_name
ORDER BY most_purchased DESC, product_name NULLS LAST LIMIT 1
"""


def favourite_items(lines: DataFrame) -> DataFrame:
    """Each customer's most frequently bought item or items, ties kept."""
    counts = lines.groupBy("customer_id", "product_name").agg(
        F.count("*").alias("order_count"))
    return leaders_with_ties(counts, ["customer_id"], "order_count")


def favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """``favourite_items`` over the sale lines of ``data_dir``."""
    return favourite_items(sale_lines(spark, data_dir))


FAVOURITES_SQL = LINES_SQL + """
, c AS (SELECT customer_id, product_name, count(*) AS order_count FROM lines
        GROUP BY customer_id, product_name)
SELECT customer_id, product_name, order_count FROM c
QUALIFY order_count = max(order_count) OVER (PARTITION BY customer_id)
"""


def first_member_item(lines: DataFrame) -> DataFrame:
    """The first item each member bought on or after joining."""
    after = lines.where(F.col("order_date") >= F.col("join_date"))
    first = after.groupBy("customer_id").agg(
        F.min(F.struct("order_date", F.col("product_name").isNull().alias("n"), "product_name"))
        .alias("first"))
    return first.select("customer_id", F.col("first.product_name").alias("product_name"))


def first_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_member_item`` over the sale lines of ``data_dir``."""
    return first_member_item(sale_lines(spark, data_dir))


FIRST_AS_MEMBER_SQL = LINES_SQL + """
SELECT customer_id, product_name FROM (
  SELECT customer_id, product_name,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_name NULLS LAST) AS r
  FROM lines WHERE order_date >= join_date) WHERE r = 1
"""


def items_before_joining(lines: DataFrame) -> DataFrame:
    """All lines of each member's last purchase date strictly before joining."""
    before = lines.where(F.col("order_date") < F.col("join_date"))
    last = shopping_days(before, "product_name").groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.max_by("bought", "order_date").alias("bought"))
    return lines_of_days(last.withColumnRenamed("last_date", "order_date"))


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """``items_before_joining`` over the sale lines of ``data_dir``."""
    return items_before_joining(sale_lines(spark, data_dir))


LAST_BEFORE_JOINING_SQL = LINES_SQL + """
SELECT customer_id, order_date, product_name FROM (
  SELECT *, max(order_date) OVER (PARTITION BY customer_id) AS last_date
  FROM lines WHERE order_date < join_date) WHERE order_date = last_date
"""


def spend_before_joining(lines: DataFrame) -> DataFrame:
    """Item count and amount each member spent before joining."""
    before = lines.where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.count("*").alias("total_items"), F.sum("price").cast("long").alias("amount_spent"))


def pre_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spend_before_joining`` over the sale lines of ``data_dir``."""
    return spend_before_joining(sale_lines(spark, data_dir))


PRE_MEMBER_SPEND_SQL = LINES_SQL + """
SELECT customer_id, count(*) AS total_items, CAST(sum(price) AS BIGINT) AS amount_spent
FROM lines WHERE order_date < join_date GROUP BY customer_id
"""


def points_earned(lines: DataFrame) -> DataFrame:
    """Ten points per currency unit, twenty for the bonus product type."""
    earned = F.col("price") * F.when(F.coalesce("bonus", F.lit(False)), 20).otherwise(10)
    return lines.groupBy("customer_id").agg(F.sum(earned).cast("long").alias("total_points"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``points_earned`` over the sale lines of ``data_dir``."""
    return points_earned(sale_lines(spark, data_dir))


POINTS_SQL = LINES_SQL + """
SELECT customer_id, CAST(sum(price * CASE WHEN coalesce(bonus, false) THEN 20 ELSE 10 END) AS BIGINT)
       AS total_points
FROM lines GROUP BY customer_id
"""


def promo_points_earned(lines: DataFrame, cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """Points up to ``cutoff``: everything doubles in a member's first week,
    bonus products always double, and doubling never stacks."""
    counted = lines.where(F.col("order_date") <= F.lit(cutoff))
    first_week = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", 6))
    doubled = F.coalesce(first_week, F.lit(False)) | F.coalesce("bonus", F.lit(False))
    earned = F.col("price") * F.when(doubled, 20).otherwise(10)
    return counted.groupBy("customer_id").agg(F.sum(earned).cast("long").alias("total_points"))


def promo_points(spark: SparkSession, data_dir: str, cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """``promo_points_earned`` over the sale lines of ``data_dir``."""
    return promo_points_earned(sale_lines(spark, data_dir), cutoff)


PROMO_POINTS_SQL = LINES_SQL + f"""
SELECT customer_id, CAST(sum(price * CASE
         WHEN order_date BETWEEN join_date AND join_date + 6 THEN 20
         WHEN bonus THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM lines WHERE order_date <= DATE '{PROMO_CUTOFF}' GROUP BY customer_id
"""


def membership_ranking(lines: DataFrame) -> DataFrame:
    """Every line flagged Y/N for membership at the time, with the date rank of
    member lines within the customer (lines of one date share a rank).

    The rank is 1 plus the member lines on earlier dates, so the window spans a
    customer's dates, not their lines.
    """
    is_y = F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))
    # one shuffle serves both groupings of shopping_days
    by_day = lines.repartition("customer_id", "order_date")
    days = shopping_days(by_day, "product_name", "price").withColumn("member", F.when(is_y, "Y").otherwise("N"))
    size = F.aggregate("bought", F.lit(0), lambda total, item: total + item["times"])
    earlier = Window.partitionBy("customer_id", "member").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("size").over(earlier), F.lit(0)) + 1
    ranked = days.withColumn("size", size).withColumn("ranking", F.when(F.col("member") == "Y", rank).cast("int"))
    return lines_of_days(ranked).select("customer_id", "order_date", "product_name", "price", "member", "ranking")


def member_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``membership_ranking`` over the sale lines of ``data_dir``."""
    return membership_ranking(sale_lines(spark, data_dir))


MEMBER_RANK_SQL = LINES_SQL + """
, f AS (SELECT *, CASE WHEN coalesce(order_date >= join_date, false) THEN 'Y' ELSE 'N' END AS member
        FROM lines)
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN CAST(rank() OVER (PARTITION BY customer_id, member ORDER BY order_date)
                                        AS INTEGER) END AS ranking
FROM f
"""


EFFECT_DAYS = 90


def membership_effect(spark: SparkSession, data_dir: str, days: int = EFFECT_DAYS) -> DataFrame:
    """Members' spending in the ``days`` before and after joining, against that of non-members
    over the same days, by the month in which they joined.

    Non-members are the measure of what would have happened anyway: ``effect`` is the change in
    members' spending beyond theirs.  Their sales are summed by day and then looked up for
    each join date, so no member meets the sales of another customer.
    """
    daily = (sale_lines(spark, data_dir).dropna(subset=["customer_id", "order_date", "price"])
             .groupBy("customer_id", "is_member", "join_date", "order_date").agg(F.sum("price").alias("spent")))
    before = lambda day, joined: day.between(F.date_sub(joined, days), F.date_sub(joined, 1))
    after = lambda day, joined: day.between(joined, F.date_add(joined, days - 1))
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("spent"))), F.lit(0))
    day, joined = F.col("order_date"), F.col("join_date")
    members = daily.where("is_member").groupBy("customer_id", "join_date").agg(
        spent(before(day, joined)).alias("own_before"), spent(after(day, joined)).alias("own_after"))
    per_date = members.groupBy("join_date").agg(
        F.count("*").alias("members"), F.sum("own_before").alias("own_before"), F.sum("own_after").alias("own_after"))

    others = daily.where("not is_member")
    number = others.agg(F.nullif(F.count_distinct("customer_id"), F.lit(0))).scalar()
    around = days_of(per_date.select("join_date", F.date_sub("join_date", days).alias("from"),
                                     F.date_add("join_date", days - 1).alias("to")), "from", "to")
    theirs = around.join(others.groupBy(F.col("order_date").alias("day")).agg(F.sum("spent").alias("spent")), "day") \
        .groupBy("join_date").agg(spent(F.col("day") < joined).alias("their_before"), spent(F.col("day") >= joined).alias("their_after"))
    # every member of a join date is set against the same non-members
    total = lambda name: F.sum(F.col("members") * F.coalesce(name, F.lit(0))) / F.col("others")
    means = (per_date.join(theirs, "join_date", "left").withColumn("others", number)
             .groupBy(F.trunc("join_date", "month").alias("join_month"), "others").agg(
                 F.sum("members").alias("members"), F.sum("own_before").alias("own_before"), F.sum("own_after").alias("own_after"),
                 total("their_before").alias("their_before"), total("their_after").alias("their_after")))
    mean = lambda name: F.col(name).cast("double") / F.col("members")
    return means.select("join_month", "members", mean("own_before").alias("spend_before"), mean("own_after").alias("spend_after"),
                        mean("their_before").alias("others_before"), mean("their_after").alias("others_after")) \
        .withColumn("effect", (F.col("spend_after") - F.col("spend_before")) - (F.col("others_after") - F.col("others_before")))


MEMBERSHIP_EFFECT_SQL = LINES_SQL + f"""
, l AS (SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL),
m AS (SELECT customer_id, any_value(join_date) AS j FROM l WHERE is_member GROUP BY 1),
own AS (SELECT m.customer_id, j, coalesce(sum(price) FILTER (order_date >= j - {EFFECT_DAYS} AND order_date < j), 0) AS sb,
               coalesce(sum(price) FILTER (order_date >= j AND order_date < j + {EFFECT_DAYS}), 0) AS sa
        FROM m JOIN l USING (customer_id) GROUP BY 1, 2),
o AS (SELECT order_date, sum(price) AS spent FROM l WHERE NOT is_member GROUP BY 1),
n AS (SELECT nullif(count(DISTINCT customer_id), 0) AS others FROM l WHERE NOT is_member),
x AS (SELECT *, (SELECT coalesce(sum(spent), 0) FROM o WHERE order_date >= j - {EFFECT_DAYS} AND order_date < j) / others AS ob,
             (SELECT coalesce(sum(spent), 0) FROM o WHERE order_date >= j AND order_date < j + {EFFECT_DAYS}) / others AS oa
      FROM own, n)
SELECT CAST(date_trunc('month', j) AS DATE) AS join_month, count(*) AS members, avg(sb) AS spend_before, avg(sa) AS spend_after,
       avg(ob) AS others_before, avg(oa) AS others_after, avg(sa) - avg(sb) - (avg(oa) - avg(ob)) AS effect
FROM x GROUP BY 1
"""
