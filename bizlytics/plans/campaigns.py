"""Advertising: which ad click a purchase is owed to, and what a campaign sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_ratio
from bizlytics.operators.asof import as_of_join
from bizlytics.operators.funnel import CART_ADD, CLICK, PURCHASE, VIEW, distinct_events, with_visit_purchase
from bizlytics.operators.intervals import days_of
from bizlytics.plans.clickstream import UNIQUE_CTE, events, pages
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.sources.tables import read_table

WINDOW_DAYS = 30


def ad_attribution(spark: SparkSession, data_dir: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every purchase with the shopper's last ad click in the ``window_days`` before it.

    All events of a cookie belong to its known user, and cookies of one user to one
    shopper; a cookie without a user is a shopper of its own.  Of clicks at the same
    time, the one with the smallest visit id counts.
    """
    raw = events(spark, data_dir)
    owners = raw.where("user_id is not null").groupBy("cookie_id").agg(F.max("user_id").alias("owner"))
    acts = distinct_events(raw.where(F.col("event_type").isin(PURCHASE, CLICK)), ["cookie_id", "event_type", "event_time"])
    owned = acts.join(owners, "cookie_id", "left").withColumn(
        "shopper", F.coalesce(F.concat(F.lit("user "), F.col("owner")), F.concat(F.lit("cookie "), F.col("cookie_id"))))
    purchases = owned.where(F.col("event_type") == PURCHASE).select(
        "visit_id", "sequence_number", F.col("owner").alias("user_id"), F.col("event_time").alias("purchase_time"), "shopper")
    clicks = owned.where(F.col("event_type") == CLICK).select("visit_id", "event_time", "shopper")
    credited = as_of_join(purchases, clicks, ["shopper"], "purchase_time", "event_time", "click")
    recent = F.col("purchase_time") <= F.col("click.event_time") + F.make_dt_interval(days=F.lit(window_days))
    return credited.select("visit_id", "sequence_number", "user_id", "purchase_time",
                           F.when(recent, F.col("click.visit_id")).alias("click_visit_id"),
                           F.when(recent, F.col("click.event_time")).alias("click_time"))


AD_ATTRIBUTION_SQL = UNIQUE_CTE + f"""
, o AS (SELECT cookie_id, max(user_id) AS owner FROM ev GROUP BY cookie_id),
a AS (SELECT ev.*, owner, coalesce('u' || owner, 'c' || cookie_id) AS shopper FROM ev JOIN o USING (cookie_id)),
hit AS (SELECT p.visit_id, p.sequence_number, max(c.event_time) AS click_time
        FROM a p JOIN a c ON c.shopper = p.shopper AND c.event_time < p.event_time
                         AND c.event_time >= p.event_time - INTERVAL {WINDOW_DAYS} DAY
        WHERE p.event_type = 3 AND c.event_type = 5 GROUP BY 1, 2)
SELECT p.visit_id, p.sequence_number, p.owner AS user_id, p.event_time AS purchase_time,
       (SELECT min(c.visit_id) FROM a c WHERE c.event_type = 5 AND c.shopper = p.shopper AND c.event_time = click_time)
         AS click_visit_id, click_time
FROM a p LEFT JOIN hit USING (visit_id, sequence_number) WHERE p.event_type = 3
"""


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and purchases of each campaign's product during the campaign and in the equally
    long span before it.

    Events are counted by product and day first; campaigns then meet these counts, so the
    work does not grow with events times campaigns.  A cart add counts as a purchase if its
    visit has one.  The uplift is NULL without earlier purchases and where a
    span reaches beyond the recorded days.
    """
    raw = events(spark, data_dir)
    products = pages(spark, data_dir).where("product_id is not null").select("page_id", "product_id")
    relevant = distinct_events(raw.where(F.col("event_type").isin(VIEW, CART_ADD, PURCHASE)),
                               ["page_id", "event_type", "event_time"])
    by_page = with_visit_purchase(relevant).groupBy("page_id", F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("event_type") == VIEW).alias("seen"),
        F.count_if((F.col("event_type") == CART_ADD) & F.col("visit_purchased")).alias("sold"))
    daily = by_page.join(products, "page_id").groupBy("product_id", "day").agg(
        F.sum("seen").alias("seen"), F.sum("sold").alias("sold"))

    campaigns = read_table(spark, data_dir, "campaign_identifier")
    span = F.date_diff("end_date", "start_date") + 1
    dated = campaigns.withColumn("from_date", F.date_sub("start_date", F.when(span > 0, span)))
    during = F.col("day") >= F.col("start_date")
    total = lambda count, part: F.coalesce(F.sum(F.when(part, F.col(count))), F.lit(0)).cast("long")
    # daily has a row per product and recorded day; the campaigns' days are many more, so they stay where they are
    spans = days_of(dated.repartition("campaign_id"), "from_date", "end_date")
    sums = spans.join(F.broadcast(daily), ["product_id", "day"]).groupBy("campaign_id").agg(
        total("seen", during).alias("views"), total("seen", ~during).alias("views_before"),
        total("sold", during).alias("purchases"), total("sold", ~during).alias("purchases_before"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "views_before", "purchases", "purchases_before")]
    recorded = raw.agg(F.struct(F.to_date(F.min("event_time")).alias("first"), F.to_date(F.max("event_time")).alias("last"))).scalar()
    complete = (F.col("from_date") >= F.col("recorded.first")) & (F.col("end_date") <= F.col("recorded.last"))
    return (dated.join(sums, "campaign_id", "left").withColumn("recorded", recorded)
            .select("campaign_id", "campaign_name", "product_id", *counts, complete.alias("complete"))
            .withColumn("uplift_percentage", F.when(F.col("complete"), half_up_ratio(
                F.col("purchases") - F.col("purchases_before"), F.col("purchases_before"), 2, 100)))
            .drop("complete"))


CAMPAIGN_UPLIFT_SQL = UNIQUE_CTE + f"""
, e AS (SELECT product_id, CAST(event_time AS DATE) AS day, event_type,
               visit_id IN (SELECT visit_id FROM ev WHERE event_type = 3) AS bought
        FROM ev JOIN page_hierarchy USING (page_id) WHERE event_type IN (1, 2)),
c AS (SELECT *, start_date - CAST(end_date - start_date + 1 AS INTEGER) AS from_date FROM campaign_identifier),
n AS (SELECT campaign_id, count(*) FILTER (event_type = 1 AND day >= start_date) AS views,
             count(*) FILTER (event_type = 1 AND day < start_date) AS views_before,
             count(*) FILTER (event_type = 2 AND bought AND day >= start_date) AS purchases,
             count(*) FILTER (event_type = 2 AND bought AND day < start_date) AS purchases_before
      FROM c JOIN e ON e.product_id = c.product_id AND day BETWEEN from_date AND end_date AND start_date <= end_date
      GROUP BY campaign_id)
SELECT campaign_id, campaign_name, product_id, coalesce(views, 0) AS views, coalesce(views_before, 0) AS views_before,
       coalesce(purchases, 0) AS purchases, coalesce(purchases_before, 0) AS purchases_before,
       CASE WHEN start_date <= end_date AND from_date >= (SELECT CAST(min(event_time) AS DATE) FROM ev)
                 AND end_date <= (SELECT CAST(max(event_time) AS DATE) FROM ev)
            THEN {half_up_sql('purchases - purchases_before', 'purchases_before', 2, 100)} END AS uplift_percentage
FROM c LEFT JOIN n USING (campaign_id)
"""
