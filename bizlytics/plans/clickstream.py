"""Clickstream: visits, page funnels, campaigns and the clean event table.

``web_events`` arrives with repeated deliveries (rows equal in visit_id and
sequence_number are copies), late rows, a crawler cookie that carries a large
share of all page views, and anonymous rows.  Counting questions collapse the
repeats first; flag questions ("did the visit purchase?") are insensitive to
repeats and aggregate directly.  ``page_hierarchy`` is a fixed 13-row
dimension; events are aggregated per page before they meet it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_ratio, round_half_up
from bizlytics.operators.funnel import (
    CART_ADD,
    CLICK,
    IMPRESSION,
    PURCHASE,
    VIEW,
    distinct_events,
    product_funnel,
)
from bizlytics.operators.intervals import winner_by_day
from bizlytics.operators.ranking import leaders_with_ties, top_n
from bizlytics.plans.sqltext import half_up_sql
from bizlytics.session import shared_dir
from bizlytics.sources.sinks import CLEAN, QUARANTINE, read_if_there, write_with_quarantine
from bizlytics.sources.tables import SCHEMAS, read_table, stream_pattern, table_path

EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
CHECKOUT_PAGE = 12

# Marketing campaigns of the shop: (name, first day, last day), both inclusive.
CAMPAIGNS = (
    ("New Year Blends", dt.date(2020, 1, 1), dt.date(2020, 1, 14)),
    ("Green Tea Fortnight", dt.date(2020, 1, 20), dt.date(2020, 2, 2)),
    ("Valentine Herbals", dt.date(2020, 2, 7), dt.date(2020, 2, 16)),
    ("Black Tea Week", dt.date(2020, 2, 14), dt.date(2020, 2, 20)),
    ("Spring Harvest", dt.date(2020, 3, 1), dt.date(2020, 3, 24)),
)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hierarchy")


def unique_events(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Events with repeated deliveries collapsed, keeping ``columns`` (all if None)."""
    return distinct_events(events(spark, data_dir), columns)


VISIT_INPUT = ["user_id", "event_time", "page_id", "event_type"]


UNIQUE_CTE = """
WITH ev AS (SELECT DISTINCT * FROM web_events)
"""


# ------------------------------------------------------------------ visits
def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users and their mean number of distinct cookies."""
    pairs = events(spark, data_dir).where(F.col("user_id").isNotNull()) \
        .select("user_id", "cookie_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count("*").alias("cookies"))
    return per_user.agg(F.count("*").alias("user_count"),
                        (F.sum("cookies") / F.count("*")).alias("average_cookies"))


USERS_SQL = """
SELECT count(*) AS user_count, sum(c) / count(*) AS average_cookies
FROM (SELECT user_id, count(DISTINCT cookie_id) AS c FROM web_events
      WHERE user_id IS NOT NULL GROUP BY user_id)
"""


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits with activity in each month of the year."""
    return events(spark, data_dir).groupBy(F.month("event_time").cast("int").alias("month_number")) \
        .agg(F.count_distinct("visit_id").alias("unique_visits"))


MONTHLY_VISITS_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month_number, count(DISTINCT visit_id) AS unique_visits
FROM web_events GROUP BY 1
"""


def daily_sketches(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of cookies and one of visits per calendar day.

    The sketches merge map-side, so the shuffle carries one small sketch per
    day and task however many events a day holds.  Stored, they can be merged
    later (``hll_union_agg``) into weekly or monthly distinct counts without
    touching the events again.  ``lg_k`` = 14 gives about 0.8% standard error;
    small counts are exact.
    """
    return events(spark, data_dir).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.hll_sketch_agg("cookie_id", lg_k).alias("cookie_sketch"),
        F.hll_sketch_agg("visit_id", lg_k).alias("visit_sketch"))


def daily_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cookies and distinct visits per calendar day."""
    return daily_sketches(spark, data_dir).select(
        "event_date", F.hll_sketch_estimate("cookie_sketch").alias("cookies"),
        F.hll_sketch_estimate("visit_sketch").alias("visits"))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type with the type's name, repeats counted once."""
    names = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counted = (unique_events(spark, data_dir, ["event_type"]).where(F.col("event_type").isin(*EVENT_NAMES))
               .groupBy("event_type").agg(F.count("*").alias("number_of_events")))
    return counted.select("event_type", F.try_element_at(names, F.col("event_type")).alias("event_name"),
                          "number_of_events")


EVENT_COUNTS_SQL = UNIQUE_CTE + ", n(event_type, event_name) AS (VALUES " + ", ".join(
    f"({k}, '{v}')" for k, v in EVENT_NAMES.items()) + """)
SELECT event_type, event_name, count(*) AS number_of_events FROM ev JOIN n USING (event_type)
GROUP BY event_type, event_name
"""


def visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visits with a purchase; share of checkout visits without one."""
    typ, page = F.col("event_type"), F.col("page_id")
    visits = events(spark, data_dir).groupBy("visit_id").agg(
        F.max((typ == PURCHASE).cast("int")).alias("purchased"),
        F.max(((typ == VIEW) & (page == CHECKOUT_PAGE)).cast("int")).alias("checkout"))
    purchased = F.coalesce(F.col("purchased"), F.lit(0)) == 1
    checkout = F.coalesce(F.col("checkout"), F.lit(0)) == 1
    summary = visits.agg(F.count("*").alias("visits"), F.count_if(purchased).alias("buyers"),
                         F.count_if(checkout).alias("checkouts"),
                         F.count_if(checkout & ~purchased).alias("dropped"))
    return summary.select(half_up_ratio(F.col("buyers"), F.col("visits"), 2, 100).alias("purchase_percentage"),
                          half_up_ratio(F.col("dropped"), F.col("checkouts"), 2, 100)
                          .alias("checkout_no_purchase_percentage"))


VISIT_RATES_SQL = f"""
WITH v AS (SELECT visit_id, coalesce(bool_or(event_type = 3), false) AS p,
                  coalesce(bool_or(event_type = 1 AND page_id = 12), false) AS c
           FROM web_events GROUP BY visit_id)
SELECT {half_up_sql('count(*) FILTER (WHERE p)', 'count(*)', 2, 100)} AS purchase_percentage,
       {half_up_sql('count(*) FILTER (WHERE c AND NOT p)', 'count(*) FILTER (WHERE c)', 2, 100)}
         AS checkout_no_purchase_percentage
FROM v
"""


# ------------------------------------------------------------------- pages
def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pages with the most page views."""
    views = (unique_events(spark, data_dir, ["page_id", "event_type"]).where(F.col("event_type") == VIEW)
             .groupBy("page_id").agg(F.count("*").alias("top_views_count")))
    named = views.join(pages(spark, data_dir).select("page_id", "page_name"), "page_id")
    return top_n(named.select("page_id", "page_name", "top_views_count"),
                 [F.desc("top_views_count"), F.asc("page_id")], 3)


TOP_PAGES_SQL = UNIQUE_CTE + """
SELECT page_id, page_name, count(*) AS top_views_count FROM ev JOIN page_hierarchy USING (page_id)
WHERE event_type = 1 GROUP BY page_id, page_name ORDER BY top_views_count DESC, page_id LIMIT 3
"""


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and cart adds per product category, zeros included."""
    per_page = (unique_events(spark, data_dir, ["page_id", "event_type"])
                .where(F.col("event_type").isin(VIEW, CART_ADD))
                .groupBy("page_id").agg(F.count_if(F.col("event_type") == VIEW).alias("v"),
                                        F.count_if(F.col("event_type") == CART_ADD).alias("c")))
    cats = pages(spark, data_dir).where(F.col("product_category").isNotNull())
    joined = cats.join(per_page, "page_id", "left")
    return joined.groupBy("product_category").agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("page_views"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cart_adds"))


CATEGORY_ACTIVITY_SQL = UNIQUE_CTE + """
SELECT product_category,
       count(*) FILTER (WHERE event_type = 1) AS page_views,
       count(*) FILTER (WHERE event_type = 2) AS cart_adds
FROM page_hierarchy p LEFT JOIN ev USING (page_id)
WHERE product_category IS NOT NULL GROUP BY product_category
"""


# ------------------------------------------------------------------ funnel
def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, cart adds, abandoned and purchased cart adds."""
    return product_funnel(events(spark, data_dir), pages(spark, data_dir))


FUNNEL_CTE = UNIQUE_CTE + """
, vp AS (SELECT visit_id, bool_or(event_type = 3) AS bought FROM ev GROUP BY visit_id),
pf AS (
  SELECT product_id, page_name AS product, product_category,
         count(*) FILTER (WHERE event_type = 1) AS views,
         count(*) FILTER (WHERE event_type = 2) AS cart_adds,
         count(*) FILTER (WHERE event_type = 2 AND NOT bought) AS abandoned,
         count(*) FILTER (WHERE event_type = 2 AND bought) AS purchases
  FROM page_hierarchy p LEFT JOIN ev USING (page_id) LEFT JOIN vp USING (visit_id)
  WHERE product_id IS NOT NULL GROUP BY product_id, page_name, product_category)
"""

FUNNEL_SQL = FUNNEL_CTE + "SELECT * FROM pf"


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product funnel summed per category."""
    return funnel(spark, data_dir).groupBy("product_category").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "cart_adds", "abandoned", "purchases")])


CATEGORY_FUNNEL_SQL = FUNNEL_CTE + """
SELECT product_category, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, CAST(sum(purchases) AS BIGINT) AS purchases
FROM pf GROUP BY product_category
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products purchased most often."""
    return top_n(funnel(spark, data_dir), [F.desc("purchases"), F.asc("product_id")], 3) \
        .select("product", "purchases")


TOP_PRODUCTS_SQL = FUNNEL_CTE + """
SELECT product, purchases FROM pf ORDER BY purchases DESC, product_id LIMIT 3
"""

_METRICS = {
    "views": lambda: F.col("views").cast("double"),
    "cart_adds": lambda: F.col("cart_adds").cast("double"),
    "purchases": lambda: F.col("purchases").cast("double"),
    "abandon_rate": lambda: half_up_ratio(F.col("abandoned"), F.col("cart_adds"), 2, 100),
    "view_to_purchase": lambda: half_up_ratio(F.col("purchases"), F.col("views"), 2, 100),
}


def funnel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products leading each funnel metric, ties kept."""
    products = funnel(spark, data_dir)
    long = products.select("product", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), expr().alias("value")) for name, expr in _METRICS.items()
    ])).alias("m")).select("m.metric", "product", "m.value").where(F.col("value").isNotNull())
    return leaders_with_ties(long, ["metric"], "value")


FUNNEL_LEADERS_SQL = FUNNEL_CTE + f"""
, m AS (SELECT 'views' AS metric, product, CAST(views AS DOUBLE) AS value FROM pf
        UNION ALL SELECT 'cart_adds', product, CAST(cart_adds AS DOUBLE) FROM pf
        UNION ALL SELECT 'purchases', product, CAST(purchases AS DOUBLE) FROM pf
        UNION ALL SELECT 'abandon_rate', product, {half_up_sql('abandoned', 'cart_adds', 2, 100)} FROM pf
        UNION ALL SELECT 'view_to_purchase', product, {half_up_sql('purchases', 'views', 2, 100)} FROM pf)
SELECT metric, product, value FROM m WHERE value IS NOT NULL
QUALIFY value = max(value) OVER (PARTITION BY metric)
"""


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean conversion rates across products."""
    products = funnel(spark, data_dir)
    view_to_cart = F.when(F.col("views") > 0, F.col("cart_adds") * 100.0 / F.col("views"))
    cart_to_buy = F.when(F.col("cart_adds") > 0, F.col("purchases") * 100.0 / F.col("cart_adds"))
    return products.agg(round_half_up(F.avg(view_to_cart), 2).alias("view_to_cart_percentage"),
                        round_half_up(F.avg(cart_to_buy), 2).alias("cart_to_purchase_percentage"))


FUNNEL_RATES_SQL = FUNNEL_CTE + """
SELECT round(avg(CASE WHEN views > 0 THEN cart_adds * 100.0 / views END), 2) AS view_to_cart_percentage,
       round(avg(CASE WHEN cart_adds > 0 THEN purchases * 100.0 / cart_adds END), 2)
         AS cart_to_purchase_percentage
FROM pf
"""


# ------------------------------------------------------------ visit summary
def campaign_for(day: Column, campaigns=CAMPAIGNS) -> Column:
    """The campaign running on ``day``; on overlap the latest start, then the
    greatest name, wins.  A parameter list becomes one CASE expression, so no
    join is needed at all."""
    ordered = sorted(campaigns, key=lambda c: (c[1], c[0]), reverse=True)
    expr = None
    for name, start, end in ordered:
        hit = day.between(F.lit(start), F.lit(end))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def with_campaign(visits: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """``visits`` with the name of the campaign running on the day they started.

    ``campaigns`` is a short list of (name, first day, last day), or for any number of
    them a table with campaign_name, start_date and end_date; the same campaign wins."""
    day = F.to_date("visit_start_time")
    if not isinstance(campaigns, DataFrame):
        return visits.withColumn("campaign_name", campaign_for(day, campaigns))
    winners = winner_by_day(campaigns, "start_date", "end_date", ["start_date", "campaign_name"], "__day")
    return visits.join(winners.drop("start_date"), day == F.col("__day"), "left")


def visit_aggregates() -> list[Column]:
    """Per-visit measures over de-duplicated events carrying ``page_name``.

    Every measure is a mergeable aggregate, so the same list serves the batch
    job and the streaming job, whose state holds one partial row per visit.
    """
    typ = F.col("event_type")
    cart = F.when((typ == CART_ADD) & F.col("page_name").isNotNull(),
                  F.struct("sequence_number", "page_name"))
    return [
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(typ == VIEW).alias("page_views"),
        F.count_if(typ == CART_ADD).alias("cart_adds"),
        F.max((typ == PURCHASE).cast("int")).alias("purchase"),
        F.count_if(typ == IMPRESSION).alias("impression"),
        F.count_if(typ == CLICK).alias("click"),
        F.collect_list(cart).alias("cart"),
    ]


def finish_visits(per_visit: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """Final visit columns: campaign by start date and the ordered cart text."""
    cart = F.array_sort("cart")
    return with_campaign(per_visit, campaigns).select(
        "user_id", "visit_id", "visit_start_time", "page_views", "cart_adds",
        F.coalesce(F.col("purchase"), F.lit(0)).cast("int").alias("purchase"),
        "campaign_name",
        "impression", "click",
        F.when(F.size(cart) > 0, F.array_join(F.transform(cart, lambda c: c["page_name"]), ", "))
        .alias("cart_products"))


VISIT_COLUMNS = ["user_id", "visit_id", "visit_start_time", "page_views", "cart_adds", "purchase",
                 "campaign_name", "impression", "click", "cart_products"]


def summarize_visits(unique: DataFrame, page_names: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """One row per visit from de-duplicated events."""
    # the page dimension is small; Spark broadcasts it from its size statistics
    named = unique.join(page_names.select("page_id", "page_name"), "page_id", "left")
    return finish_visits(named.groupBy("visit_id").agg(*visit_aggregates()), campaigns)


def visit_summary(spark: SparkSession, data_dir: str, campaigns=CAMPAIGNS) -> DataFrame:
    """One summary row per visit, written to the shared folder and read back."""
    summary = summarize_visits(unique_events(spark, data_dir, VISIT_INPUT), pages(spark, data_dir), campaigns)
    path = shared_dir(spark, "clickstream_visit_summary")
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _campaign_sql(col: str) -> str:
    ordered = sorted(CAMPAIGNS, key=lambda c: (c[1], c[0]), reverse=True)
    return "CASE " + " ".join(f"WHEN {col} BETWEEN DATE '{s}' AND DATE '{e}' THEN '{n}'"
                              for n, s, e in ordered) + " END"


VISIT_SUMMARY_SQL = UNIQUE_CTE + f"""
, n AS (SELECT ev.*, page_name FROM ev LEFT JOIN page_hierarchy USING (page_id)),
v AS (SELECT visit_id, max(user_id) AS user_id, min(event_time) AS visit_start_time,
             count(*) FILTER (WHERE event_type = 1) AS page_views,
             count(*) FILTER (WHERE event_type = 2) AS cart_adds,
             CAST(coalesce(max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END), 0) AS INTEGER) AS purchase,
             count(*) FILTER (WHERE event_type = 4) AS impression,
             count(*) FILTER (WHERE event_type = 5) AS click,
             string_agg(page_name, ', ' ORDER BY sequence_number)
               FILTER (WHERE event_type = 2 AND page_name IS NOT NULL) AS cart_products
      FROM n GROUP BY visit_id)
SELECT user_id, visit_id, visit_start_time, page_views, cart_adds, purchase,
       {_campaign_sql('CAST(visit_start_time AS DATE)')} AS campaign_name, impression, click, cart_products
FROM v
"""


# ------------------------------------------------------------------ ingest
def ingest_frame(raw: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Collapse repeated deliveries and flag rows that cannot be used.

    A row is unusable when its page or event type is missing, the type is not
    1-5, or the page is unknown.  Page ids come from the fixed page dimension
    and, being small, are broadcast by Spark's size-checked join selection.
    """
    known = page_ids.select(F.col("page_id").alias("__known")).distinct()
    dedup = raw.distinct()  # rows equal in (visit_id, sequence_number) are copies
    flagged = dedup.join(known, dedup["page_id"] == known["__known"], "left")
    usable = (F.col("page_id").isNotNull() & F.col("event_type").isNotNull()
              & F.col("event_type").between(1, 5) & F.col("__known").isNotNull())
    return flagged.select(*raw.columns, F.to_date("event_time").alias("event_date"),
                          usable.alias("__usable"))


EVENT_COLUMNS = [f.name for f in SCHEMAS["web_events"].fields] + ["event_date"]


def write_ingest(spark: SparkSession, raw_path: str, pages_path: str, out_path: str,
                 files_per_load: int = 10_000) -> tuple[str, str]:
    """Load the raw event files that no earlier run has loaded, and return the paths of
    the clean and the quarantined events, both partitioned by day and load.

    A file stream keeps the record of loaded files below ``out_path``.  Each load adds a
    partition to the days that its events happened on and leaves all others alone.  Events
    that an earlier load brought are dropped; only the keys of these days are read for
    that.  A load that stopped half way is repeated with the same files and replaces
    what it left.
    """
    page_ids = spark.read.schema(SCHEMAS["page_hierarchy"]).parquet(pages_path)
    events_path = f"{out_path.rstrip('/')}/events"

    def load(batch: DataFrame, number: int) -> None:
        rows = ingest_frame(batch, page_ids)
        if number:
            days = [r["day"] for r in batch.select(F.to_date("event_time").alias("day")).distinct().collect()]
            keys = "visit_id string, sequence_number int, event_date date, load long"
            known = read_if_there(spark, events_path, keys).where(
                (F.col("load") < number) & (F.col("event_date").isin(days) | F.col("event_date").isNull()))
            rows = rows.join(known.select("visit_id", "sequence_number"), ["visit_id", "sequence_number"], "left_anti")
        write_with_quarantine(rows.withColumn("load", F.lit(number).cast("long")), "__usable", events_path,
                              ["event_date", "load"], keep_others=True)

    raw = spark.readStream.schema(SCHEMAS["web_events"]).option("maxFilesPerTrigger", files_per_load) \
        .parquet(stream_pattern(raw_path))
    raw.writeStream.foreachBatch(load).option("checkpointLocation", f"{out_path.rstrip('/')}/loaded") \
        .trigger(availableNow=True).start().awaitTermination()
    return f"{events_path}/status={CLEAN}", f"{events_path}/status={QUARANTINE}"


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event table, written to the shared folder and read back."""
    clean_path, _ = write_ingest(spark, table_path(data_dir, "web_events"),
                                 table_path(data_dir, "page_hierarchy"),
                                 shared_dir(spark, "clickstream_events"))
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in SCHEMAS["web_events"].fields)
    return read_if_there(spark, clean_path, f"{schema} event_date date").select(*EVENT_COLUMNS)


INGEST_SQL = UNIQUE_CTE + """
SELECT visit_id, cookie_id, user_id, page_id, event_type, sequence_number, event_time, received_at,
       CAST(event_time AS DATE) AS event_date
FROM ev WHERE event_type BETWEEN 1 AND 5 AND page_id IN (SELECT page_id FROM page_hierarchy)
"""


# ---------------------------------------------------------- campaign impact
def campaign_impact(spark: SparkSession, data_dir: str, campaigns=CAMPAIGNS) -> DataFrame:
    """How visits behave by campaign and by whether they saw an ad impression.

    Built on the visit summary: per campaign (NULL for visits outside every
    campaign) and impression flag, the number of visits, the share that
    purchased, and the mean page views and cart adds per visit, each rounded
    half away from zero to 2 places.
    """
    visits = summarize_visits(unique_events(spark, data_dir, VISIT_INPUT), pages(spark, data_dir), campaigns)
    return (visits.groupBy("campaign_name", (F.col("impression") > 0).alias("saw_impression"))
            .agg(F.count("*").alias("visits"),
                 half_up_ratio(F.sum("purchase"), F.count("*"), 2, 100).alias("purchase_percentage"),
                 half_up_ratio(F.sum("page_views"), F.count("*"), 2).alias("avg_page_views"),
                 half_up_ratio(F.sum("cart_adds"), F.count("*"), 2).alias("avg_cart_adds")))


CAMPAIGN_IMPACT_SQL = f"""
WITH s AS ({VISIT_SUMMARY_SQL})
SELECT campaign_name, impression > 0 AS saw_impression, count(*) AS visits,
       {half_up_sql('sum(purchase)', 'count(*)', 2, 100)} AS purchase_percentage,
       {half_up_sql('sum(page_views)', 'count(*)', 2)} AS avg_page_views,
       {half_up_sql('sum(cart_adds)', 'count(*)', 2)} AS avg_cart_adds
FROM s GROUP BY 1, 2
"""
