"""Delivery planning: how many couriers an hour needs, and which combinations to put on the menu."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.text import parse_id_list
from bizlytics.plans.delivery import RUNS_CTE, clean_orders_frame, clean_runs_frame, items
from bizlytics.plans.sqltext import missing_sql
from bizlytics.sources.tables import read_table

MIN_SHARE = 0.005


def time_on_the_road(runs: DataFrame) -> DataFrame:
    """Stretches in which each courier is on the road, runs that overlap or touch taken together.

    ``runs`` has runner_id, pickup_time and duration in minutes; ``until`` is exclusive."""
    trips = runs.select("runner_id", F.col("pickup_time").alias("since"),
                        (F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))).alias("until"))
    by_start = Window.partitionBy("runner_id").orderBy("since", "until")
    earlier = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = trips.withColumn("starts", F.when(earlier >= F.col("since"), 0).otherwise(1))
    return starts.withColumn("stretch", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("runner_id", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("stretch")


def courier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: couriers on the road, the most at one moment, and their seconds on the road.

    Stretches are cut at full hours.  Within an hour the changes in the number of
    couriers are summed by moment, and running totals give the peak, so no two runs
    are compared with each other.
    """
    runs = clean_runs_frame(read_table(spark, data_dir, "runner_orders")).where("__valid").where(
        "cancellation is null and pickup_time is not null and duration > 0")
    hour = F.make_dt_interval(hours=F.lit(1))
    # date_trunc would pass through the session's time zone
    full = lambda moment: F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(moment))
    last = F.col("until") - F.make_dt_interval(secs=F.lit(1))
    pieces = time_on_the_road(runs).withColumn("hour_start", F.explode(F.sequence(full(F.col("since")), full(last), hour))) \
        .select("hour_start", "runner_id", F.greatest("since", "hour_start").alias("since"),
                F.least("until", F.col("hour_start") + hour).alias("until"))
    totals = pieces.groupBy("hour_start").agg(
        F.count_distinct("runner_id").alias("couriers"), F.sum(F.timestamp_diff("SECOND", "since", "until")).alias("road_seconds"))
    changes = pieces.select("hour_start", F.inline(F.array(
        F.struct(F.col("since").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change"))))) \
        .groupBy("hour_start", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("hour_start").orderBy("moment")
    peaks = changes.withColumn("on_road", F.sum("change").over(so_far)).groupBy("hour_start").agg(
        F.max("on_road").alias("peak_couriers"))
    return totals.join(peaks, "hour_start").select("hour_start", "couriers", "peak_couriers", "road_seconds")


COURIER_LOAD_SQL = RUNS_CTE + """
, trips AS (SELECT runner_id, pickup_time AS since, pickup_time + to_minutes(duration) AS until
            FROM delivered WHERE pickup_time IS NOT NULL AND duration > 0),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', since), until - INTERVAL 1 SECOND, INTERVAL 1 HOUR))
            AS hour_start FROM trips),
-- between two neighbouring moments of an hour the couriers on the road stay the same
cut AS (SELECT hour_start, greatest(since, hour_start) AS moment FROM hours JOIN trips
          ON since < hour_start + INTERVAL 1 HOUR AND until > hour_start
        UNION SELECT hour_start, least(until, hour_start + INTERVAL 1 HOUR) FROM hours JOIN trips
          ON since < hour_start + INTERVAL 1 HOUR AND until > hour_start),
slices AS (SELECT hour_start, moment, lead(moment) OVER (PARTITION BY hour_start ORDER BY moment) AS next FROM cut),
busy AS (SELECT hour_start, moment, next, count(DISTINCT runner_id) AS n
         FROM slices JOIN trips ON since <= moment AND until > moment WHERE next IS NOT NULL GROUP BY 1, 2, 3)
SELECT hour_start, (SELECT count(DISTINCT runner_id) FROM trips
                    WHERE since < hour_start + INTERVAL 1 HOUR AND until > hour_start) AS couriers,
       max(n) AS peak_couriers, CAST(sum(n * date_diff('second', moment, next)) AS BIGINT) AS road_seconds
FROM busy GROUP BY hour_start
"""


def menu_candidates(spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of toppings that no pizza of the menu has and that at least ``min_share`` of all items got.

    Only the set on the item counts, whichever pizza it was ordered as; ``ordered_as`` names
    the pizza most often chosen for it.
    """
    numbers = lambda text: F.coalesce(parse_id_list(text), F.array().cast("array<int>"))
    listed = lambda ids: F.array_join(F.array_sort(F.array_distinct(ids)), ",")
    recipes = read_table(spark, data_dir, "pizza_recipes").select(
        F.col("pizza_id").alias("recipe_id"), numbers("toppings").alias("recipe"))
    ordered = clean_orders_frame(items(spark, data_dir)).where("__valid").join(recipes, F.col("pizza_id") == F.col("recipe_id"))
    no_ids = F.array().cast("array<int>")
    on_it = F.array_union(F.array_except("recipe", F.coalesce("exclusions", no_ids)), F.coalesce("extras", no_ids))
    sets = ordered.select("customer_id", "recipe_id", listed(on_it).alias("toppings")).groupBy("toppings").agg(
        F.count("*").alias("items"), F.count_distinct("customer_id").alias("customers"),
        F.mode("recipe_id", deterministic=True).alias("pizza_id"))
    least = Fraction(str(min_share))
    names = read_table(spark, data_dir, "pizza_names")
    return (sets.withColumn("all", sets.agg(F.sum("items")).scalar())
            .where(F.col("items") * least.denominator >= F.col("all") * least.numerator)
            .join(recipes.select(listed(F.col("recipe")).alias("toppings")), "toppings", "left_anti")
            .join(names, "pizza_id", "left")
            .select("toppings", "items", "customers", (F.col("items") / F.col("all")).alias("share"),
                    F.col("pizza_name").alias("ordered_as")))


def _ids_sql(text: str) -> str:
    return (f"CASE WHEN {missing_sql(text)} THEN [] ELSE list_transform(list_filter(string_split({text}, ','), "
            "lambda x: trim(x) <> ''), lambda x: CAST(trim(x) AS INTEGER)) END")


MENU_CANDIDATES_SQL = f"""
WITH r AS (SELECT pizza_id, {_ids_sql('toppings')} AS recipe FROM pizza_recipes),
i AS (SELECT row_number() OVER () AS item, customer_id, pizza_id, recipe, {_ids_sql('exclusions')} AS gone,
             {_ids_sql('extras')} AS added
      FROM customer_orders JOIN r USING (pizza_id)),
t AS (SELECT customer_id, pizza_id, array_to_string(list_sort(list_distinct(list_concat(
        list_filter(recipe, lambda x: NOT list_contains(gone, x)), added))), ',') AS toppings FROM i),
p AS (SELECT toppings, pizza_id, row_number() OVER (PARTITION BY toppings ORDER BY count(*) DESC, pizza_id) AS place
      FROM t GROUP BY toppings, pizza_id)
SELECT toppings, count(*) AS items, count(DISTINCT customer_id) AS customers,
       count(*) / (SELECT count(*) FROM t) AS share, any_value(pizza_name) AS ordered_as
FROM t JOIN (SELECT toppings, pizza_id AS chosen FROM p WHERE place = 1) USING (toppings)
     LEFT JOIN pizza_names n ON n.pizza_id = chosen
WHERE toppings NOT IN (SELECT array_to_string(list_sort(list_distinct(recipe)), ',') FROM r)
GROUP BY toppings HAVING count(*) * 1000 >= 5 * (SELECT count(*) FROM t)
"""
