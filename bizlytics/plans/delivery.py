"""Delivery: ordered items, courier runs, timings and ingredients.

``customer_orders`` holds one row per ordered item (identical rows are
separate items) and ``runner_orders`` one row per order handed to a courier,
loaded with repeats.  Both come from hand-keyed forms: a missing value is
spelled NULL, '' or 'null', modifier lists are comma-separated topping ids with
or without spaces, and measures carry their unit as text ('13.4 km',
'32 minutes').  All of that is resolved with column expressions, so every
question stays one projection-filter-aggregate plan.

Runs are collapsed to one row per order (the repeats are exact copies) before
they meet the items; the items of delivered orders are then found with an
equi-join on ``order_id``.  Topping lists are handled as arrays inside each
row, never exploded and regrouped, so identical items stay separate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.numeric import half_up_decimal_ratio, half_up_ratio
from bizlytics.functions.text import (
    clean_missing,
    id_list_is_valid,
    is_missing,
    leading_decimal_text,
    leading_integer_text,
    parse_id_list,
    safe_id_list,
)
from bizlytics.operators.ranking import top_n_per_group
from bizlytics.plans.sqltext import half_up_sql, missing_sql
from bizlytics.session import shared_dir
from bizlytics.sources.sinks import write_with_quarantine
from bizlytics.sources.tables import read_table

# Menu of the delivery service: pizza names, topping names and recipes.
PIZZA_NAMES = {1: "Meatlovers", 2: "Vegetarian"}
TOPPING_NAMES = {1: "Bacon", 2: "BBQ Sauce", 3: "Beef", 4: "Cheese", 5: "Chicken", 6: "Mushrooms",
                 7: "Onions", 8: "Pepperoni", 9: "Peppers", 10: "Salami", 11: "Tomatoes",
                 12: "Tomato Sauce"}
RECIPES = {1: (1, 2, 3, 4, 5, 6, 8, 10), 2: (4, 6, 7, 9, 11, 12)}

PICKUP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DISTANCE_SCALE = 18  # decimal places kept from distance text


# ------------------------------------------------------------------ helpers
def _lookup(mapping: dict, key: Column) -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), key)


def _recipe(pizza: Column, recipes: dict) -> Column:
    pairs = [x for k, v in recipes.items() for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), pizza), F.array().cast("array<int>"))


def _name_or_digits(mapping: dict, key: Column) -> Column:
    return F.coalesce(_lookup(mapping, key), key.cast("string"))


def _sorted_names(ids: Column, topping_names: dict) -> Column:
    """Topping names of ``ids`` sorted by lower-case then exact name, repeats kept."""
    keyed = F.transform(ids, lambda i: F.struct(F.lower(_name_or_digits(topping_names, i)).alias("k"),
                                                _name_or_digits(topping_names, i).alias("n")))
    return F.transform(F.array_sort(keyed), lambda s: s["n"])


def parse_pickup(value: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; NULL when missing or unreadable.

    The layout is fixed-width, so after one pattern check the fields are cut
    by position; impossible dates give NULL, and no session time zone is
    involved.
    """
    col = F.col(value) if isinstance(value, str) else value
    parts = [F.substring(col, start, length).try_cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(col.rlike(PICKUP_PATTERN), F.try_make_timestamp_ntz(*parts))


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_orders")


def _typed_runs(raw: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per order with its id and the named measures, typed.

    Rows equal in order_id are exact copies, so a distinct over the needed
    columns alone collapses them: only these are read and shuffled.
    ``distance_exact`` keeps the distance as a decimal for exact arithmetic.
    """
    needed = {"distance" if m == "distance_exact" else m: None for m in measures}
    distance = leading_decimal_text("distance")
    typed = {
        "runner_id": F.col("runner_id"),
        "pickup_time": parse_pickup("pickup_time"),
        "distance_exact": distance.try_cast(f"decimal(38,{DISTANCE_SCALE})"),
        "distance": distance.try_cast("double"),
        "duration": leading_integer_text("duration").try_cast("int"),
        "cancellation": clean_missing("cancellation"),
    }
    return raw.select("order_id", *needed).distinct().select("order_id", *[typed[m].alias(m) for m in measures])


def runs(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """All courier runs, cancelled ones included."""
    return _typed_runs(read_table(spark, data_dir, "runner_orders"), measures)


def delivered_runs(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Courier runs that were not cancelled."""
    return _typed_runs(read_table(spark, data_dir, "runner_orders").where(is_missing("cancellation")), measures)


def delivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of orders that have a delivered run."""
    return items(spark, data_dir).join(delivered_runs(spark, data_dir), "order_id")


RUNS_CTE = f"""
WITH r0 AS (SELECT DISTINCT * FROM runner_orders),
runs AS (
  SELECT order_id, runner_id,
         CASE WHEN {missing_sql('pickup_time')} THEN NULL
              ELSE try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         CASE WHEN {missing_sql('distance')} THEN NULL
              ELSE TRY_CAST(nullif(regexp_extract(distance, '^\\s*([0-9]+(\\.[0-9]+)?)', 1), '')
                            AS DECIMAL(20,6)) END AS distance,
         CASE WHEN {missing_sql('duration')} THEN NULL
              ELSE TRY_CAST(nullif(regexp_extract(duration, '^\\s*([0-9]+)', 1), '')
                            AS INTEGER) END AS duration,
         CASE WHEN {missing_sql('cancellation')} THEN NULL ELSE cancellation END AS cancellation
  FROM r0),
delivered AS (SELECT * FROM runs WHERE cancellation IS NULL)
"""


# ------------------------------------------------------------ cleaning jobs
def _raw_text(columns: list[str], valid: Column) -> list[Column]:
    """The text of ``columns`` as delivered, for quarantined rows only."""
    return [F.when(~valid, F.col(c)).alias(f"{c}_text") for c in columns]


def clean_orders_frame(raw: DataFrame) -> DataFrame:
    """Items with modifier lists as integer arrays and a validity flag."""
    valid = id_list_is_valid("exclusions") & id_list_is_valid("extras")
    return raw.select(
        "order_id", "customer_id", "pizza_id",
        parse_id_list("exclusions").alias("exclusions"),
        parse_id_list("extras").alias("extras"),
        "order_time", *_raw_text(["exclusions", "extras"], valid), valid.alias("__valid"))


def write_clean_orders(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Write cleaned items and quarantined items (unparseable lists) in one pass."""
    frame = clean_orders_frame(items(spark, data_dir))
    return write_with_quarantine(frame, "__valid", out_path)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned item table, written to the shared folder and read back."""
    clean_path, _ = write_clean_orders(spark, data_dir, shared_dir(spark, "delivery_clean_orders"))
    return spark.read.parquet(clean_path).drop("exclusions_text", "extras_text")


CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, pizza_id,
       CASE WHEN {missing_sql('exclusions')} THEN NULL ELSE
         list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda x: trim(x)), lambda x: x <> ''),
                        lambda x: CAST(x AS INTEGER)) END AS exclusions,
       CASE WHEN {missing_sql('extras')} THEN NULL ELSE
         list_transform(list_filter(list_transform(string_split(extras, ','), lambda x: trim(x)), lambda x: x <> ''),
                        lambda x: CAST(x AS INTEGER)) END AS extras,
       order_time
FROM customer_orders
"""


RUN_TEXTS = ["pickup_time", "distance", "duration"]


def clean_runs_frame(raw: DataFrame) -> DataFrame:
    """One typed run per order and a flag for rows whose measures can't be read."""
    dedup = raw.distinct()
    pickup = parse_pickup("pickup_time")
    distance = leading_decimal_text("distance").try_cast("double")
    duration = leading_integer_text("duration").try_cast("int")
    readable = ((is_missing("pickup_time") | pickup.isNotNull())
                & (is_missing("distance") | distance.isNotNull())
                & (is_missing("duration") | duration.isNotNull()))
    return dedup.select("order_id", "runner_id", pickup.alias("pickup_time"),
                        distance.alias("distance"), duration.alias("duration"),
                        clean_missing("cancellation").alias("cancellation"),
                        *_raw_text(RUN_TEXTS, readable), readable.alias("__valid"))


def write_clean_runs(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    frame = clean_runs_frame(read_table(spark, data_dir, "runner_orders"))
    return write_with_quarantine(frame, "__valid", out_path)


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned run table, written to the shared folder and read back."""
    clean_path, _ = write_clean_runs(spark, data_dir, shared_dir(spark, "delivery_clean_runs"))
    return spark.read.parquet(clean_path).drop(*[f"{c}_text" for c in RUN_TEXTS])


CLEAN_RUNS_SQL = RUNS_CTE + """
SELECT order_id, runner_id, pickup_time, CAST(distance AS DOUBLE) AS distance, duration, cancellation
FROM runs
"""


# ------------------------------------------------------------ volume jobs
def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered items and distinct orders, cancelled orders included."""
    return items(spark, data_dir).agg(F.count("*").alias("pizza_order_count"),
                                      F.count_distinct("order_id").alias("order_count"))


VOLUME_SQL = """
SELECT count(*) AS pizza_order_count, count(DISTINCT order_id) AS order_count FROM customer_orders
"""


def completed_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_runs(spark, data_dir, "runner_id").groupBy("runner_id").agg(
        F.count("*").alias("order_count"))


COMPLETED_BY_RUNNER_SQL = RUNS_CTE + """
SELECT runner_id, count(DISTINCT order_id) AS order_count FROM delivered GROUP BY runner_id
"""


def completed_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_items(spark, data_dir).groupBy("pizza_id").agg(F.count("*").alias("pizza_count"))


COMPLETED_BY_ITEM_SQL = RUNS_CTE + """
SELECT pizza_id, count(*) AS pizza_count FROM customer_orders JOIN delivered USING (order_id)
GROUP BY pizza_id
"""


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(spark, data_dir).groupBy("customer_id", "pizza_id").agg(
        F.count("*").alias("order_count"))


CUSTOMER_MIX_SQL = """
SELECT customer_id, pizza_id, count(*) AS order_count FROM customer_orders GROUP BY 1, 2
"""


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    per_order = delivered_items(spark, data_dir).groupBy("order_id").agg(
        F.count("*").alias("pizza_delivered"))
    return per_order.orderBy(F.desc("pizza_delivered"), F.asc("order_id")).limit(1)


LARGEST_ORDER_SQL = RUNS_CTE + """
SELECT order_id, count(*) AS pizza_delivered FROM customer_orders JOIN delivered USING (order_id)
GROUP BY order_id ORDER BY pizza_delivered DESC, order_id LIMIT 1
"""


def changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered items with and without modifications.

    Here an order counts as delivered when its distance is present and above 0.
    """
    travelled = runs(spark, data_dir, "distance_exact").where(F.col("distance_exact") > 0).select("order_id")
    changed = ~is_missing("exclusions") | ~is_missing("extras")
    return (items(spark, data_dir).join(travelled, "order_id")
            .groupBy("customer_id").agg(F.count_if(changed).alias("at_least_1_change"),
                                        F.count_if(~changed).alias("no_change")))


CHANGED_ITEMS_SQL = RUNS_CTE + f"""
SELECT customer_id,
       count(*) FILTER (WHERE NOT {missing_sql('exclusions')} OR NOT {missing_sql('extras')})
         AS at_least_1_change,
       count(*) FILTER (WHERE {missing_sql('exclusions')} AND {missing_sql('extras')}) AS no_change
FROM customer_orders JOIN runs USING (order_id) WHERE distance > 0 GROUP BY customer_id
"""


def both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    both = ~is_missing("exclusions") & ~is_missing("extras")
    return delivered_items(spark, data_dir).agg(F.count_if(both).alias("total_pizza"))


BOTH_CHANGES_SQL = RUNS_CTE + f"""
SELECT count(*) AS total_pizza FROM customer_orders JOIN delivered USING (order_id)
WHERE NOT {missing_sql('exclusions')} AND NOT {missing_sql('extras')}
"""


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(spark, data_dir).groupBy(F.hour("order_time").cast("int").alias("hour_of_day")).agg(
        F.count("*").alias("total_pizza"))


BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS total_pizza
FROM customer_orders GROUP BY 1
"""


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(spark, data_dir).groupBy(F.date_format("order_time", "EEEE").alias("day_of_week")).agg(
        F.count("*").alias("total_pizza"))


BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS day_of_week, count(*) AS total_pizza FROM customer_orders GROUP BY 1
"""


# ------------------------------------------------------------ timing jobs
def _minutes(start: str, end: str) -> Column:
    """Whole minutes elapsed, truncated toward zero."""
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end))


def pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole minutes from order to pickup per courier, weighted by item."""
    picked = runs(spark, data_dir, "runner_id", "pickup_time").where(F.col("pickup_time").isNotNull())
    return (items(spark, data_dir).join(picked, "order_id")
            .groupBy("runner_id").agg(F.avg(_minutes("order_time", "pickup_time")).alias("avg_arrival_time")))


PICKUP_MINUTES_SQL = RUNS_CTE + """
SELECT runner_id, avg(date_sub('minute', order_time, pickup_time)) AS avg_arrival_time
FROM customer_orders JOIN runs USING (order_id) WHERE pickup_time IS NOT NULL GROUP BY runner_id
"""


def prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean preparation minutes by order size, one vote per delivered order."""
    picked = delivered_runs(spark, data_dir, "pickup_time").where(F.col("pickup_time").isNotNull())
    per_order = (items(spark, data_dir).join(picked, "order_id")
                 .groupBy("order_id").agg(F.count("*").alias("pizza_order"),
                                          F.min("order_time").alias("order_time"),
                                          F.first("pickup_time").alias("pickup_time")))
    return per_order.groupBy("pizza_order").agg(
        F.avg(_minutes("order_time", "pickup_time")).alias("avg_prep_time"))


PREP_BY_SIZE_SQL = RUNS_CTE + """
SELECT pizza_order, avg(prep) AS avg_prep_time FROM (
  SELECT order_id, count(*) AS pizza_order,
         date_sub('minute', min(order_time), min(pickup_time)) AS prep
  FROM customer_orders JOIN delivered USING (order_id) WHERE pickup_time IS NOT NULL
  GROUP BY order_id)
GROUP BY pizza_order
"""


def distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivered distance per customer, weighted by item."""
    counted = delivered_runs(spark, data_dir, "distance").where(F.col("distance").isNotNull())
    return (items(spark, data_dir).join(counted, "order_id")
            .groupBy("customer_id").agg(F.avg("distance").alias("avg_distance")))


DISTANCE_SQL = RUNS_CTE + """
SELECT customer_id, avg(CAST(distance AS DOUBLE)) AS avg_distance
FROM customer_orders JOIN delivered USING (order_id) WHERE distance IS NOT NULL GROUP BY customer_id
"""


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = delivered_runs(spark, data_dir, "duration").where(F.col("duration").isNotNull())
    return (timed.agg(F.min("duration").alias("min_delivery_time"),
                      F.max("duration").alias("max_delivery_time"))
            .withColumn("dif_delivery_time",
                        (F.col("max_delivery_time") - F.col("min_delivery_time")).cast("int")))


DURATION_RANGE_SQL = RUNS_CTE + """
SELECT min(duration) AS min_delivery_time, max(duration) AS max_delivery_time,
       max(duration) - min(duration) AS dif_delivery_time
FROM delivered WHERE duration IS NOT NULL
"""


def speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """km per hour of every delivered order, exact to 2 places."""
    timed = delivered_runs(spark, data_dir, "runner_id", "distance_exact", "duration").where(
        F.col("distance_exact").isNotNull() & (F.col("duration") > 0))
    kmh = half_up_decimal_ratio(F.col("distance_exact"), F.col("duration"), DISTANCE_SCALE, 2, multiplier=60)
    return timed.select("runner_id", "order_id", kmh.alias("avg_speed"))


SPEED_SQL = RUNS_CTE + f"""
SELECT runner_id, order_id,
       {half_up_sql('CAST(distance * 1000000 AS HUGEINT) * 60', 'duration * 1000000', 2)} AS avg_speed
FROM delivered WHERE distance IS NOT NULL AND duration > 0
"""


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered share of each courier's runs, in percent."""
    return runs(spark, data_dir, "runner_id", "cancellation").groupBy("runner_id").agg(
        half_up_ratio(F.count_if(F.col("cancellation").isNull()), F.count("*"), 2, 100)
        .alias("success_percentage"))


SUCCESS_RATE_SQL = RUNS_CTE + f"""
SELECT runner_id,
       {half_up_sql('count(*) FILTER (WHERE cancellation IS NULL)', 'count(*)', 2, 100)} AS success_percentage
FROM runs GROUP BY runner_id
"""


# ----------------------------------------------------------- topping jobs
def top_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topping most often listed as an extra and as an exclusion."""
    listed = items(spark, data_dir).select(
        F.explode(F.array(
            F.struct(F.lit("extra").alias("modifier"), safe_id_list("extras").alias("ids")),
            F.struct(F.lit("exclusion").alias("modifier"), safe_id_list("exclusions").alias("ids")))
        ).alias("m")).select("m.modifier", F.explode("m.ids").alias("topping_id"))
    counts = listed.groupBy("modifier", "topping_id").agg(F.count("*").alias("total"))
    return top_n_per_group(counts, ["modifier"], [F.desc("total"), F.asc("topping_id")], 1)


def _ids_sql(col: str) -> str:
    return (f"(CASE WHEN {missing_sql(col)} THEN [] ELSE list_transform(list_filter("
            f"list_transform(string_split({col}, ','), lambda x: trim(x)), lambda x: x <> ''), "
            f"lambda x: TRY_CAST(x AS INTEGER)) END)")


TOP_MODIFIERS_SQL = f"""
WITH l AS (SELECT 'extra' AS modifier, unnest({_ids_sql('extras')}) AS topping_id FROM customer_orders
           UNION ALL
           SELECT 'exclusion', unnest({_ids_sql('exclusions')}) FROM customer_orders),
c AS (SELECT modifier, topping_id, count(*) AS total FROM l WHERE topping_id IS NOT NULL GROUP BY 1, 2)
SELECT modifier, topping_id, total FROM c
QUALIFY row_number() OVER (PARTITION BY modifier ORDER BY total DESC, topping_id) = 1
"""


def item_labels(spark: SparkSession, data_dir: str, pizza_names: dict = PIZZA_NAMES,
                topping_names: dict = TOPPING_NAMES) -> DataFrame:
    """'Pizza - Exclude a, b - Extra c' label per ordered item."""
    excl, extra = safe_id_list("exclusions"), safe_id_list("extras")
    label = F.concat(
        _name_or_digits(pizza_names, F.col("pizza_id")),
        F.when(F.size(excl) > 0, F.concat(F.lit(" - Exclude "), F.array_join(_sorted_names(excl, topping_names), ", ")))
        .otherwise(F.lit("")),
        F.when(F.size(extra) > 0, F.concat(F.lit(" - Extra "), F.array_join(_sorted_names(extra, topping_names), ", ")))
        .otherwise(F.lit("")))
    return items(spark, data_dir).select("order_id", label.alias("order_item"))


# the menu as SQL values: pizza names, topping names and recipe components
MENU_VALUES = (
    "p(pizza_id, pizza_name) AS (VALUES "
    + ", ".join(f"({k}, '{v}')" for k, v in PIZZA_NAMES.items()) + "),\n"
    + "t(topping_id, topping_name) AS (VALUES "
    + ", ".join(f"({k}, '{v}')" for k, v in TOPPING_NAMES.items()) + "),\n"
    + "rec(pizza_id, topping_id) AS (VALUES "
    + ", ".join(f"({k}, {i})" for k, v in RECIPES.items() for i in v) + ")")


def _items_cte(source: str) -> str:
    """Numbered item rows of ``source`` with their exclusion and extra ids."""
    return f"""items AS (SELECT row_number() OVER () AS rid, * FROM {source}),
ex AS (SELECT rid, x AS topping_id FROM items,
       LATERAL (SELECT unnest({_ids_sql('exclusions')}) AS x) WHERE x IS NOT NULL),
xt AS (SELECT rid, x AS topping_id FROM items,
       LATERAL (SELECT unnest({_ids_sql('extras')}) AS x) WHERE x IS NOT NULL)
"""


MENU_CTE = "WITH " + MENU_VALUES + ",\n" + _items_cte("customer_orders")

ITEM_LABELS_SQL = MENU_CTE + """
, exn AS (SELECT rid, coalesce(topping_name, CAST(topping_id AS VARCHAR)) AS nm FROM ex LEFT JOIN t USING (topping_id)),
xtn AS (SELECT rid, coalesce(topping_name, CAST(topping_id AS VARCHAR)) AS nm FROM xt LEFT JOIN t USING (topping_id)),
exs AS (SELECT rid, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS s FROM exn GROUP BY rid),
xts AS (SELECT rid, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS s FROM xtn GROUP BY rid)
SELECT order_id, coalesce(pizza_name, CAST(pizza_id AS VARCHAR))
                 || coalesce(' - Exclude ' || exs.s, '') || coalesce(' - Extra ' || xts.s, '') AS order_item
FROM items LEFT JOIN p USING (pizza_id) LEFT JOIN exs USING (rid) LEFT JOIN xts USING (rid)
"""


def _topping_counts(recipes: dict) -> Column:
    """Array of (topping_id, count) for the item after exclusions and extras."""
    recipe, excl, extra = _recipe(F.col("pizza_id"), recipes), safe_id_list("exclusions"), safe_id_list("extras")
    candidates = F.array_distinct(F.concat(recipe, extra))

    def count(i: Column) -> Column:
        base = F.when(F.array_contains(recipe, i) & ~F.array_contains(excl, i), 1).otherwise(0)
        return base + F.size(F.filter(extra, lambda e: e == i))

    pairs = F.transform(candidates, lambda i: F.struct(i.alias("topping_id"), count(i).alias("n")))
    return F.filter(pairs, lambda p: p["n"] >= 1)


def ingredient_lists(spark: SparkSession, data_dir: str, pizza_names: dict = PIZZA_NAMES,
                     topping_names: dict = TOPPING_NAMES, recipes: dict = RECIPES) -> DataFrame:
    """Alphabetical ingredient list per ordered item, repeats marked '2x'."""
    def entry(p: Column) -> Column:
        name = _name_or_digits(topping_names, p["topping_id"])
        shown = F.when(p["n"] > 1, F.concat(p["n"].cast("string"), F.lit("x"), name)).otherwise(name)
        return F.struct(F.lower(name).alias("k"), name.alias("s"), shown.alias("shown"))

    entries = F.array_sort(F.transform(_topping_counts(recipes), entry))
    text = F.concat(_name_or_digits(pizza_names, F.col("pizza_id")), F.lit(": "),
                    F.array_join(F.transform(entries, lambda e: e["shown"]), ", "))
    return items(spark, data_dir).select("order_id", text.alias("ingredient_list"))


COUNTS_CTE = """
, base AS (SELECT i.rid, r.topping_id, 1 AS c FROM items i JOIN rec r USING (pizza_id)
           WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.rid = i.rid AND ex.topping_id = r.topping_id)),
cnt AS (SELECT rid, topping_id, sum(c) AS c FROM (SELECT * FROM base UNION ALL SELECT rid, topping_id, 1 FROM xt)
        GROUP BY rid, topping_id)
"""

INGREDIENT_LISTS_SQL = MENU_CTE + COUNTS_CTE + """
, nm AS (SELECT rid, coalesce(topping_name, CAST(topping_id AS VARCHAR)) AS nm, c FROM cnt LEFT JOIN t USING (topping_id)),
ls AS (SELECT rid, string_agg(CASE WHEN c > 1 THEN CAST(c AS VARCHAR) || 'x' || nm ELSE nm END, ', '
                              ORDER BY lower(nm), nm) AS s FROM nm GROUP BY rid)
SELECT order_id, coalesce(pizza_name, CAST(pizza_id AS VARCHAR)) || ': ' || coalesce(ls.s, '') AS ingredient_list
FROM items LEFT JOIN p USING (pizza_id) LEFT JOIN ls USING (rid)
"""


def ingredient_usage(spark: SparkSession, data_dir: str, topping_names: dict = TOPPING_NAMES,
                     recipes: dict = RECIPES) -> DataFrame:
    """Total quantity of each ingredient over all delivered items.

    Recipe ids are distinct, so the recipe less the exclusions is a set
    difference; appending the extras (repeats kept) gives one element per
    ingredient use, which is exploded and counted with a map-side combined
    aggregate.  No per-row lambda is needed.
    """
    uses = F.concat(F.array_except(_recipe(F.col("pizza_id"), recipes), safe_id_list("exclusions")),
                    safe_id_list("extras"))
    used = delivered_items(spark, data_dir).select(F.explode(uses).alias("topping_id"))
    totals = used.groupBy("topping_id").agg(F.count("*").alias("total_quantity"))
    return totals.where(F.col("total_quantity") > 0).select(
        "topping_id", _lookup(topping_names, F.col("topping_id")).alias("topping_name"), "total_quantity")


INGREDIENT_USAGE_SQL = (RUNS_CTE.rstrip() + ",\n" + MENU_VALUES + ",\n"
                        + _items_cte("(SELECT * FROM customer_orders WHERE order_id IN "
                                     "(SELECT order_id FROM delivered))")
                        + COUNTS_CTE + """
SELECT topping_id, topping_name, CAST(sum(c) AS BIGINT) AS total_quantity
FROM cnt LEFT JOIN t USING (topping_id) GROUP BY topping_id, topping_name HAVING sum(c) > 0
""")


def recipe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recipe component of every pizza that occurs in the orders.

    The distinct pizza ids of the item table (a map-side combined aggregate)
    are expanded through the recipe map; a pizza without a recipe has no row.
    """
    ordered = items(spark, data_dir).select("pizza_id").distinct()
    exploded = ordered.select("pizza_id", F.explode(_recipe(F.col("pizza_id"), RECIPES)).alias("topping_id"))
    return exploded.select("pizza_id", "topping_id",
                           _name_or_digits(TOPPING_NAMES, F.col("topping_id")).alias("topping_name"))


RECIPE_ROWS_SQL = "WITH " + MENU_VALUES + """
SELECT DISTINCT r.pizza_id, r.topping_id, t.topping_name
FROM rec r JOIN t USING (topping_id)
WHERE r.pizza_id IN (SELECT pizza_id FROM customer_orders)
"""


def signup_weeks(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Couriers per seven-day signup week counted from ``start`` (week 1).

    Weeks before ``start`` are 0 and below; couriers without a date form one row
    with a NULL week."""
    days = F.date_diff(F.col("registration_date"), F.lit(start))
    return (read_table(spark, data_dir, "runners")
            .groupBy((F.floor(days / 7) + 1).cast("int").alias("week_number"))
            .agg(F.count("*").alias("runner_count")))


SIGNUP_WEEKS_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7.0) + 1 AS INTEGER) AS week_number,
       count(*) AS runner_count
FROM runners GROUP BY ALL
"""
