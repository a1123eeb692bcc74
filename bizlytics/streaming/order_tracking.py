"""Follow every order from its items to its courier run.

Ordered items and courier runs come from two systems as two streams.  An order's items
may be spread over batches, and its run may come before or long after them.  Both
streams are read as one, with the columns of the other left empty, so an order has one
state that either side updates, and neither waits for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlytics.functions.text import is_missing
from bizlytics.plans.delivery import parse_pickup
from bizlytics.sources.tables import SCHEMAS
from bizlytics.streaming.upserts import PERIOD, partial_rows, read_upserts, start_upserts


def order_updates(items: DataFrame, runs: DataFrame, period: str = PERIOD) -> DataFrame:
    """Streaming plan: what is known of each order.

    Identical items are separate items.  The runs of an order are copies of one run,
    so the maximum of each column is that run's."""
    ordered = items.select("order_id", "customer_id", "order_time", F.lit(1).alias("item"))
    run = runs.select("order_id", "runner_id", is_missing("cancellation").alias("delivered"),
                      parse_pickup("pickup_time").alias("pickup_time"))
    return partial_rows(ordered.unionByName(run, allowMissingColumns=True), "order_id", [
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count("item").alias("items"), F.max("runner_id").alias("runner_id"),
        F.max("delivered").alias("delivered"), F.max("pickup_time").alias("pickup_time")], period)


def start_order_stream(spark: SparkSession, items_source: str, runs_source: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, available_now: bool = True, interval: str = "1 minute",
                       period: str = PERIOD) -> StreamingQuery:
    """Start tracking from the files of both sources, each a folder or a pattern."""
    items, runs = (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
                   for table, source in (("customer_orders", items_source), ("runner_orders", runs_source)))
    return start_upserts(order_updates(items, runs, period), out_dir, checkpoint_dir, available_now, interval)


def read_order_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order with an item: its run, its status, and the whole minutes
    from order to pickup (NULL without a readable pickup time).

    ``status`` is 'waiting' without a run, then 'delivered' or 'cancelled'."""
    orders = read_upserts(spark, out_dir, ["order_id", "period"]).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.sum("items").alias("items"), F.max("runner_id").alias("runner_id"),
        F.max("delivered").alias("delivered"), F.max("pickup_time").alias("pickup_time"))
    status = F.when(F.col("delivered").isNull(), "waiting").when(F.col("delivered"), "delivered").otherwise("cancelled")
    return orders.where("items > 0").select(
        "order_id", "customer_id", "order_time", "items", "runner_id", status.alias("status"),
        F.timestamp_diff("MINUTE", "order_time", "pickup_time").alias("pickup_minutes"))


#: The same table from both tables at rest.
ORDER_TABLE_SQL = """
WITH placed AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS items
                FROM customer_orders GROUP BY order_id),
run AS (SELECT DISTINCT order_id, runner_id, coalesce(lower(trim(cancellation)), '') IN ('', 'null') AS delivered,
               try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup
        FROM runner_orders)
SELECT order_id, customer_id, order_time, items, runner_id,
       CASE WHEN delivered IS NULL THEN 'waiting' WHEN delivered THEN 'delivered' ELSE 'cancelled' END AS status,
       CAST(trunc((epoch_us(pickup) - epoch_us(order_time)) / 60000000) AS BIGINT) AS pickup_minutes
FROM placed LEFT JOIN run USING (order_id)
"""
