"""Keep the per-visit summary current from a stream of click events.

The state of a visit is the set of its events, so repeated deliveries count once,
in whichever batches they arrive, and events may arrive in any order and at any
time after they happened.  Visits that have been idle leave the state; events that
still arrive for one are combined with its stored rows on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlytics.operators.funnel import CART_ADD, CLICK, IMPRESSION, PURCHASE, VIEW
from bizlytics.plans.clickstream import CAMPAIGNS, VISIT_COLUMNS, finish_visits
from bizlytics.sources.tables import SCHEMAS
from bizlytics.streaming.upserts import PERIOD, partial_rows, read_upserts, start_upserts


def visit_updates(events: DataFrame, pages: DataFrame, period: str = PERIOD) -> DataFrame:
    """Streaming plan: the distinct events of each visit."""
    named = events.join(pages.select("page_id", "page_name"), "page_id", "left")
    return partial_rows(named, "visit_id", [
        F.max("user_id").alias("user_id"), F.min("event_time").alias("visit_start_time"),
        F.collect_set(F.struct("sequence_number", "event_type", "page_name")).alias("events")], period)


def start_visit_stream(spark: SparkSession, source: str, pages_path: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, available_now: bool = True, interval: str = "1 minute",
                       period: str = PERIOD) -> StreamingQuery:
    """Start the stream from the raw event files in ``source``, a folder or a pattern."""
    events = (spark.readStream.schema(SCHEMAS["web_events"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    pages = spark.read.schema(SCHEMAS["page_hierarchy"]).parquet(pages_path)
    return start_upserts(visit_updates(events, pages, period), out_dir, checkpoint_dir, available_now, interval)


def read_visit_table(spark: SparkSession, out_dir: str, campaigns=CAMPAIGNS) -> DataFrame:
    """Current visit summary, with the same columns as the batch job's."""
    parts = read_upserts(spark, out_dir, ["visit_id", "period"])
    visits = parts.groupBy("visit_id").agg(
        F.max("user_id").alias("user_id"), F.min("visit_start_time").alias("visit_start_time"),
        F.array_distinct(F.flatten(F.collect_list("events"))).alias("events"))
    count = lambda kind: F.size(F.filter("events", lambda e: e["event_type"] == kind)).cast("long")
    cart = F.filter("events", lambda e: (e["event_type"] == CART_ADD) & e["page_name"].isNotNull())
    measured = visits.select(
        "visit_id", "user_id", "visit_start_time", count(VIEW).alias("page_views"), count(CART_ADD).alias("cart_adds"),
        (count(PURCHASE) > 0).cast("int").alias("purchase"), count(IMPRESSION).alias("impression"),
        count(CLICK).alias("click"),
        F.transform(cart, lambda e: F.struct(e["sequence_number"], e["page_name"].alias("page_name"))).alias("cart"))
    return finish_visits(measured, campaigns).select(*VISIT_COLUMNS)


def compact_visit_table(spark: SparkSession, out_dir: str, snapshot_path: str) -> str:
    """Write the current visit summary as one plain table at ``snapshot_path``."""
    read_visit_table(spark, out_dir).write.mode("overwrite").parquet(snapshot_path)
    return snapshot_path
