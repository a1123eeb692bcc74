"""Clickstream building blocks: exact de-duplication, visit flags and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5


EVENT_KEY = ("visit_id", "sequence_number")
#: About how many events one task takes.
TASK_EVENTS = 500_000


def by_visit(events: DataFrame) -> DataFrame:
    """``events`` hash-partitioned by visit.

    A large table gets a set number of partitions, at least one per core, so that a
    task's memory does not grow with the table.  Without that number adaptive execution
    would join small partitions again until about one per core is left, whatever the
    session's setting.  The count needs no more than the columns that filter the events."""
    partitions = events.count() // TASK_EVENTS + 1
    if partitions > 1:
        cores = events.sparkSession.sparkContext.defaultParallelism
        return events.repartition(max(partitions, cores), "visit_id")
    return events.repartition("visit_id")


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (visit_id, sequence_number); repeated deliveries collapse.

    Rows equal in (visit_id, sequence_number) are exact copies, so a distinct
    over the key and the ``columns`` a question needs removes them with a hash
    aggregate and shuffles only those columns (de-duplicating on the key alone
    would carry the other columns through ``first()``, which needs a sort).
    The events are hash-partitioned by visit first; that partitioning also
    satisfies the distinct, so it adds no second shuffle, and it is the layout
    every per-visit step afterwards needs.
    """
    if columns is not None:
        events = events.select(*EVENT_KEY, *[c for c in columns if c not in EVENT_KEY])
    return by_visit(events).distinct()


def with_visit_purchase(events: DataFrame) -> DataFrame:
    """Add ``visit_purchased``: whether the event's visit has a purchase event.

    A window over the visit, which reuses the by-visit partitioning of
    ``distinct_events`` instead of aggregating and joining back.
    """
    w = Window.partitionBy("visit_id")
    return events.withColumn("visit_purchased",
                             F.max((F.col("event_type") == PURCHASE).cast("int")).over(w) == 1)


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Views, cart adds, abandoned and purchased cart adds per product page.

    Every product of ``pages`` gets a row, zeros included.  Events are reduced
    to (page, counts) before meeting the page dimension, so the join is tiny.
    """
    relevant = distinct_events(events.where(F.col("event_type").isin(VIEW, CART_ADD, PURCHASE)),
                               ["page_id", "event_type"])
    flagged = with_visit_purchase(relevant)
    is_cart = F.col("event_type") == CART_ADD
    per_page = flagged.groupBy("page_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(is_cart).alias("cart_adds"),
        F.count_if(is_cart & ~F.col("visit_purchased")).alias("abandoned"),
        F.count_if(is_cart & F.col("visit_purchased")).alias("purchases"))
    products = pages.where(F.col("product_id").isNotNull()).select(
        "page_id", "product_id", F.col("page_name").alias("product"), "product_category")
    joined = products.join(per_page, "page_id", "left")
    return joined.select("product_id", "product", "product_category",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ("views", "cart_adds", "abandoned", "purchases")])
