"""Streams that keep a table current, for any order and number of files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from conftest import assert_same_rows, data_dir, duck_connection
from pyspark.sql import functions as F

from bizlytics.plans import clickstream
from bizlytics.sources.tables import SCHEMAS, read_table, table_path
from bizlytics.streaming import order_tracking, visit_stream

T = dt.datetime


def _event(visit, seq, page, typ, at, late_hours=0, user=None, cookie="c0"):
    return (visit, cookie, user, page, typ, seq, at, at + dt.timedelta(hours=late_hours))


PAGES = [(1, "Landing", None, None), (3, "Sencha Leaf", "Green", 1), (4, "Gyokuro Leaf", "Green", 2),
         (12, "Basket Review", None, None), (13, "Order Placed", None, None)]


def test_visit_stream_matches_batch_summary_across_a_restart(spark):
    # made-up visits: a repeated delivery in a later file and events 70 hours late
    root = tempfile.mkdtemp(prefix="bizlytics-stream-")
    base = T(2020, 2, 15, 10, 0)
    arrivals = [
        [_event("v1", 1, 1, 1, base, user=5), _event("v1", 2, 3, 1, base + dt.timedelta(minutes=1), user=5),
         _event("v1", 3, 3, 2, base + dt.timedelta(minutes=2), user=5)],
        [_event("v1", 3, 3, 2, base + dt.timedelta(minutes=2), user=5),  # repeated delivery
         _event("v2", 1, 1, 1, base + dt.timedelta(days=2))],
        [_event("v1", 4, 4, 2, base + dt.timedelta(minutes=3), late_hours=70, user=5),  # late
         _event("v1", 5, 13, 3, base + dt.timedelta(minutes=4), late_hours=70, user=5),
         _event("v2", 2, 99, 2, base + dt.timedelta(days=2, minutes=1))],
    ]
    schema = SCHEMAS["web_events"]
    pages_path = os.path.join(root, "pages")
    spark.createDataFrame(PAGES, SCHEMAS["page_hierarchy"]).write.parquet(pages_path)
    source, out, ck = (os.path.join(root, p) for p in ("source", "visits", "checkpoint"))

    def deliver(i):
        spark.createDataFrame(arrivals[i], schema).coalesce(1).write.parquet(f"{source}/a{i}")

    deliver(0)
    deliver(1)
    visit_stream.start_visit_stream(spark, f"{source}/*/*.parquet", pages_path, out, ck).awaitTermination()
    deliver(2)
    visit_stream.start_visit_stream(spark, f"{source}/*/*.parquet", pages_path, out, ck).awaitTermination()
    streamed = sorted((tuple(r) for r in visit_stream.read_visit_table(spark, out).collect()), key=lambda r: r[1])

    everything = spark.createDataFrame([e for batch in arrivals for e in batch], schema)
    batch = clickstream.summarize_visits(everything.dropDuplicates(["visit_id", "sequence_number"]),
                                         spark.read.parquet(pages_path))
    expected = sorted((tuple(r) for r in batch.collect()), key=lambda r: r[1])
    assert streamed == expected
    v1 = [r for r in streamed if r[1] == "v1"][0]
    assert v1[4] == 2 and v1[5] == 1 and v1[9] == "Sencha Leaf, Gyokuro Leaf"
    assert v1[6] == "Black Tea Week"  # overlapping campaigns: the later start wins


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shuffled(request, spark):
    """Tables dealt into twelve files each, in no order of time."""
    folder = data_dir(request.param)
    root = tempfile.mkdtemp(prefix="bizlytics-stream-")
    for table in ("web_events", "customer_orders", "runner_orders"):
        rows = read_table(spark, folder, table)
        for half in range(2):
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == half).repartition(6) \
                .write.parquet(f"{root}/{half}/{table}")
    return folder, root


def test_visits_equal_the_batch_summary_after_leaving_the_state(spark, shuffled):
    folder, root = shuffled
    dropped = 0
    for source in (f"{root}/0/web_events", f"{root}/*/web_events"):
        query = visit_stream.start_visit_stream(
            spark, source, table_path(folder, "page_hierarchy"), f"{root}/visits", f"{root}/visit_checkpoint",
            files_per_batch=3, period="1 second")
        query.awaitTermination()
        dropped += sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress if p["stateOperators"])
        time.sleep(2)
    assert dropped > 0
    found = visit_stream.read_visit_table(spark, f"{root}/visits").collect()
    assert_same_rows(found, duck_connection(folder).execute(clickstream.VISIT_SUMMARY_SQL).fetchall())


def test_orders_equal_the_tables_at_rest(spark, shuffled):
    folder, root = shuffled
    for orders, runs in (("0", "1"), ("*", "*")):
        order_tracking.start_order_stream(
            spark, f"{root}/{orders}/customer_orders", f"{root}/{runs}/runner_orders", f"{root}/orders",
            f"{root}/order_checkpoint", files_per_batch=3, period="1 second").awaitTermination()
    found = order_tracking.read_order_table(spark, f"{root}/orders").collect()
    assert_same_rows(found, duck_connection(folder).execute(order_tracking.ORDER_TABLE_SQL).fetchall())


def test_status_of_orders(spark):
    # made-up orders: a run before its items, a repeated run, an unreadable time, a run without an order
    root = tempfile.mkdtemp(prefix="bizlytics-stream-")
    at = T(2021, 3, 1, 20, 0, 30)
    items = [[(1, 7, 1, None, None, at), (2, 8, 1, None, None, at)],
             [(1, 7, 1, None, None, at), (3, 9, 2, "", "", at), (4, 9, 2, "", "", at), (5, 9, 1, None, None, at)]]
    runs = [[(3, 50, "2021-03-01 20:10:29", "5km", "9", "null"), (9, 50, None, None, None, None)],
            [(3, 50, "2021-03-01 20:10:29", "5km", "9", "null"), (1, 51, "soon", None, None, " NULL "),
             (4, 51, "null", None, None, "Customer Cancellation"), (5, 52, "2021-03-01 19:58:31", None, None, "")]]
    for i in range(2):
        spark.createDataFrame(items[i], SCHEMAS["customer_orders"]).write.parquet(f"{root}/items/{i}")
        spark.createDataFrame(runs[i], SCHEMAS["runner_orders"]).write.parquet(f"{root}/runs/{i}")
        order_tracking.start_order_stream(spark, f"{root}/items/*", f"{root}/runs/*", f"{root}/orders",
                                          f"{root}/checkpoint").awaitTermination()
    found = sorted(tuple(r) for r in order_tracking.read_order_table(spark, f"{root}/orders").collect())
    assert found == [(1, 7, at, 2, 51, "delivered", None), (2, 8, at, 1, None, "waiting", None),
                     (3, 9, at, 1, 50, "delivered", 9), (4, 9, at, 1, 51, "cancelled", None),
                     (5, 9, at, 1, 52, "delivered", -1)]
