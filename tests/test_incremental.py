"""Batch merges, reruns and the visit stream, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bizlytics.plans import clickstream, subscription
from bizlytics.sources.sinks import MergedTable
from bizlytics.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="bizlytics-inc-")


def _txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customer_transactions"])


def test_old_batches_are_folded_while_readers_go_on(spark):
    table = MergedTable(spark, os.path.join(_scratch(), "sums"), "k long, n long",
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_after=3)
    assert table.read().count() == 0 and not table.has("0")
    readers, files = {}, []
    for i in range(12):
        assert table.merge(spark.createDataFrame([(i % 2, 1), (7, 10)], "k long, n long").coalesce(1), str(i))
        readers[i] = table.read()
        files.append(len(readers[i].inputFiles()))
    assert max(files) <= 8 and max(files[6:]) <= max(files[:6])
    for i, rows in readers.items():  # each still sees the table as it was
        assert {r["k"]: r["n"] for r in rows.where("k = 7").collect()} == {7: 10 * (i + 1)}
    # what a fold leaves that stopped before it was recorded
    spark.createDataFrame([(7, 999)], "k long, n long").write.parquet(f"{table.path}/base-9-stopped/rows-folded")
    assert sorted(tuple(r) for r in table.read().collect()) == [(0, 6), (1, 6), (7, 120)]
    assert not table.merge(spark.createDataFrame([(7, 1)], "k long, n long"), "0")


def test_current_plan_keeps_latest_start_and_lowers_first_start(spark):
    table = os.path.join(_scratch(), "plans")
    schema = SCHEMAS["subscriptions"]
    newer = spark.createDataFrame([(7, 1, D(2020, 5, 8)), (8, 0, D(2020, 6, 1))], schema)
    older = spark.createDataFrame([(7, 0, D(2020, 5, 1)), (7, 3, D(2020, 4, 1))], schema)
    subscription.merge_plan_batch(spark, table, newer, "1")
    subscription.merge_plan_batch(spark, table, older, "2")
    subscription.merge_plan_batch(spark, table, older, "2")
    got = sorted(tuple(r) for r in subscription.read_current_plans(spark, table).collect())
    assert got == [(7, 1, "basic monthly", D(2020, 5, 8), D(2020, 4, 1)),
                   (8, 0, "trial", D(2020, 6, 1), D(2020, 6, 1))]


def _event(visit, seq, page, typ, at, late_hours=0, user=None, cookie="c0"):
    return (visit, cookie, user, page, typ, seq, at, at + dt.timedelta(hours=late_hours))


PAGES = [(1, "Landing", None, None), (3, "Sencha Leaf", "Green", 1), (4, "Gyokuro Leaf", "Green", 2),
         (12, "Basket Review", None, None), (13, "Order Placed", None, None)]


def test_ingest_loads_each_file_and_each_event_once(spark):
    root = _scratch()
    raw_path, pages_path, out = (os.path.join(root, p) for p in ("raw", "pages", "events"))
    at = T(2020, 3, 1, 9, 30)
    rows = [_event("v1", 1, 1, 1, at), _event("v1", 1, 1, 1, at), _event("v1", 2, 3, 2, at),
            _event("v1", 3, None, 1, at), _event("v1", 4, 3, 9, at), _event("v1", 5, 77, 1, at),
            _event("v1", 6, 3, None, at), _event("v2", 1, 1, 1, at - dt.timedelta(days=1))]
    spark.createDataFrame(rows, SCHEMAS["web_events"]).write.parquet(raw_path)
    spark.createDataFrame(PAGES, SCHEMAS["page_hierarchy"]).write.parquet(pages_path)
    for _ in range(2):
        clean_path, quarantine_path = clickstream.write_ingest(spark, raw_path, pages_path, out)
    clean = spark.read.parquet(clean_path)
    assert sorted((r["visit_id"], r["sequence_number"]) for r in clean.collect()) == [("v1", 1), ("v1", 2), ("v2", 1)]
    assert spark.read.parquet(quarantine_path).count() == 4
    before = set(clean.inputFiles())

    # made-up later file: repeats of loaded events, a late event and one of a new day
    later = [rows[0], rows[3], _event("v1", 7, 3, 1, at, late_hours=70), _event("v3", 1, 1, 1, at + dt.timedelta(days=2))]
    spark.createDataFrame(later, SCHEMAS["web_events"]).write.mode("append").parquet(raw_path)
    # what the second load leaves if it stops half way
    spark.createDataFrame([rows[0]], SCHEMAS["web_events"]).write.parquet(f"{clean_path}/event_date=2020-03-01/load=1")
    clickstream.write_ingest(spark, raw_path, pages_path, out)
    clean = spark.read.parquet(clean_path)
    assert before < set(clean.inputFiles())  # nothing loaded before was written again
    assert sorted((r["visit_id"], r["sequence_number"]) for r in clean.collect()) == [
        ("v1", 1), ("v1", 2), ("v1", 7), ("v2", 1), ("v3", 1)]
    assert spark.read.parquet(quarantine_path).count() == 4
