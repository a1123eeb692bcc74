"""Purchase propensity: held-out log loss, and no use of what follows the checkout."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizlytics.plans import propensity
from bizlytics.plans.clickstream import unique_events
from conftest import data_dir


def test_scores_beat_the_purchase_share(spark):
    visits = propensity.visit_features(unique_events(spark, data_dir("sf0.01")))
    share = visits.where(F.col("start") < F.lit(propensity.SPLIT)).agg(F.avg("purchased")).first()[0]
    loss = lambda p: -F.avg(F.when(F.col("purchased") == 1, F.log(p)).otherwise(F.log(1 - p)))
    found = propensity.purchase_propensity(spark, data_dir("sf0.01")).agg(
        loss(F.col("probability")).alias("loss"), loss(F.lit(share)).alias("plain"),
        F.avg("probability").alias("mean"), F.avg("purchased").alias("actual"), F.count("*").alias("n")).first()
    assert found["n"] == visits.where(F.col("start") >= F.lit(propensity.SPLIT)).count() > 0
    assert found["loss"] <= 0.85 * found["plain"]
    assert abs(found["mean"] - found["actual"]) < 0.1


def test_features_ignore_events_from_the_checkout_on(spark):
    rows = [("a", 1, 1, 3, 1), ("a", 2, 1, 3, 2), ("a", 3, 1, 12, 1), ("a", 4, 1, 13, 3), ("a", 5, 1, 4, 2),
            ("b", 1, 1, 3, 1), ("b", 2, 1, 3, 2), ("c", 1, 1, 12, 1), ("d", 1, None, None, None)]
    events = spark.createDataFrame(rows, "visit_id string, sequence_number int, user_id long, page_id int, event_type int") \
        .withColumn("event_time", F.lit("2020-01-01").cast("timestamp_ntz"))
    found = {r["visit_id"]: r for r in propensity.visit_features(events).collect()}
    numbers = {visit: [row[name] for name in propensity.FEATURES] for visit, row in found.items()}
    assert numbers["a"] == numbers["b"]
    assert not any(numbers["c"])
    assert {visit: row["purchased"] for visit, row in found.items()} == {"a": 1, "b": 0, "c": 0, "d": 0}


def test_without_earlier_visits_nothing_is_known(spark, tmp_path):
    import datetime as dt

    from bizlytics.plans import propensity
    from bizlytics.sources.tables import SCHEMAS

    at = dt.datetime(2030, 1, 1)
    for i, rows in enumerate(([], [("v1", "c1", None, 1, 1, 1, at, at)])):
        spark.createDataFrame(rows, SCHEMAS["web_events"]).write.parquet(f"{tmp_path}/{i}/web_events.parquet")
        found = propensity.purchase_propensity(spark, f"{tmp_path}/{i}").collect()
        assert [(r["visit_id"], r["probability"]) for r in found] == [("v1", 0.5)] * i
