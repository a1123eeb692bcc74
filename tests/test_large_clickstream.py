"""Clickstream jobs on more events than the session's partitions should hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlytics.operators import funnel
from bizlytics.plans import campaigns, clickstream, propensity
from conftest import assert_same_rows, data_dir

JOBS = [
    propensity.purchase_propensity,
    clickstream.visit_summary,
    campaigns.campaign_uplift,
    clickstream.category_funnel,
    clickstream.funnel_leaders,
    clickstream.funnel_rates,
    clickstream.funnel,
    clickstream.top_products,
]


def test_no_task_takes_more_events_as_the_table_grows(spark):
    events = spark.range(6_000_000).select(F.col("id").cast("string").alias("visit_id"), F.lit(1).alias("sequence_number"))
    tasks = funnel.distinct_events(events).groupBy(F.spark_partition_id()).count()
    found = tasks.agg(F.sum("count"), F.max("count")).first()
    assert found[0] == 6_000_000 and found[1] < 600_000


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_do_not_depend_on_the_partitions(spark, monkeypatch, job):
    expected = job(spark, data_dir("sf0.001")).collect()
    monkeypatch.setattr(funnel, "TASK_EVENTS", 300)
    assert_same_rows(job(spark, data_dir("sf0.001")).collect(), expected)


@pytest.fixture
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_small_partitions_are_not_joined_again(spark, monkeypatch, many_shuffle_partitions, job):
    largest, by_visit = [], funnel.by_visit

    def watched(events):
        spread = by_visit(events)
        largest.append(spread.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return spread

    monkeypatch.setattr(funnel, "TASK_EVENTS", 300)
    monkeypatch.setattr(funnel, "by_visit", watched)
    job(spark, data_dir("sf0.001")).collect()
    assert largest and max(largest) < 2 * 300
