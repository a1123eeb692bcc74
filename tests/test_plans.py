"""Plan shape checks and properties that hold for every job."""

from __future__ import annotations

import pytest

from bizlytics.catalog import JOBS
from conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_product_or_python_rows(spark, name):
    job, _ = JOBS[name]
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_shares_add_up_to_100(spark):
    from bizlytics.plans import retail, weekly
    folder = data_dir("sf0.01")
    total = sum(r["revenue_percentage"] for r in retail.category_share(spark, folder).collect())
    assert abs(total - 100) < 0.02
    for year, share in (weekly.demographic_share(spark, folder).groupBy("calendar_year")
                        .sum("sales_percentage").collect()):
        assert abs(share - 100) < 0.05, year


def test_funnel_adds_up(spark):
    from bizlytics.plans import clickstream
    for r in clickstream.funnel(spark, data_dir("odd")).collect():
        assert r["cart_adds"] == r["abandoned"] + r["purchases"]


def test_repartitioning_the_input_changes_nothing(spark):
    from bizlytics.plans import retail
    folder = data_dir("odd")
    a = sorted(tuple(r) for r in retail.product_share(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in retail.product_share(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def _scan_details(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projections_reach_the_scan(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from bizlytics.plans import retail
    from bizlytics.sources.tables import read_table
    folder = data_dir("sf0.001")
    plan = _scan_details(retail.penetration(spark, folder))
    assert "GreaterThan(qty,0)" in plan
    assert "ReadSchema: struct<prod_id:string,qty:int,txn_id:string>" in plan
    start = dt.datetime(2021, 2, 1)
    month = read_table(spark, folder, "basket_lines").where(F.col("start_txn_time") >= F.lit(start))
    assert "GreaterThanOrEqual(start_txn_time" in _scan_details(month)


def test_repeated_events_collapse_on_the_needed_columns_only(spark):
    from bizlytics.plans import clickstream
    plan = _scan_details(clickstream.top_pages(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<visit_id:string,page_id:int,event_type:int,sequence_number:int>" in plan
    assert "cookie_id" not in plan


@pytest.mark.parametrize("name", ["loyalty_first_items", "loyalty_last_before_joining", "loyalty_member_rank"])
def test_loyalty_jobs_read_each_table_once(spark, name):
    plan = JOBS[name][0](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3


def test_member_rank_shuffles_the_lines_once_by_day_and_once_by_customer(spark):
    from bizlytics.plans import loyalty
    lines = spark.createDataFrame([], "customer_id long, order_date date, join_date date, product_name string, price long")
    plan = loyalty.membership_ranking(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_first_items_drop_later_dates_before_their_only_shuffle(spark):
    from bizlytics.plans import loyalty
    lines = spark.createDataFrame([], "customer_id long, order_date date, join_date date, product_name string")
    plan = loyalty.first_day_items(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]
