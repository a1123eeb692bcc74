"""Segments against many restarts, forecasts against last year's sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bizlytics.operators.clusters import best_centres
from bizlytics.plans import interest, weekly
from bizlytics.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_segments_are_close_to_the_best_division(spark, dataset):
    rows = interest.segments(spark, data_dir(dataset)).collect()
    points = np.array([(r["avg_composition"], r["avg_ranking"]) for r in rows])
    own = np.array([r["segment"] for r in rows])
    scaled = (points - points.mean(0)) / points.std(0)
    spread = sum(((scaled[own == s] - scaled[own == s].mean(0)) ** 2).sum() for s in set(own))
    best = best_centres(scaled, np.ones(len(scaled)), 5, tries=200)
    least = ((scaled[:, None] - best) ** 2).sum(2).min(1).sum()
    assert spread <= 1.02 * least
    means = [points[own == s, 0].mean() for s in range(1, own.max() + 1)]
    assert means == sorted(means, reverse=True) and set(own) == set(range(1, 6))


def test_segments_of_few_or_equal_interests(spark, tmp_path):
    months = [f"{m:02d}-2019" for m in range(1, 7)]
    rows = [(m, i, 2.0 if i < 5 else 3.0, 1.0, 7, 1.0) for m in months for i in (1, 2, 5)]
    spark.createDataFrame([], SCHEMAS["interest_map"]).write.parquet(f"{tmp_path}/interest_map.parquet")
    for part, expected in ((rows, {(1, 2), (2, 2), (5, 1)}), (rows[:2], set())):
        spark.createDataFrame(part, SCHEMAS["interest_metrics"]).write.mode("overwrite").parquet(f"{tmp_path}/interest_metrics.parquet")
        found = interest.segments(spark, str(tmp_path)).collect()
        assert {(r["interest_id"], r["segment"]) for r in found} == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_years_sales_and_sees_no_later_rows(spark, dataset, tmp_path):
    folder = data_dir(dataset)
    for as_of in (dt.date(2020, 3, 23), dt.date(2019, 5, 6), dt.date(2018, 9, 10)):
        rows = weekly.sales_forecast(spark, folder, as_of).collect()
        sold = {(r["region"], r["platform"], r["week_date"]): r["sold"] for r in weekly.clean_sales(spark, folder)
                .groupBy("region", "platform", "week_date").agg(F.sum("sales").alias("sold")).collect()}
        series = {key[:2] for key in sold if key[2] < as_of}
        assert len(rows) == 12 * len(series)
        key = lambda r, weeks: (r["region"], r["platform"], r["week_date"] - dt.timedelta(weeks=weeks))
        assert all(r["actual"] == sold.get(key(r, 0), 0) and r["forecast"] >= 0 for r in rows)
        error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
        assert error <= sum((sold.get(key(r, 52), 0) - r["actual"]) ** 2 for r in rows)
    before = read_table(spark, folder, "weekly_sales").where("to_date(week_date, 'd/M/yy') < '2020-03-23'")
    before.write.parquet(f"{tmp_path}/weekly_sales.parquet")
    forecasts = [{tuple(r) for r in weekly.sales_forecast(spark, f).select("region", "platform", "week_date", F.round("forecast", 3)).collect()}
                 for f in (folder, str(tmp_path))]
    assert forecasts[0] == forecasts[1]
