"""Clickstream: how likely a visit is to end in a purchase, judged before its checkout.

A logistic regression learns from the visits that started before a split date
and scores the newer ones.  It sees only what happened before a visit's first
event at the checkout, so the same model can score visits that are under way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.operators.funnel import CART_ADD, CLICK, IMPRESSION, PURCHASE, VIEW
from bizlytics.plans.clickstream import CHECKOUT_PAGE, unique_events
from bizlytics.session import shared_dir

CONFIRMATION_PAGE = 13
SPLIT = dt.date(2020, 3, 1)
COUNTS = {"views": VIEW, "cart_adds": CART_ADD, "impressions": IMPRESSION, "clicks": CLICK}
FEATURES = [*COUNTS, "pages", "known", "any_cart_add"]


def visit_features(events: DataFrame) -> DataFrame:
    """Per visit: its start, whether it purchased, and numbers on its events before the checkout.

    A visit that begins at the checkout has zeros."""
    at_checkout = F.col("page_id").isin(CHECKOUT_PAGE, CONFIRMATION_PAGE) | (F.col("event_type") == PURCHASE)
    first = F.min(F.when(at_checkout, F.col("sequence_number"))).over(Window.partitionBy("visit_id"))
    early = F.col("first").isNull() | (F.col("sequence_number") < F.col("first"))
    counts = [F.log1p(F.count_if(early & (F.col("event_type") == kind))).alias(name) for name, kind in COUNTS.items()]
    return (events.withColumn("first", first).groupBy("visit_id")
            .agg(F.min("event_time").alias("start"),
                 F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)).cast("int")).alias("purchased"),
                 *counts, F.log1p(F.size(F.collect_set(F.when(early, F.col("page_id"))))).alias("pages"),
                 F.max((early & F.col("user_id").isNotNull()).cast("double")).alias("known"))
            .withColumn("any_cart_add", (F.col("cart_adds") > 0).cast("double")))


def save_model(visits: DataFrame, path: str) -> str:
    """Learn from ``visits`` (at least one) and save the model at ``path``."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(labelCol="purchased", regParam=1e-4)]
    Pipeline(stages=steps).fit(visits).write().overwrite().save(path)
    return path


def score_visits(visits: DataFrame, path: str) -> DataFrame:
    """Purchase probability of ``visits`` by the model saved at ``path``."""
    likely = vector_to_array("probability")[1]
    return PipelineModel.load(path).transform(visits).select(
        "visit_id", "purchased", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), likely)).alias("probability"))


def purchase_propensity(spark: SparkSession, data_dir: str, split: dt.date = SPLIT) -> DataFrame:
    """Learn from visits that started before ``split`` and score all others.

    Without earlier visits nothing is known, and every probability is 0.5."""
    events = unique_events(spark, data_dir, ["user_id", "event_time", "page_id", "event_type"])
    visits = visit_features(events)
    past, newer = visits.where(F.col("start") < F.lit(split)), visits.where(F.col("start") >= F.lit(split))
    if past.isEmpty():
        return newer.select("visit_id", "purchased", F.lit(0.5).alias("probability"))
    return score_visits(newer, save_model(past, shared_dir(spark, "purchase_model")))
