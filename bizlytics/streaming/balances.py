"""Keep monthly closing balances and current plans up to date from arriving batches.

Both jobs read new batch files as a stream and write each micro-batch's
changed rows into a change log keyed by batch id (a replayed micro-batch
rewrites its own folder; files already read are never read again), so the
work per batch grows with the batch, not with the table.

* Balances: a running balance is not a mergeable aggregate, so the state is
  kept per customer with ``applyInPandasWithState``: the customer's net amount
  per month.  A batch adds its nets – months before those already seen
  included – and the closing balances from the earliest touched month onward
  are emitted again.  State per customer is one entry per active month.
* Current plan: latest plan by start date, latest start and earliest start are
  mergeable aggregates, so this is a plain streaming aggregation in update
  mode, kept in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bizlytics.plans.ledger import BALANCE_KEY, signed_amount
from bizlytics.plans.subscription import CURRENT_PLAN_COLUMNS, plan_name
from bizlytics.sources.tables import SCHEMAS
from bizlytics.streaming.upserts import read_upserts, start_upserts

BALANCE_SCHEMA = "customer_id long, year_number int, month_number int, closing_balance long"
BALANCE_STATE = "months array<int>, nets array<long>"


def _balance_roller():
    """The per-customer state update, built as a closure.

    A closure is shipped to the Python workers by value, so the workers need
    pandas but not this package on their path.
    """
    def roll(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add a customer's new monthly nets to its state and re-emit the
        closing balances from the earliest month the batch touched."""
        book: dict[int, int] = {}
        if state.exists:
            months, nets = state.get
            book = dict(zip(months, nets))
        earliest = None
        for pdf in batches:
            for month, net in zip(pdf["month_key"].tolist(), pdf["net"].tolist()):
                book[month] = book.get(month, 0) + net
                earliest = month if earliest is None or month < earliest else earliest
        ordered = sorted(book)
        state.update((ordered, [book[m] for m in ordered]))
        rows, running = [], 0
        for month in ordered:
            running += book[month]
            if earliest is not None and month >= earliest:
                rows.append((key[0], month // 12, month % 12 + 1, running))
        yield pd.DataFrame(rows, columns=["customer_id", "year_number", "month_number", "closing_balance"])

    return roll


def balance_updates(transactions: DataFrame) -> DataFrame:
    """Streaming plan: changed closing balances per customer and month."""
    monthly = transactions.select(
        "customer_id",
        (F.year("txn_date") * 12 + F.month("txn_date") - 1).alias("month_key"),
        signed_amount(strict=True).alias("net"))
    return monthly.groupBy("customer_id").applyInPandasWithState(
        _balance_roller(), BALANCE_SCHEMA, BALANCE_STATE, "update", GroupStateTimeout.NoTimeout)


def current_plan_updates(subscriptions: DataFrame) -> DataFrame:
    """Streaming plan: each touched customer's current plan and first start."""
    per_customer = subscriptions.groupBy("customer_id").agg(
        F.max_by("plan_id", "start_date").alias("plan_id"), F.max("start_date").alias("start_date"),
        F.min("start_date").alias("first_start_date"))
    return per_customer.select("customer_id", "plan_id", plan_name("plan_id").alias("plan_name"),
                               "start_date", "first_start_date")


def start_balance_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Merge transaction files arriving under ``source`` into the balance table."""
    stream = (spark.readStream.schema(SCHEMAS["customer_transactions"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    return start_upserts(balance_updates(stream), out_dir, checkpoint_dir, available_now, interval)


def start_current_plan_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                              files_per_batch: int = 1, available_now: bool = True,
                              interval: str = "1 minute") -> StreamingQuery:
    """Merge plan-change files arriving under ``source`` into the current-plan table."""
    stream = (spark.readStream.schema(SCHEMAS["subscriptions"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    return start_upserts(current_plan_updates(stream), out_dir, checkpoint_dir, available_now, interval)


def read_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current closing balances: the newest row per customer and month."""
    return read_upserts(spark, out_dir, BALANCE_KEY).select(*BALANCE_KEY, "closing_balance")


def read_current_plans(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current plan per customer: the newest row per customer."""
    return read_upserts(spark, out_dir, ["customer_id"]).select(*CURRENT_PLAN_COLUMNS)
