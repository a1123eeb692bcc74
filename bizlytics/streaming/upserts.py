"""Tables kept current from streams, one row per key, whatever order rows arrive in.

A stream's rows are aggregated per key and *arrival period*: the span of clock
time in which their batch was read.  The watermark follows that clock, so a row is
never too late, however old its own time stamps are, and the state of keys that
have been idle for a period is dropped.  If such a key comes back, it starts a new
partial row; readers combine the partial rows of a key, so all aggregates must be
ones that can be merged (minimum, maximum, sum, set).

Each micro-batch's changed rows go to a folder of a change log named by batch id.  A
batch that is replayed after a stop replaces its folder and counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlytics.sources.sinks import append_batch, read_latest_versions

#: Idle keys leave the state after one to two periods.  The clock may go back by less
#: than a period, as when a query moves to another machine.
PERIOD = "7 days"


def partial_rows(stream: DataFrame, key: str, aggregates: Sequence[Column], period: str = PERIOD) -> DataFrame:
    """Streaming plan: ``aggregates`` per ``key`` and arrival period."""
    arriving = stream.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", period)
    per_key = arriving.groupBy(key, F.window("arrived", period).alias("period")).agg(*aggregates)
    return per_key.withColumn("period", F.col("period.start"))


def start_upserts(updates: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Write changed rows to the change log in ``out_dir``.

    With ``available_now`` the query processes what is present and stops; otherwise it
    keeps running on ``interval``.  ``checkpoint_dir`` must be a shared folder; a query
    started again with the same folder resumes where the last one stopped."""
    changes = f"{out_dir.rstrip('/')}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, changes, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_upserts(spark: SparkSession, out_dir: str, key: Sequence[str]) -> DataFrame:
    """The newest row of each ``key`` in the change log."""
    return read_latest_versions(spark, f"{out_dir.rstrip('/')}/changes", key)
