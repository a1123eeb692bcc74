"""Session construction and shared-storage settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans in this package.  Adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # streaming state (one row per visit) kept in RocksDB on local disk with
    # checkpointed changelogs, instead of executor heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "bizlytics", extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    On a cluster ``master`` stays ``None`` so that spark-submit decides, and
    ``shuffle_partitions`` should be sized so that one partition of the
    largest shuffle holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session, so that ``DataFrame.checkpoint()``
    and staged tables land in one place every executor can reach.  Only a
    local-mode session without the setting gets a folder below the working
    directory; on a cluster an unset value is an error, never a silent
    machine-local default.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        base = os.path.abspath("spark-checkpoints")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
