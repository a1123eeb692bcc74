"""Sinks for derived tables.

* ``overwrite_table`` replaces a whole table in one job; a rerun gives the
  same files, and a job stopped half way leaves no committed partial output.
* ``write_with_quarantine`` writes accepted and rejected rows in one pass over
  the input, as two partitions of one dataset.
* ``MergedTable`` keeps a keyed table current under batch merges without a
  table format: every merge appends its batch's reduced rows and records the
  batch id, so replaying a batch is a no-op and readers see only whole batches;
  from time to time old batches are folded into one base.
* ``append_batch`` / ``read_latest_versions`` form an idempotent change log:
  each batch overwrites its own folder, and readers keep the latest row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CLEAN, QUARANTINE = "clean", "quarantine"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path`` in one committed job.

    A partitioned write is preceded by a rebalance on the partition columns:
    adaptive execution then sizes the write tasks from the data, merging small
    partitions and splitting a heavy one (a busy day) into several tasks, so
    each partition folder gets a few well-sized files instead of one file per
    input task.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def write_with_quarantine(df: DataFrame, accepted: str, path: str, partition_by: Sequence[str] = (),
                          keep_others: bool = False) -> tuple[str, str]:
    """Write rows whose boolean column ``accepted`` holds to ``<path>/status=clean``
    and the rest to ``<path>/status=quarantine``, in a single job; returns both
    paths.  The flag column itself is not written.

    The write replaces all rows at ``path``, or with ``keep_others`` only the partitions
    that ``df`` has rows for."""
    flagged = df.withColumn("status", F.when(F.coalesce(F.col(accepted), F.lit(False)), F.lit(CLEAN))
                            .otherwise(F.lit(QUARANTINE))).drop(accepted)
    if partition_by:
        # a few well-sized files for each partition; without one, two folders for each task are few enough
        flagged = flagged.hint("rebalance", *partition_by)
    flagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static") \
        .partitionBy("status", *partition_by).parquet(path)
    return f"{path}/status={CLEAN}", f"{path}/status={QUARANTINE}"


# -------------------------------------------------------------- merged table
class MergedTable:
    """A keyed table kept as the reduced rows of the batches merged into it.

    A merge writes one batch's rows to a folder of their own and then records the
    batch id with that folder, so its cost is that of the batch, not of the table.
    ``fold`` reduces rows of several batches to one row per key, with the same
    columns.  After ``fold_after`` merges all rows are folded into the first folder of a
    new base, and the base is recorded; readers use the newest recorded base, so they
    read a few folders however many batches there were, and never a part of a
    merge or of a fold.  What was not recorded is ignored, so a stopped merge or fold can
    simply be repeated.  One writer at a time is assumed.  Older bases stay as they are,
    for readers still at work; remove them by a retention rule of the storage.
    ``columns`` is the rows' schema as DDL.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, fold: Callable[[DataFrame], DataFrame],
                 fold_after: int = 16):
        self.spark, self.path, self.columns = spark, path.rstrip("/"), columns
        self.fold, self.fold_after = fold, fold_after

    def _record(self, row: tuple, schema: str, path: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)

    def _newest_base(self) -> tuple[int, str]:
        bases = read_if_there(self.spark, f"{self.path}/bases", "number int, folder string")
        newest = bases.orderBy(F.desc("number")).first()
        return (newest["number"], f"{self.path}/{newest['folder']}") if newest else (0, f"{self.path}/base-0")

    def _merged(self, base: str) -> DataFrame:
        """Every batch merged so far and the folder that holds its rows."""
        return read_if_there(self.spark, f"{base}/merges", "batch string, folder string")

    def _rows(self, base: str) -> tuple[DataFrame, int]:
        folders = [r["folder"] for r in self._merged(base).select("folder").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.columns), 0
        return self.spark.read.schema(self.columns).parquet(*[f"{base}/{f}" for f in folders]), len(folders)

    def has(self, batch_id: str) -> bool:
        return not self._merged(self._newest_base()[1]).where(F.col("batch") == batch_id).isEmpty()

    def merge(self, rows: DataFrame, batch_id: str) -> bool:
        """Add a batch's rows; False, and nothing written, if it was merged before."""
        number, base = self._newest_base()
        if not self._merged(base).where(F.col("batch") == batch_id).isEmpty():
            return False
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{base}/{folder}")
        self._record((batch_id, folder), "batch string, folder string", f"{base}/merges")
        if self._rows(base)[1] > self.fold_after:
            self._start_base(number + 1, base)
        return True

    def _start_base(self, number: int, old: str) -> None:
        """Fold all rows into a new base, then let readers switch to it."""
        name = f"base-{number}-{uuid.uuid4().hex}"
        self.fold(self._rows(old)[0]).write.parquet(f"{self.path}/{name}/rows-folded")
        self._merged(old).select("batch", F.lit("rows-folded").alias("folder")).coalesce(1) \
            .write.parquet(f"{self.path}/{name}/merges")
        self._record((number, name), "number int, folder string", f"{self.path}/bases")

    def read(self) -> DataFrame:
        """One row per key over all merged batches."""
        return self.fold(self._rows(self._newest_base()[1])[0])


# ---------------------------------------------------------------- change log
def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of changed rows into its own folder, replacing a replay."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_latest_versions(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The newest row per key across all batches of a change log.

    A row-number filter per key, which Spark turns into a per-task group
    limit before the shuffle, so only one row per key and task moves.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*key, "batch_id")]
    newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    ranked = log.withColumn("__n", F.row_number().over(newest))
    return ranked.where(F.col("__n") == 1).select(*key, *values)
