"""Expose the raw tables to SQL users.

``register_views`` creates session-scoped temporary views, one per table, for
ad-hoc ``spark.sql`` over the same typed scans the jobs use.
``register_database`` records the tables as external Parquet tables in a
catalog database, so that other sessions and SQL clients of the same
metastore see them; no data is copied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from bizlytics.sources.tables import SCHEMAS, read_table, table_path


def register_views(spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None) -> list[str]:
    names = list(tables) if tables is not None else sorted(SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def register_database(spark: SparkSession, data_dir: str, database: str,
                      tables: Iterable[str] | None = None) -> list[str]:
    names = list(tables) if tables is not None else sorted(SCHEMAS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        location = table_path(data_dir, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) "
                  f"USING parquet LOCATION '{location}'")
    return names
