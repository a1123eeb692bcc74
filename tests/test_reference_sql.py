"""Every job against the DuckDB statement that states the same question.

Both run over the same Parquet tables: the shared sample tables and a small
copy with NULLs, repeated rows and repeated keys.  Rows are compared as
multisets; doubles to six decimals.
"""

from __future__ import annotations

import pytest

from bizlytics.catalog import JOBS
from conftest import assert_same_rows, data_dir, duck_connection

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql is not None)
DATASETS = ["sf0.01", "odd"]
_connections: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _connections:
        _connections[folder] = duck_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    job, sql = JOBS[name]
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    expected = _duck(folder).execute(sql).fetchall()
    assert_same_rows(rows, expected)
    if dataset == "sf0.01":
        assert rows, "an empty result proves little"


@pytest.mark.parametrize("name", WITH_SQL)
def test_column_types_match_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    job, sql = JOBS[name]
    spark_types = [f.dataType.simpleString() for f in job(spark, folder).schema.fields]
    duck_types = [row[1] for row in _duck(folder).execute(f"DESCRIBE {sql}").fetchall()]
    mapping = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
               "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz",
               "INTEGER[]": "array<int>", "DECIMAL(5,2)": "decimal(5,2)",
               "DECIMAL(18,2)": "decimal(18,2)"}
    assert spark_types == [mapping.get(t, t) for t in duck_types]
