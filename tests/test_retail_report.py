"""The monthly retail report equals each question asked of that month alone."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

from bizlytics.catalog import JOBS
from bizlytics.plans import retail
from conftest import assert_same_rows, data_dir


def test_report_answers_match_the_month_on_its_own(spark):
    folder = data_dir("odd")
    month = dt.date(2021, 2, 1)
    report = retail.monthly_report(spark, folder, month).collect()
    assert {r["report_month"] for r in report} == {month}

    con = duckdb.connect()
    con.execute(f"CREATE VIEW basket_lines AS SELECT * FROM read_parquet('{folder}/basket_lines.parquet') "
                "WHERE start_txn_time >= TIMESTAMP '2021-02-01' AND start_txn_time < TIMESTAMP '2021-03-01'")
    con.execute(f"CREATE VIEW product_details AS SELECT * FROM read_parquet('{folder}/product_details.parquet')")
    for question in retail.report_questions():
        sql = JOBS[question][1]
        answers = [json.loads(r["answer"]) for r in report if r["question"] == question]
        expected = con.execute(sql).fetchall()
        columns = [d[0] for d in con.description]
        got = [tuple(a[c] for c in columns) for a in answers]
        assert_same_rows(got, expected)
