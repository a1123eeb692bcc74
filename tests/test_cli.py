"""The command line lists jobs, prints their SQL and runs them."""

from __future__ import annotations

import os
import tempfile

from bizlytics.__main__ import main
from conftest import data_dir


def test_list_and_sql(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert "retail_totals" in listed and any(line.startswith("retail_basket_quartiles_approx") for line in listed)
    assert main(["sql", "retail_totals"]) == 0
    assert "FROM basket_lines" in capsys.readouterr().out


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="bizlytics-cli-"), "leaders")
    assert main(["run", "retail_category_leaders", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
