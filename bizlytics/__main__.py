"""Command line: list the jobs, or run one and show or write its result.

    python -m bizlytics list
    python -m bizlytics run retail_category_leaders /data/tables
    python -m bizlytics run weekly_platform_share /data/tables --out /data/reports/platform_share
    python -m bizlytics sql retail_totals
    python -m bizlytics explain retail_penetration /data/tables
"""

from __future__ import annotations

import argparse
import sys

from bizlytics.catalog import JOBS
from bizlytics.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bizlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    run.add_argument("--rows", type=int, default=50, help="rows to print")
    show_sql = sub.add_parser("sql", help="print the reference SQL of a job")
    show_sql.add_argument("name")
    explain = sub.add_parser("explain", help="print the formatted physical plan of a job")
    explain.add_argument("name")
    explain.add_argument("data_dir")
    explain.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, (_, sql) in sorted(JOBS.items()):
            print(f"{name}{'' if sql else '  (no reference SQL)'}")
        return 0
    if args.command == "sql":
        print(JOBS[args.name][1] or "no reference SQL for this job")
        return 0
    spark = build_session(master=args.master)
    result = JOBS[args.name][0](spark, args.data_dir)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
