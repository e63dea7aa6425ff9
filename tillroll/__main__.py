"""Command line: run one job over a folder of stored tables.

    spark-submit -m tillroll list
    spark-submit -m tillroll run cohort_retention --tables /data/retail --output /data/out/cohorts
    python -m tillroll run daily_store_profit_job --tables /data/retail --run-date 2024-09-20 --show 20

The result is written as Parquet to ``--output`` (replacing it) or printed
with ``--show``.  Jobs that write their own tables do so below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import daily, messages, model, retention, sales, streaming

MODULES = [retention, sales, messages, streaming, daily, model]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the plans modules: public functions of (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a retail analytics job on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet dataset per table")
    run.add_argument("--output", help="write the result here as Parquet, replacing it")
    run.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    run.add_argument("--run-date", help="run date (yyyy-MM-dd) for the daily jobs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    kwargs = {}
    if args.run_date and "run_date" in inspect.signature(available[args.job]).parameters:
        kwargs["run_date"] = dt.date.fromisoformat(args.run_date)
    result = available[args.job](spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
