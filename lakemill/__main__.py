"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m lakemill list
    python -m lakemill run retail_top_customers /data/raw --show 20
    python -m lakemill run txn_cube /data/raw --out /data/reports/txn_cube

``run`` shows the first rows, or with ``--out`` writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lakemill.plans import (
    assignment,
    cardholders,
    customers,
    employees,
    fleet,
    logistics,
    quality,
    retail,
    reviews,
    roster,
    row_trace,
    sql_reports,
    storage,
    transactions,
)
from lakemill.streaming import billing
from lakemill.streaming import tables as streams

MODULES = [retail, transactions, cardholders, employees, customers, logistics, fleet, assignment, row_trace, roster,
           reviews, quality, storage, sql_reports, streams, billing]


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = getattr(sig.return_annotation, "__name__", sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakemill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"lakemill-{args.job}").getOrCreate()
    df = catalog[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
