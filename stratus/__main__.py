"""Run one job from the command line.

    python -m stratus list
    python -m stratus gold_daily_aggregates /data/weather [--out /data/reports/daily] [--show 20]

With ``--out`` the result is written as Parquet (replacing the folder); otherwise the
first rows are shown.  Spark settings come from the environment (spark-submit, defaults).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["ingest", "silver", "gold", "quality", "analytics", "refresh", "streams", "models"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"stratus.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stratus", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stratus-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
