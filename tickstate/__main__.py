"""Run one job from the command line, for example under ``spark-submit``:

    spark-submit --py-files tickstate.zip -m tickstate feed_state_backfill /data/quotes --output /data/out/state

Without ``--output`` the job's row count is printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickstate.plans import activity, behaviour, cells, cooccurrence, feed, quotes, state, streams

JOB_MODULES = [feed, state, activity, cells, quotes, streams, cooccurrence, behaviour]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, base) with a docstring."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"] \
                    and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickstate", description="Run one tickstate job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, for example feed_state_backfill")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {inspect.getdoc(fn).splitlines()[0]}")
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickstate-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
