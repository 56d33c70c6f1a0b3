"""Run one job over a folder of tables: ``python -m revgrid JOB TABLES_DIR``.

With ``--out PATH`` the result is written as Parquet (replacing PATH);
otherwise its first rows are shown. ``--start``/``--end`` set the window and
``--as-of`` the check time of jobs that take them. ``--list`` prints the
available jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from revgrid.functions.dates import DateWindow
from revgrid.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "d"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--start", help="first day of the window (yyyy-MM-dd), for jobs that take one")
    parser.add_argument("--end", help="day after the last day of the window (yyyy-MM-dd)")
    parser.add_argument("--as-of", help="check time in UTC (yyyy-MM-ddTHH:mm:ss), for jobs that take one")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    job = found[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.start or args.end:
        if "window" not in params or not (args.start and args.end):
            parser.error(f"{args.job} takes no window, or --start and --end were not both given")
        kwargs["window"] = DateWindow(args.start, args.end)
    if args.as_of:
        if "as_of" not in params:
            parser.error(f"{args.job} takes no check time")
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    spark = SparkSession.builder.appName(f"revgrid-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
