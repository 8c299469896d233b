"""Run one job from the command line (also under spark-submit).

    python -m hirelake --list
    python -m hirelake roles_overview /data/postings
    python -m hirelake monthly_activity /data/postings --as-of 2026-06-30 --output /data/out/monthly
    python -m hirelake full_refresh /data/postings --store /data/lake
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelake.plans import ingest, loads, reports, star_schema, streams

# modules whose public functions take (spark, base_dir, ...) and return a DataFrame
_JOB_MODULES = (reports, ingest, loads, star_schema, streams)


def jobs() -> dict[str, object]:
    """Every job runnable by name; load jobs drop their `run_` prefix."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "base_dir"]:
                continue
            found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job and show or write its result."""
    parser = argparse.ArgumentParser(prog="hirelake", description="Run a job-posting report or load on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--as-of", help="reporting date (yyyy-MM-dd) for jobs that take one")
    parser.add_argument("--store", help="folder in which jobs that keep tables keep them (default: a new one)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder")

    from hirelake.session import build_session

    spark = build_session(args.master)
    fn = available[args.job]
    given = {"as_of": args.as_of, "store": args.store}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    result = fn(spark, args.input, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
