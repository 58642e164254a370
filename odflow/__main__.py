"""Run one named query over a dataset folder and write its result.

    python -m odflow state_flows s3a://bucket/survey s3a://bucket/out/state_flows
    spark-submit --py-files odflow.zip odflow/__main__.py state_flows <folder> <output>
    python -m odflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from odflow.plans import stored


def named_queries() -> dict:
    """Query name to function of (spark, folder), as defined in ``odflow.plans.stored``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(stored, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == stored.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="odflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="name of the query to run")
    parser.add_argument("folder", nargs="?", help="folder holding the survey and place tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet (default: show it)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"odflow-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
