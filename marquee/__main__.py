"""Run one job from the command line and write its result.

    python -m marquee list
    python -m marquee JOB TABLES_DIR OUTPUT [--format parquet|json] [--master URL]

``TABLES_DIR`` holds the input tables (``<name>.parquet``); ``OUTPUT`` receives
the job's result (overwritten).  Tables the job maintains itself go to the
store described in the README.  Spark settings come from the usual places
(``spark-submit`` options, ``spark-defaults.conf``) or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    from .plans import activity, discovery, imports, loading, reception, recommender, reviews, service, users
    from .streaming import jobs as streaming

    modules = [loading, reception, users, activity, reviews, recommender, discovery, imports, service, streaming]
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list' to show them")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error(f"need a job ({', '.join(sorted(available))}), TABLES_DIR and OUTPUT")

    builder = SparkSession.builder.appName(f"marquee-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        result = available[args.job](spark, args.tables_dir)
        result.write.mode("overwrite").format(args.format).save(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
