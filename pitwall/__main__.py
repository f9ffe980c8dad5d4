"""Command line for scheduled runs (also usable through ``spark-submit``).

    python -m pitwall land    --tables DIR --landing DIR
    python -m pitwall refresh --landing DIR --lookup TABLE --warehouse DIR
    python -m pitwall job NAME --tables DIR --out PATH [--format parquet]

``land`` writes the stored feed tables below ``--tables`` as landing files;
``refresh`` rebuilds every bronze, silver and gold table and both standings
views from a landing area and prints each table's row count; ``job`` runs
one job over the feed tables and writes its result to ``--out``. The session
is taken from the environment (``spark-submit`` settings); ``--checkpoint-dir``
names the shared working folder when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pitwall.jobs import analytics, core, ingest, quality, reports
from pitwall.plans.refresh import refresh
from pitwall.sources import landing

JOB_MODULES = (core, reports, quality, analytics, ingest)


def find_job(name: str):
    """The job function called ``name`` taking (spark, tables_dir)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("--checkpoint-dir", help="shared working folder, if the session has none")
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="write feed tables as landing files")
    land.add_argument("--tables", required=True)
    land.add_argument("--landing", required=True)

    ref = sub.add_parser("refresh", help="rebuild all tables and views from landing files")
    ref.add_argument("--landing", required=True)
    ref.add_argument("--lookup", required=True, help="Parquet table of nationality, region")
    ref.add_argument("--warehouse", required=True)

    job = sub.add_parser("job", help="run one job over the feed tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pitwall-{args.command}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)

    if args.command == "land":
        from pitwall.sources.tables import FeedTables

        feeds = FeedTables(spark, args.tables)
        for feed, lander in landing.LANDERS.items():
            lander(feeds.table(feed), args.landing)
    elif args.command == "refresh":
        lookup = spark.read.parquet(args.lookup)
        for name, rows in refresh(spark, args.landing, lookup, args.warehouse):
            print(f"{name}\t{rows}")
    else:
        result = find_job(args.name)(spark, args.tables)
        result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
