"""Command line for the batch jobs, for schedulers and spark-submit.

    python -m farebox refresh --root s3://lake --raw s3://delivered/2024-02.parquet --month 2024-02 --database trips
    python -m farebox take-back --root s3://lake --version 7 --database trips

keep one lasting lake: all layers of a delivered month, published together.  The
two steps that need no such lake also run alone:

    python -m farebox raw-to-staging --raw s3://lake/raw/dataset=nyc_taxi/year=2024/month=02 \
        --staging s3://lake/staging --source-month 2024-02
    python -m farebox staging-to-marts --staging s3://lake/staging --curated s3://lake/curated

or, on a cluster, ``spark-submit --py-files farebox.zip farebox/__main__.py <command> ...``.

Each command prints its run-log figures as one JSON line.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import sys

from pyspark.sql import SparkSession

from farebox.plans.jobs import raw_to_staging, staging_to_marts
from farebox.plans.refresh import refresh_month, take_back
from farebox.sources.raw import read_raw


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("raw-to-staging", help="clean and enrich one raw month into staging")
    stage.add_argument("--raw", required=True, help="folder or file of the month's raw trips")
    stage.add_argument("--staging", required=True, help="staging root")
    stage.add_argument("--source-month", required=True, help="YYYY-MM of the delivered file")
    marts = sub.add_parser("staging-to-marts", help="rebuild the five marts from all staged months")
    marts.add_argument("--staging", required=True, help="staging root")
    marts.add_argument("--curated", required=True, help="curated root")
    refresh = sub.add_parser("refresh", help="take one delivered month through all layers of a lake")
    refresh.add_argument("--raw", required=True, help="folder or file of the month's raw trips")
    refresh.add_argument("--month", required=True, help="YYYY-MM of the delivered file")
    back = sub.add_parser("take-back", help="put the version before a faulty run in force again")
    back.add_argument("--version", required=True, type=int, help="the version that the run published")
    for lake in (refresh, back):
        lake.add_argument("--root", required=True, help="the lake's root folder")
        lake.add_argument("--database", help="make the tables queryable by name in this database")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"farebox {args.command}").getOrCreate()
    if args.command == "raw-to-staging":
        report = raw_to_staging(read_raw(spark, args.raw), args.staging, args.source_month)
        print(json.dumps(dataclasses.asdict(report)))
    elif args.command in ("refresh", "take-back"):
        if args.command == "refresh":
            year, month = map(int, args.month.split("-"))
            lake = refresh_month(spark, spark.read.parquet(args.raw), args.root, year, month, args.database)
        else:
            lake = take_back(spark, args.root, args.version, args.database)
        print(json.dumps({"version": lake.version.number, "folders": lake.version.folders}))
    else:
        counts, _ = staging_to_marts(spark, args.staging, args.curated)
        print(json.dumps({r["table_name"]: r["row_count"] for r in counts.collect()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
