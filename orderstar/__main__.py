"""Command line: run the full refresh over a folder of raw tables.

    python -m orderstar refresh --tables /data/raw --out /data/out [--as-of 2026-01-10]

Under spark-submit the session comes from the submitting cluster's settings.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderstar")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="validate, clean, load the star and export the reports")
    refresh.add_argument("--tables", required=True, help="folder holding customers, products, order_feed")
    refresh.add_argument("--out", required=True, help="output folder")
    refresh.add_argument("--as-of", default=None, help="run date (yyyy-MM-dd), default today")
    refresh.add_argument("--csv", action="store_true",
                         help="read customers*.csv, products*.csv and orders*.csv instead of Parquet tables")
    refresh.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from orderstar.plans import pipeline
    from orderstar.session import build_session
    from orderstar.sources.tables import read_raw, read_raw_csv

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    try:
        raw = read_raw_csv(spark, args.tables) if args.csv else read_raw(spark, args.tables)
        outputs = pipeline.run_full_refresh(raw, args.out, args.as_of)
    except Exception as exc:
        print(f"refresh failed: {exc}", file=sys.stderr)
        return 1
    for row in outputs.collect():
        print(f"{row['output_name']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
