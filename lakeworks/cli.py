"""Command line for the scheduled jobs.

    spark-submit lakeworks/cli.py daily    --tables DIR --lake ROOT --day 2025-08-01
    spark-submit lakeworks/cli.py backfill --tables DIR --lake ROOT --start 2025-06-02 --end 2025-08-31
    spark-submit lakeworks/cli.py reload   --tables DIR --lake ROOT --since "2025-08-20 00:00:00"
    spark-submit lakeworks/cli.py ingest   --tables DIR --root ROOT --manifest PATH --run-ts "2025-09-01 06:10:00"
    spark-submit lakeworks/cli.py explore  --table PATH --export PATH

``--tables`` is a folder of ``<table>.parquet`` sources.  The session comes
from ``spark-submit`` (or a local one).  A failing day, health check or
request makes the command exit with status 1 after printing its report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeworks.plans.daily import PipelineFailed, Sources, backfill, reload_changed_days, run_daily
from lakeworks.plans.explore import explore
from lakeworks.plans.ingest import IngestFailed, ingest, ingest_over_http
from lakeworks.plans.lake import Lake
from lakeworks.sources.tables import read_shop, read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeworks")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="extract, load, build silver and gate one day")
    daily.add_argument("--day", required=True)
    fill = sub.add_parser("backfill", help="load a range of days, build silver once, gate every day")
    fill.add_argument("--start", required=True)
    fill.add_argument("--end", required=True)
    fill.add_argument("--batch-days", type=int, default=None)
    reload = sub.add_parser("reload", help="re-run the order days changed since a load time")
    reload.add_argument("--since", required=True)
    for p in (daily, fill, reload):
        p.add_argument("--tables", required=True)
        p.add_argument("--lake", required=True)
    ing = sub.add_parser("ingest", help="land requested files and append manifest rows")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--root", required=True)
    ing.add_argument("--manifest", required=True)
    ing.add_argument("--run-ts", required=True)
    ing.add_argument("--responses", help="stored responses (url, status_code, body) to use instead of HTTP")
    exp = sub.add_parser("explore", help="profile a Parquet table and export its top keys")
    exp.add_argument("--table", required=True)
    exp.add_argument("--export", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"lakeworks-{args.command}").getOrCreate()
    try:
        if args.command in ("daily", "backfill", "reload"):
            sources, lake = Sources(*read_shop(spark, args.tables)), Lake(args.lake)
            if args.command == "daily":
                run_daily(spark, sources, lake, args.day).show(truncate=False)
            elif args.command == "backfill":
                backfill(spark, sources, lake, args.start, args.end, args.batch_days).show(200, truncate=False)
            else:
                days = reload_changed_days(spark, sources, lake, args.since)
                print("reloaded days:", ", ".join(d.isoformat() for d in days) or "none")
        elif args.command == "ingest":
            requests = read_table(spark, args.tables, "ingest_requests")
            landed = read_table(spark, args.tables, "landed_files").select("out_path", "bytes")
            if args.responses:
                run = ingest(spark, requests, spark.read.parquet(args.responses), landed, args.root, args.manifest, args.run_ts)
            else:
                run = ingest_over_http(spark, requests, landed, args.root, args.manifest, args.run_ts)
            run.rows.groupBy("status").count().show()
        else:
            result = explore(spark.read.parquet(args.table), args.export)
            print(f"rows: {result.row_count}; columns: {', '.join(result.columns)}; roles: {result.roles}")
            if result.top is not None:
                result.top.show(truncate=False)
    except PipelineFailed as failed:
        failed.report.show(200, truncate=False)
        print(failed, file=sys.stderr)
        return 1
    except IngestFailed as failed:
        failed.rows.groupBy("status").count().show()
        print(failed, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
