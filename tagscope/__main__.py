"""Command line: ``python -m tagscope <command> ...`` (or the same module under spark-submit).

Commands
  ingest   --raw DIR --tables DIR            typed, validated, day-partitioned inputs
  refresh  --tables DIR --store DIR --today N [--start N] [--prune-delisted]
  backfill --tables DIR --store DIR --first-today N --last-today N [--start N]
  enrich   --tables DIR --store DIR --today N [--start N]   fill publication dates and hot flags into stored rows
  report   --store DIR --name NAME --today N --out DIR [--start N]   write a report from the stored tables as CSV
           (weekly, editors, segments, measured, cohorts, editor-cohorts, category-cohorts)

``--tables`` holds ``apps.parquet``, ``tlink.parquet`` and the other inputs;
``--store`` is where the four maintained tables live.  Server day N is
2000-01-01 plus N days.  The session's ``spark.checkpoint.dir`` must name a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tagscope.config import DEFAULT_CONFIG
from tagscope.plans import refresh, stored_jobs
from tagscope.schemas import DOWNLOAD_TRENDS
from tagscope.sources import ingest
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs, table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagscope")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("ingest")
    load.add_argument("--raw", required=True)
    load.add_argument("--tables", required=True)
    daily = commands.add_parser("refresh")
    backfill = commands.add_parser("backfill")
    for command in (daily, backfill):
        command.add_argument("--tables", required=True)
        command.add_argument("--store", required=True)
        command.add_argument("--start", type=int)
    daily.add_argument("--today", type=int, required=True)
    daily.add_argument("--prune-delisted", action="store_true")
    backfill.add_argument("--first-today", type=int, required=True)
    backfill.add_argument("--last-today", type=int, required=True)
    enrich = commands.add_parser("enrich")
    enrich.add_argument("--tables", required=True)
    report = commands.add_parser("report")
    report.add_argument("--name", required=True, choices=["weekly", *stored_jobs.TABLES, *stored_jobs.REPORTS])
    report.add_argument("--out", required=True)
    for command in (enrich, report):
        command.add_argument("--store", required=True)
        command.add_argument("--start", type=int, default=DEFAULT_CONFIG.start_day)
        command.add_argument("--today", type=int, required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tagscope-{args.command}").getOrCreate()
    if args.command == "ingest":
        ingest.catalog_ingest(spark, table_path(args.raw, "apps"), args.tables)
        ingest.tag_link_ingest(spark, table_path(args.raw, "tlink"), args.tables)
        ingest.tracking_ingest(spark, table_path(args.raw, "tracking"), args.tables)
        for name in ("app_crawls", "editor_tag_queue", "editor_tag_qa"):
            Inputs(spark, args.raw).table(name).write.mode("overwrite").parquet(table_path(args.tables, name))
    elif args.command == "refresh":
        tags = refresh.daily_refresh(spark, Inputs(spark, args.tables), TableStore(spark, args.store),
                                     args.today, args.start, prune_delisted=args.prune_delisted)
        print(f"editor_tags: {tags.count()} rows")
    elif args.command == "enrich":
        inputs, store = Inputs(spark, args.tables), TableStore(spark, args.store)
        stored_jobs.enrich_stored_tags(spark, inputs, store, store.read("download_trends", DOWNLOAD_TRENDS), args.today,
                                       args.start, args.today)
    elif args.command == "report":
        rows = stored_jobs.stored_report(spark, TableStore(spark, args.store), args.name, args.today, args.start)
        rows.write.option("header", True).csv(args.out)
    else:
        tags = refresh.daily_refresh_series(spark, Inputs(spark, args.tables), TableStore(spark, args.store),
                                            args.first_today, args.last_today, args.start)
        print(f"editor_tags: {tags.count()} rows")


if __name__ == "__main__":
    main()
