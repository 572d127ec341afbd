"""Run one lake job: ``spark-submit lake_job.py <job> --lake URI [--sources URI] [--day D]``.

Jobs: ``batch_to_bronze`` (needs --sources or --catalog), ``stream_to_bronze`` (needs --sources, a folder
of message files), ``bronze_to_silver`` and ``silver_to_gold``. The per-table report is
printed; the exit code is 1 when any table diverged.
"""

from __future__ import annotations

import argparse
import sys

from ratelake import config as C
from ratelake.jobs.bronze import batch_to_bronze, catalog_sources, load_sources
from ratelake.jobs.gold import series_origins, silver_to_gold
from ratelake.jobs.silver import bronze_to_silver, quarantine_reasons
from ratelake.session import RunClock, build_session
from ratelake.sources.lake import Lake
from ratelake.streaming.ingest import Consumer, EventLog, counters_frame


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratelake.jobs")
    parser.add_argument("job", choices=["batch_to_bronze", "stream_to_bronze", "bronze_to_silver",
                                        "silver_to_gold"])
    parser.add_argument("--lake", required=True, help="root URI of the lake")
    parser.add_argument("--sources", help="folder of source tables, or of message files")
    parser.add_argument("--catalog", help="schema of source tables in a Spark catalog, instead of --sources")
    parser.add_argument("--pattern", default=None, help="file-name pattern of message files")
    parser.add_argument("--day", default=None, help="snapshot date, YYYY-MM-DD (default: today, UTC)")
    args = parser.parse_args(argv)

    spark = build_session()
    lake = Lake(spark, args.lake)
    clock = RunClock()
    log_root = lake.table_path("bronze", C.EVENT_LOG_TABLE)
    if args.job == "batch_to_bronze":
        sources = catalog_sources(spark, args.catalog) if args.catalog else load_sources(spark, args.sources)
        result = batch_to_bronze(spark, lake, sources, args.day, clock)
        result.report.show(truncate=False)
        return 0 if result.ok else 1
    if args.job == "stream_to_bronze":
        consumer = Consumer(spark, args.sources, log_root, f"{lake.root}/_checkpoints/stream_to_bronze",
                            pattern=args.pattern)
        counters_frame(spark, consumer.drain()).show(truncate=False)
        return 0
    if args.job == "bronze_to_silver":
        report = bronze_to_silver(spark, lake, EventLog(spark, log_root), args.day, clock)
    else:
        report = silver_to_gold(spark, lake, args.day, clock)
    rows = report.collect()
    report.show(truncate=False)
    (quarantine_reasons if args.job == "bronze_to_silver" else series_origins)(lake).show(truncate=False)
    return 0 if all(r["status"] == "OK" for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
