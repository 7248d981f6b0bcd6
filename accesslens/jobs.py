"""Command-line entry points for the batch and streaming jobs.

Run with ``python -m accesslens.jobs <job> ...``, or
``spark-submit --py-files accesslens.zip accesslens/jobs.py <job> ...`` on a
cluster; every path may be any file system Spark can write to.  ``--help``
on a job lists its options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from accesslens.operators.access_logs import parse_access_logs
from accesslens.plans import ingest, panels, replay, runs, snapshots
from accesslens.session import use_utc
from accesslens.sources.log_table import compact_log_days
from accesslens.sources.runs import read_run_table
from accesslens.sources.streams import read_records_stream
from accesslens.sources.tables import read_table
from accesslens.sources.versioned import append_version, new_version
from accesslens.streaming.ingest import ingest_stream
from accesslens.streaming.log_files import ingest_log_files
from accesslens.streaming.rollups import stream_minute_rollups


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.interval}


def ingest_batch(spark: SparkSession, args) -> None:
    records = spark.read.parquet(args.records)
    ingest.log_ingest_batch(records, args.table, args.quarantine, batch_id=args.batch_id, tz=args.tz)


def ingest_streaming(spark: SparkSession, args) -> None:
    stream = read_records_stream(spark, args.records, args.max_files)
    ingest_stream(stream, args.table, args.quarantine, args.checkpoint, _trigger(args),
                  console_rows=args.console_rows, tz=args.tz).awaitTermination()


def ingest_files(spark: SparkSession, args) -> None:
    ingest_log_files(spark, args.folder, args.table, args.quarantine, args.checkpoint, _trigger(args), args.max_files).awaitTermination()


def compact_days(spark: SparkSession, args) -> None:
    compact_log_days(spark, args.table).orderBy("day").show(10_000)


def refresh_rollups(spark: SparkSession, args) -> None:
    days = args.days.split(",") if args.days else None
    ingest.rollup_tables_refresh(ingest.read_log_table(spark, args.table), args.out, days)


def stream_rollups(spark: SparkSession, args) -> None:
    logs = parse_access_logs(read_records_stream(spark, args.records, args.max_files))
    stream_minute_rollups(logs, args.out, args.checkpoint, args.lateness, _trigger(args)).awaitTermination()


def refresh_panels(spark: SparkSession, args) -> None:
    panels.panel_refresh(spark.read.parquet(args.samples), args.out)


def compare_benchmarks(spark: SparkSession, args) -> None:
    runs.run_benchmark_comparison(read_run_table(spark, args.tables, "container_stats"),
                                  read_run_table(spark, args.tables, "db_samples"),
                                  read_run_table(spark, args.tables, "dashboard_timings"), args.out)


def normalize_snapshots(spark: SparkSession, args) -> None:
    snapshots.normalize_snapshots(spark.read.parquet(args.snapshots), args.out)


def replay_requests(spark: SparkSession, args) -> None:
    tables = [read_table(spark, args.tables, t) for t in ("api_requests", "users", "contacts", "addresses")]
    outcomes, users, contacts, addresses = replay.apply_api_requests(*tables)
    version = new_version()
    for name, df in (("outcomes", outcomes), ("users", users), ("contacts", contacts), ("addresses", addresses)):
        append_version(df, f"{args.out}/{name}", version=version)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="accesslens.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, fn, help_text):
        s = sub.add_parser(name, help=help_text)
        s.set_defaults(fn=fn)
        return s

    s = job("ingest-batch", ingest_batch, "parse raw records into the log table and quarantine")
    s.add_argument("--records", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--batch-id", required=True)
    s.add_argument("--tz", choices=["wall", "utc"], default="wall")

    for name, fn, text in (("ingest-stream", ingest_streaming, "keep ingesting records as they land"),
                           ("stream-rollups", stream_rollups, "keep the minute rollups on arriving records")):
        s = job(name, fn, text)
        s.add_argument("--records", required=True, help="folder where record files land")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--max-files", type=int, default=None)
        s.add_argument("--once", action="store_true", help="process what is there, then stop")
        s.add_argument("--interval", default="1 second")
        if name == "ingest-stream":
            s.add_argument("--table", required=True)
            s.add_argument("--quarantine", required=True)
            s.add_argument("--console-rows", type=int, default=20)
            s.add_argument("--tz", choices=["wall", "utc"], default="wall")
        else:
            s.add_argument("--out", required=True)
            s.add_argument("--lateness", default="1 minute")

    s = job("ingest-files", ingest_files, "keep loading rotated log files as they appear")
    s.add_argument("--folder", required=True, help="folder where log files appear")
    s.add_argument("--table", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files", type=int, default=None)
    s.add_argument("--once", action="store_true", help="load what is there, then stop")
    s.add_argument("--interval", default="1 minute")

    s = job("compact-days", compact_days, "rewrite closed days of the log table into few files")
    s.add_argument("--table", required=True)

    s = job("refresh-rollups", refresh_rollups, "count minute rollups anew from the log table, in place")
    s.add_argument("--table", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--days", help="comma-separated dates to rebuild (default: all)")

    s = job("refresh-panels", refresh_panels, "evaluate all dashboard panels")
    s.add_argument("--samples", required=True)
    s.add_argument("--out", required=True)

    s = job("compare-benchmarks", compare_benchmarks, "compare the latest runs of both architectures")
    s.add_argument("--tables", required=True, help="folder holding the run sample tables")
    s.add_argument("--out", required=True)

    s = job("normalize-snapshots", normalize_snapshots, "turn collector snapshots into typed tables")
    s.add_argument("--snapshots", required=True)
    s.add_argument("--out", required=True)

    s = job("replay-requests", replay_requests, "replay the API request log against the snapshots")
    s.add_argument("--tables", required=True, help="folder holding api_requests, users, contacts, addresses")
    s.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"accesslens-{args.job}").getOrCreate()
    use_utc(spark)
    args.fn(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
