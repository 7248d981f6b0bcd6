"""Batch jobs over the log table: ingest raw records and refresh rollups.

Both jobs append date-partitioned Parquet as new versions and never delete
stored files: a rerun of the same batch adds a newer version that readers
take instead of the earlier one (idempotent after a failure), and a new
batch only adds partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.access_logs import LOG_COLUMNS, parse_records
from accesslens.operators.log_stats import interface_stats_1m, ip_stats_1m, web_log_stats_1m
from accesslens.session import new_work_path
from accesslens.sources.log_table import visible_rows
from accesslens.sources.versioned import append_version, new_version, read_latest

ROLLUP_COLUMNS = ("rollup", "timestamp", "group_value", "request_count",
                  "avg_response_time", "min_response_time", "max_response_time")

def write_log_batch(parsed: DataFrame, table_path: str, quarantine_path: str, batch_id: str, raw: str = "line") -> None:
    """Append one batch of parsed records: accepted rows to the log table,
    partitioned by request date, rejected rows, with the ``raw`` record, to the quarantine.

    Rows are keyed by ``ingest_batch``; writing a batch again (a retry)
    adds a newer version of that batch, which readers use instead of the
    earlier attempt, so retries never duplicate rows.  Accepted rows are
    sorted by time within each file, the table's sort key.
    """
    version = new_version()
    tagged = parsed.withColumn("ingest_batch", F.lit(str(batch_id)))
    accepted = (tagged.filter(F.col("reject_reason").isNull())
                .select(*LOG_COLUMNS, F.to_date("time").alias("date"), "ingest_batch")
                .sortWithinPartitions("time"))
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select("record_id", raw, "reject_reason", "ingest_batch")
    append_version(accepted, table_path, ["date", "ingest_batch"], version)
    append_version(rejected, quarantine_path, ["ingest_batch"], version)


def log_ingest_batch(records: DataFrame, table_path: str, quarantine_path: str,
                     batch_id: str, tz: str = "wall") -> None:
    """Parse and validate raw records once, then write both outputs.

    The parse is persisted so the two writes share one pass over the input;
    lost blocks are recomputed from the source.
    """
    parsed = parse_records(records, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_log_batch(parsed, table_path, quarantine_path, batch_id)
    finally:
        parsed.unpersist()


def read_log_table(spark, table_path: str) -> DataFrame:
    """The log table's rows (latest attempt of each batch), without storage columns."""
    return visible_rows(spark, table_path).select(*LOG_COLUMNS)


def read_quarantine(spark, quarantine_path: str, raw: str = "line") -> DataFrame:
    """The quarantine's rows (latest attempt of each batch)."""
    schema = f"record_id long, {raw} string, reject_reason string, ingest_batch string"
    return read_latest(spark, quarantine_path, ["ingest_batch"], schema).drop("ingest_batch")


def minute_rollups_long(logs: DataFrame) -> DataFrame:
    """The three per-minute rollups in one long table keyed by ``rollup``."""
    web = web_log_stats_1m(logs).select(
        F.lit("web").alias("rollup"), "timestamp", F.lit(None).cast("string").alias("group_value"),
        "request_count", "avg_response_time", "min_response_time", "max_response_time")
    iface = interface_stats_1m(logs).select(
        F.lit("interface").alias("rollup"), "timestamp", F.col("interface").alias("group_value"),
        "request_count", "avg_response_time", "min_response_time", "max_response_time")
    ip = ip_stats_1m(logs).select(
        F.lit("ip").alias("rollup"), "timestamp", F.col("ip_address").alias("group_value"),
        "request_count", "avg_response_time", "min_response_time", "max_response_time")
    return web.unionByName(iface).unionByName(ip)


def rollup_tables_refresh(logs: DataFrame, out_path: str, days: list | None = None) -> None:
    """Rebuild the rollup tables for the given request dates (all when None).

    Each of ``web``, ``interface`` and ``ip`` is appended under
    ``out_path/<rollup>``, partitioned by date, as a new version: for the
    minutes recomputed readers take the new rows instead of the stored ones,
    so late rows are repaired, other minutes are untouched and a rerun is
    idempotent.  Passing only the
    dates that received late rows reads just those partitions of a
    date-partitioned log table.  All three rollups come from one grouping-
    sets aggregate, so the log table is read once; the small aggregate is
    persisted for the three writes.
    """
    from accesslens.streaming.rollups import minute_rollups, split_rollups

    if days is not None:
        logs = logs.filter(F.to_date("time").isin(list(days)))
    agg = minute_rollups(logs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in split_rollups(agg).items():
            append_version(df.withColumn("date", F.to_date("timestamp")), f"{out_path}/{name}", ["date"])
    finally:
        agg.unpersist()


def read_rollups_long(spark, out_path: str) -> DataFrame:
    """The stored rollup tables in the long form of :func:`minute_rollups_long`."""
    web = read_latest(spark, f"{out_path}/web", ["date", "timestamp"]).drop("date")
    iface = read_latest(spark, f"{out_path}/interface", ["date", "timestamp"]).drop("date")
    ip = read_latest(spark, f"{out_path}/ip", ["date", "timestamp"]).drop("date")
    cols = ["timestamp", "request_count", "avg_response_time", "min_response_time", "max_response_time"]
    return (web.select(F.lit("web").alias("rollup"), F.lit(None).cast("string").alias("group_value"), *cols)
            .unionByName(iface.select(F.lit("interface").alias("rollup"),
                                      F.col("interface").alias("group_value"), *cols))
            .unionByName(ip.select(F.lit("ip").alias("rollup"),
                                   F.col("ip_address").alias("group_value"), *cols))
            .select(*ROLLUP_COLUMNS))


def rollup_repair(logs: DataFrame, out_path: str, minutes: DataFrame | None = None) -> DataFrame:
    """Count the minutes of stored rollups anew from the log table, in the same tables.

    That adds late rows, which the stream dropped, and minutes it has not closed.
    ``minutes`` (one column, ``timestamp``) limits the repair to these minutes;
    all others stay as they are.  Returns every rollup row after the repair with
    ``streamed_count``, its request count before, NULL where there was no row.
    """
    spark = logs.sparkSession
    # Written down first: two readings of one folder in a single query may share their list of files.
    counts = new_work_path(spark, "rollup-counts")
    read_rollups_long(spark, out_path).select(
        "rollup", "timestamp", F.col("group_value").alias("_group"), F.col("request_count").alias("streamed_count")).write.parquet(counts)
    before = spark.read.parquet(counts)
    if minutes is not None:
        logs = logs.join(minutes.select(F.col("timestamp").alias("_minute")).distinct(),
                         F.date_trunc("minute", "time") == F.col("_minute"), "left_semi")
    rollup_tables_refresh(logs, out_path)
    after = read_rollups_long(spark, out_path)
    same = [after[c] == before[c] for c in ("rollup", "timestamp")] + [after["group_value"].eqNullSafe(before["_group"])]
    return after.join(before, same, "left").select(*[after[c] for c in ROLLUP_COLUMNS], "streamed_count")
