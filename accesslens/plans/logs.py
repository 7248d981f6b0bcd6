"""Named queries over raw access-log records (table ``access_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.functions.sql_functions import register_sql_functions
from accesslens.operators import access_logs as ops
from accesslens.operators import log_stats, routes, visits
from accesslens.plans import ingest
from accesslens.session import new_work_path, use_utc
from accesslens.sources.tables import read_table
from accesslens.sources.versioned import append_version, read_latest


def _records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "access_records")


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_access_logs(_records(spark, base))


def parse_access_logs(spark: SparkSession, base: str) -> DataFrame:
    """The log table: one typed row per accepted record, wall-clock time."""
    return _logs(spark, base)


def parse_access_logs_utc(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`parse_access_logs` with the written zone offset applied to time."""
    return ops.parse_access_logs(_records(spark, base), tz="utc")


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every record parsing does not accept, with its raw line and first failing check."""
    return ops.log_rejects(_records(spark, base))


def stored_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the log table: the stored-rows gauge."""
    return log_stats.stored_row_count(_logs(spark, base))


def ingestion_slice(spark: SparkSession, base: str) -> DataFrame:
    """The earliest-ingested slice (skip 2, keep 1,000,000) with each row's latency."""
    return log_stats.ingestion_slice(_logs(spark, base))


def ingestion_latency(spark: SparkSession, base: str) -> DataFrame:
    """Exact ingestion-latency summary over the earliest-ingested slice."""
    return log_stats.ingestion_latency(_logs(spark, base))


def ingestion_latency_approx(spark: SparkSession, base: str) -> DataFrame:
    """Ingestion-latency summary over all rows after the first two, approximate percentiles."""
    return log_stats.ingestion_latency(_logs(spark, base), limit=None, exact=False)


def web_log_stats_1m(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute traffic rollup with slow-request bands."""
    return log_stats.web_log_stats_1m(_logs(spark, base))


def interface_stats_1m(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute, per-URL-path traffic rollup."""
    return log_stats.interface_stats_1m(_logs(spark, base))


def ip_stats_1m(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute, per-client-address traffic rollup."""
    return log_stats.ip_stats_1m(_logs(spark, base))


def parse_log_sql_function(spark: SparkSession, base: str) -> DataFrame:
    """Register ``parse_log`` for SQL and apply it to every raw record."""
    records = _records(spark, base)
    register_sql_functions(spark)
    return records.selectExpr("record_id", "parse_log(line) AS parsed")


def log_ingest_batch(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch ingest into a fresh location and return the log table."""
    records = _records(spark, base)
    root = new_work_path(spark, "log-ingest")
    table, quarantine = f"{root}/logs", f"{root}/quarantine"
    ingest.log_ingest_batch(records, table, quarantine, batch_id="batch-0")
    return ingest.read_log_table(spark, table)


def rollup_tables_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the three rollup tables in a fresh location and return their rows."""
    logs = _logs(spark, base)
    out = new_work_path(spark, "rollups")
    ingest.rollup_tables_refresh(logs, out)
    return ingest.read_rollups_long(spark, out)


def route_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests, errors, response-time percentiles and bytes per day, method and API route."""
    return routes.route_daily_report(_logs(spark, base))


def traffic_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Minutes in which a route's request count leaves its usual range."""
    return routes.traffic_anomalies(_logs(spark, base))


def client_visits(spark: SparkSession, base: str) -> DataFrame:
    """Write every client's visits as a table and return its rows."""
    out = new_work_path(spark, "client-visits")
    found = visits.client_visits(_logs(spark, base))
    append_version(found, out)
    return read_latest(spark, out, schema=", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema))
