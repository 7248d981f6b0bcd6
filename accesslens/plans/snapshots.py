"""Named queries and the normalize job over raw collector snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import snapshots as ops
from accesslens.session import new_work_path, use_utc
from accesslens.sources.runs import read_run_table
from accesslens.sources.versioned import append_version, new_version, read_latest

TYPED_TABLES = {
    "info": ops.parse_info_snapshots,
    "jobs": ops.flatten_job_snapshots,
    "dashboards": ops.dashboard_uids,
    "topics": ops.parse_topic_listings,
    "consumers": ops.parse_consumer_listings,
    "counters": ops.pivot_db_counters,
    "metrics": ops.relabel_metrics,
}


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_run_table(spark, base, "collector_snapshots")


def parse_info_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Cache-server info dumps as typed rows."""
    return ops.parse_info_snapshots(_snapshots(spark, base))


def flatten_job_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed stream-processing job."""
    return ops.flatten_job_snapshots(_snapshots(spark, base))


def dashboard_uids(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard ids (not folders) of each dashboard-search snapshot."""
    return ops.dashboard_uids(_snapshots(spark, base))


def parse_topic_listings(spark: SparkSession, base: str) -> DataFrame:
    """Topic partitions with leader, replicas and in-sync replicas."""
    return ops.parse_topic_listings(_snapshots(spark, base))


def parse_consumer_listings(spark: SparkSession, base: str) -> DataFrame:
    """Consumer-group partitions with offsets and lag."""
    return ops.parse_consumer_listings(_snapshots(spark, base))


def pivot_db_counters(spark: SparkSession, base: str) -> DataFrame:
    """Seven database counters as one wide row per run and time."""
    return ops.pivot_db_counters(_snapshots(spark, base))


def relabel_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Broker JMX readings as named, labelled counter and gauge samples."""
    return ops.relabel_metrics(_snapshots(spark, base))


def normalize_snapshots(snapshots: DataFrame, out_path: str) -> None:
    """Append every typed snapshot table under ``out_path/<table>`` as one new version.

    The raw snapshots are read once per table; each table is a narrow
    projection of its own kind of snapshot, filtered at the scan.
    """
    version = new_version()
    for name, build in TYPED_TABLES.items():
        append_version(build(snapshots), f"{out_path}/{name}", version=version)


def collector_snapshots_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Normalize all snapshots into a fresh location; return rows per written table."""
    out = new_work_path(spark, "snapshots")
    normalize_snapshots(_snapshots(spark, base), out)
    counts = [read_latest(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in TYPED_TABLES]
    return reduce(DataFrame.unionByName, counts)
