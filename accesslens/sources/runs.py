"""Readers for benchmark-run sample tables with explicit schemas.

Run samples come as one table per layout (container stats, database
samples, dashboard timings, load results, collector snapshots), or as the
collectors' CSV files per run.  Schemas are stated, never inferred, so a
missing or empty input still yields a typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accesslens.sources.tables import table_path

RUN_KEYS = "architecture STRING, run_id STRING"

SCHEMAS = {
    "container_stats": "timestamp BIGINT, name STRING, cpu_perc STRING, mem_usage STRING, "
                       "mem_perc STRING, net_io STRING, block_io STRING, pids INT, " + RUN_KEYS,
    "db_samples": "timestamp BIGINT, query_count BIGINT, qps DOUBLE, avg_query_time_ms DOUBLE, "
                  "max_query_time_ms DOUBLE, min_query_time_ms DOUBLE, failed_queries BIGINT, "
                  "memory_usage BIGINT, read_bytes BIGINT, written_bytes BIGINT, read_rows BIGINT, "
                  "written_rows BIGINT, " + RUN_KEYS,
    "dashboard_timings": "timestamp BIGINT, dashboard_id STRING, load_time_ms BIGINT, "
                         "query_time_ms BIGINT, rendering_time_ms BIGINT, " + RUN_KEYS,
    "load_results": "timestamp BIGINT, requests_sent BIGINT, http_status STRING, "
                    "response_time_ms BIGINT, " + RUN_KEYS,
    "collector_snapshots": "snapshot_id BIGINT, run_id STRING, architecture STRING, timestamp BIGINT, "
                           "kind STRING, text STRING, value DOUBLE",
}

# Column layouts of the collectors' per-run CSV files (without run keys).
CSV_SCHEMAS = {
    "docker_stats": "timestamp BIGINT, name STRING, cpu_perc STRING, mem_usage STRING, "
                    "mem_perc STRING, net_io STRING, block_io STRING, pids INT",
    "topic_metrics": "timestamp BIGINT, topic STRING, partition INT, leader INT, replicas STRING, "
                     "isr STRING, offsets BIGINT, lag BIGINT",
    "query_metrics": "timestamp BIGINT, query_count BIGINT, qps DOUBLE, avg_query_time_ms DOUBLE, "
                     "max_query_time_ms DOUBLE, min_query_time_ms DOUBLE, failed_queries BIGINT, "
                     "memory_usage BIGINT, read_bytes BIGINT, written_bytes BIGINT, read_rows BIGINT, "
                     "written_rows BIGINT",
    "dashboard_metrics": "timestamp BIGINT, dashboard_id STRING, load_time_ms BIGINT, "
                         "query_time_ms BIGINT, rendering_time_ms BIGINT",
    "load_results": "timestamp BIGINT, requests_sent BIGINT, http_status STRING, response_time_ms BIGINT",
}


def read_run_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one run sample table with its stated schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_run_samples(spark: SparkSession, runs: dict[tuple[str, str], str], kind: str) -> DataFrame:
    """Read one CSV layout for many runs into one table.

    ``runs`` maps ``(architecture, run_id)`` to the CSV path of that run.
    Files are read with a header and the layout's schema; ``datetime`` is
    derived from epoch seconds.  A run without a file contributes no rows,
    and no runs give a typed empty table.
    """
    schema = StructType.fromDDL(CSV_SCHEMAS[kind])
    out = spark.createDataFrame([], StructType.fromDDL(CSV_SCHEMAS[kind] + ", " + RUN_KEYS))
    for (arch, run_id), path in runs.items():
        try:
            df = spark.read.schema(schema).option("header", True).csv(path)
            df.schema  # resolves the path now, so a missing file is skipped
        except Exception as err:  # missing path: that run simply has no rows
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            continue
        out = out.unionByName(df.withColumn("architecture", F.lit(arch)).withColumn("run_id", F.lit(run_id)))
    return out.withColumn("datetime", F.timestamp_seconds("timestamp"))
