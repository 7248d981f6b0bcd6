"""Loading rotated log files into the log table.

Lines get their ``record_id`` from the load that first took their file and
their place in it, counted over all its files.  A load that is repeated after a
failure takes the same files again, so it gives the same ids however Spark
then splits them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.access_logs import parse_records
from accesslens.plans.ingest import write_log_batch
from accesslens.sources.streams import read_log_files
from accesslens.sources.versioned import stream_batch_key

#: Lines that one load may take; its number stands above them in the ids.
LOAD_LINES = 1 << 40
#: Up to so many splits, their first line numbers are broadcast.
BROADCAST_SPLITS = 100_000


def number_lines(lines: DataFrame, load: int) -> DataFrame:
    """Add ``record_id`` to lines with ``source_file`` and ``block_start``, in the order of both.

    ``lines`` is read twice and should be persisted.  Only one row per file
    split is ordered; lines keep the order in which their split is read.
    """
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    split = ["source_file", "block_start"]
    # A few rows per gigabyte of logs, so one task can order them all.
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n").persist()
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return lines.join(splits, split).withColumn(
        "record_id", F.lit(load * LOAD_LINES) + F.col("_before") + F.col("_at") - F.col("_first")).drop("_at", "_first", "_before")


def _load(lines: DataFrame, load: int, table_path: str, quarantine_path: str, batch_id: str, tz: str) -> None:
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = number_lines(lines, load).select("record_id", "line", F.current_timestamp().alias("arrival_time"))
        write_log_batch(parse_records(records, tz), table_path, quarantine_path, batch_id)
    finally:
        lines.unpersist()


def ingest_log_files(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, checkpoint: str,
                     trigger: dict | None = None, max_files: int | None = None, tz: str = "wall") -> StreamingQuery:
    """Keep loading the log files that appear in ``folder`` and its subfolders.

    Accepted lines go to the log table, all others, empty ones included, to the
    quarantine with their reason.  Which files are done is kept in ``checkpoint``.
    """
    writer = read_log_files(spark, folder, streaming=True, max_files=max_files).writeStream.foreachBatch(
        lambda lines, load: _load(lines, load, table_path, quarantine_path, stream_batch_key(checkpoint, load), tz)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def load_log_files(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, batch_id: str, tz: str = "wall") -> None:
    """Load all log files in ``folder`` once, as one batch."""
    _load(read_log_files(spark, folder), 0, table_path, quarantine_path, batch_id, tz)
