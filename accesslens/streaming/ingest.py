"""Streaming ingest of raw log records into the log table and quarantine.

The job is stateless: each micro-batch is parsed by the same expressions
as the batch job and appended with :func:`write_log_batch` under its batch
id.  A batch replayed after a failure is appended again as a newer version
of that batch, which readers take instead of the earlier attempt, so the
output reads exactly-once although the sink is a plain file table; progress
lives in the checkpoint, so a restart resumes where it stopped.  Late
records are never dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.access_logs import accepted_rows, parse_records
from accesslens.plans.ingest import write_log_batch
from accesslens.sources.jdbc import log_rows_for_jdbc, write_jdbc_with_retries
from accesslens.sources.versioned import stream_batch_key


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def ingest_stream(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None, console_rows: int = 20, tz: str = "wall") -> StreamingQuery:
    """Start the ingest query; ``trigger`` takes ``DataStreamWriter.trigger`` keywords.

    Each micro-batch is also printed to the console (its size and first
    ``console_rows`` rows; 0 turns printing off).
    """
    parsed = parse_records(records, tz)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_log_batch(batch, table_path, quarantine_path, stream_batch_key(checkpoint, batch_id))
            if console_rows:
                print(f"-- log ingest micro-batch {batch_id}: {batch.count()} records")
                accepted_rows(batch).show(console_rows, truncate=False)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ingest_stream_jdbc(records: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None, batch_size: int = 100, retries: int = 3,
                       interval: str = "1 second") -> StreamingQuery:
    """Insert accepted rows into a relational log table every ``interval``.

    Rows go in statements of ``batch_size`` with ``retries`` attempts; the
    relational sink is at-least-once, since a replayed batch inserts again.
    """
    logs = accepted_rows(parse_records(records))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_jdbc_with_retries(log_rows_for_jdbc(batch), url, table, properties, batch_size, retries)

    return (logs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
