"""Named queries over structured JSON request records (table ``json_log_records``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import json_records as ops
from accesslens.plans.ingest import read_log_table, read_quarantine, write_log_batch
from accesslens.session import new_work_path, use_utc
from accesslens.sources.tables import read_table
from accesslens.sources.versioned import new_version


def _records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "json_log_records")


def flatten_log_records(spark: SparkSession, base: str) -> DataFrame:
    """Structured records flattened into 23 typed fields with defaults."""
    return ops.flatten_log_records(_records(spark, base))


def clean_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Each record's ISO time text as a whole-second wall-clock timestamp."""
    return ops.clean_timestamps(_records(spark, base))


def _held_ids(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """The ``record_id`` of every record that either table holds; a table not written yet holds none."""
    ids = spark.createDataFrame([], "record_id long")
    for read in (lambda: read_log_table(spark, table), lambda: read_quarantine(spark, quarantine, "payload")):
        try:
            ids = ids.unionByName(read().select("record_id"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return ids


def ingest_json_records(records: DataFrame, table: str, quarantine: str) -> None:
    """Load structured request records into a log table of their own, each once however often delivered.

    Only records that neither table holds are added.  So a run over the same
    input changes nothing, and one after a failure adds what is missing.
    """
    new = records.join(_held_ids(records.sparkSession, table, quarantine), "record_id", "left_anti")
    rows = ops.records_as_logs(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_log_batch(rows, table, quarantine, new_version(), raw="payload")
    finally:
        rows.unpersist()


def json_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load all structured records into a fresh log table and return its rows."""
    root = new_work_path(spark, "json-logs")
    ingest_json_records(_records(spark, base), f"{root}/logs", f"{root}/quarantine")
    return read_log_table(spark, f"{root}/logs")
