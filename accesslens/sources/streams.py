"""Stream and file sources of raw access-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "record_id BIGINT, kafka_partition INT, arrival_time TIMESTAMP, line STRING"


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records landing as Parquet files under ``path``, as a stream.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch so a backlog is worked off in steps of known size.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_log_files(spark: SparkSession, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Access-log text files in ``path`` and its subfolders (rotated files included), one record per line.

    Returns ``line``, ``source_file``, ``block_start`` (where the part of the
    file that was read in one piece starts) and ``arrival_time`` (the file's
    modification time).  ``max_files`` bounds a micro-batch of a stream.  Spark reads whole files: a file that is still
    being written is picked up once it is rotated into ``path``.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    df = reader.format("text").option("recursiveFileLookup", True).load(path)
    return df.select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("_metadata.file_modification_time").alias("arrival_time"))
