"""Message-queue connector for raw log lines (requires the Spark Kafka package).

The producer settings match the shipper's: acknowledgement by the leader,
snappy compression and three retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
    "kafka.retries": "3",
}


def kafka_lines_to_records(raw: DataFrame) -> DataFrame:
    """Map Kafka rows (partition, offset, timestamp, value) to raw log records.

    ``record_id`` packs partition and offset, so it is unique and stable
    across replays; ``arrival_time`` is the broker's record timestamp.
    """
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("line"))


def read_kafka_lines(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read one topic from its earliest offset as raw log records."""
    reader = (spark.readStream if streaming else spark.read).format("kafka").options(**{
        "kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"})
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return kafka_lines_to_records(reader.load())


def write_kafka_lines(lines: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of ``line`` values to ``topic``."""
    return (lines.select(F.col("line").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .options(**PRODUCER_OPTIONS)
            .option("checkpointLocation", checkpoint).start())
