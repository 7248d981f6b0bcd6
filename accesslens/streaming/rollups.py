"""Per-minute rollups kept up to date on a stream of log rows.

One stateful aggregation computes all three rollups with grouping sets:
per minute, per minute and URL path, and per minute and client address.
An event-time watermark closes a minute once the largest time seen has
passed its end by the allowed lateness; each closed minute is emitted once
(append mode) and rows arriving later than that are dropped by the stream.
The batch job over the stored log table repairs such minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.sources.versioned import append_version, new_version, read_latest

GROUPING = {3: "web", 1: "interface", 2: "ip"}


def minute_rollups(logs: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Streaming (or batch) aggregate of all three rollups, keyed by ``grouping``."""
    rt = F.col("response_time").cast("string").cast("double")
    wm = logs.withWatermark("time", lateness).select(
        F.window("time", "1 minute").alias("w"), "url", "ip", rt.alias("rt"))
    agg = wm.groupingSets(
        [[F.col("w")], [F.col("w"), F.col("url")], [F.col("w"), F.col("ip")]], "w", "url", "ip"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("request_count"),
        F.avg("rt").alias("avg_response_time"),
        F.min("rt").alias("min_response_time"),
        F.max("rt").alias("max_response_time"),
        F.count_if((F.col("rt") >= 1) & (F.col("rt") < 5)).alias("band_1_5s"),
        F.count_if((F.col("rt") >= 5) & (F.col("rt") <= 10)).alias("band_5_10s"),
        F.count_if(F.col("rt") > 10).alias("band_10s_plus"),
    )
    return agg.select(F.col("w.start").alias("timestamp"), "url", "ip", "gid", "request_count",
                      "avg_response_time", "min_response_time", "max_response_time",
                      "band_1_5s", "band_5_10s", "band_10s_plus")


def split_rollups(agg: DataFrame) -> dict[str, DataFrame]:
    """The ``web``, ``interface`` and ``ip`` tables of :func:`minute_rollups` output."""
    common = ["request_count", "avg_response_time", "min_response_time", "max_response_time"]
    return {
        "web": agg.filter(F.col("gid") == 3).select(
            "timestamp", *common, "band_1_5s", "band_5_10s", "band_10s_plus"),
        "interface": agg.filter(F.col("gid") == 1).select(
            "timestamp", F.col("url").alias("interface"), *common),
        "ip": agg.filter(F.col("gid") == 2).select(
            "timestamp", F.col("ip").alias("ip_address"), *common),
    }


def stream_minute_rollups(logs: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 minute",
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the rollup query; closed minutes are appended under ``out_path/<rollup>``.

    The tables have the layout of the batch refresh: each micro-batch's
    minutes are appended as a new version, and readers take every minute from
    its newest version.  So a replayed batch takes the place of its own earlier
    output, and a batch repair that of the minutes it covers.
    """
    agg = minute_rollups(logs, lateness)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            version = new_version()
            for name, df in split_rollups(batch).items():
                append_version(df.withColumn("date", F.to_date("timestamp")), f"{out_path}/{name}", ["date"], version)
        finally:
            batch.unpersist()

    writer = agg.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_stream_rollup(spark, out_path: str, name: str) -> DataFrame:
    """One rollup table, each minute from its newest version."""
    return read_latest(spark, f"{out_path}/{name}", ["date", "timestamp"]).drop("date")
