"""Group the log table's requests into visits of each client.

A visit ends where a client is silent for longer than :data:`SILENCE_SECONDS`.
Rows of a client in one time slot of that width are never further apart, so they
always share a visit.  The log is therefore first reduced to one row per client,
slot and page, and only the slots are put in order: a client that sends a large
share of all requests costs its slots, not its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import new_work_path

SILENCE_SECONDS = 30 * 60


def client_visits(logs: DataFrame) -> DataFrame:
    """One row per visit: its client, length, requests, errors, traffic, and first and last page.

    A client is an address with a user agent; both may be NULL, which is a value
    of its own.  Rows of one second are ordered by ``record_id``.
    """
    spark = logs.sparkSession
    place = F.struct("time", "record_id", "url")
    # Written down, as both the order of the slots and the visits' pages come from it.
    path = new_work_path(spark, "client-pages")
    (logs.groupBy(F.struct("ip", "user_agent").alias("client"),
                  F.floor(F.unix_seconds("time") / SILENCE_SECONDS).alias("slot"), "url")
     .agg(F.count("*").alias("n"), F.count_if(F.col("response_code").between(400, 599)).alias("errors"),
          F.sum("response_byte").alias("bytes"), F.min(place).alias("first"), F.max(place).alias("last"))
     .write.parquet(path))
    pages = spark.read.parquet(path)

    in_order = Window.partitionBy("client").orderBy("slot")
    slots = pages.groupBy("client", "slot").agg(F.min("first.time").alias("start"), F.max("last.time").alias("end"))
    silence = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order))
    opened = F.when(F.coalesce(silence > SILENCE_SECONDS, F.lit(True)), F.col("start"))
    slots = slots.withColumn("opened", opened).select(
        "client", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("start_time"))
    return pages.join(slots, ["client", "slot"]).groupBy("client", "start_time").agg(
        F.max("last").alias("last"), F.sum("n").alias("request_count"), F.sum("errors").alias("error_count"),
        F.count_distinct("url").alias("distinct_urls"), F.sum("bytes").alias("response_bytes"), F.min("first").alias("first"),
    ).select("client.ip", "client.user_agent", "start_time", F.col("last.time").alias("end_time"), "request_count", "error_count",
             "distinct_urls", "response_bytes", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))
