"""Flatten structured JSON request records into fixed typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.access_log import over_limits
from accesslens.functions.json_records import (RECORD_FIELDS, is_object, parse_record,
                                               typed_field, wall_clock_iso)


def _objects(records: DataFrame) -> DataFrame:
    parsed = records.select("record_id", parse_record(F.col("payload")).alias("p"))
    return parsed.filter(is_object(F.col("p")))


def flatten_log_records(records: DataFrame) -> DataFrame:
    """One row of 23 typed fields per payload that is a JSON object.

    Missing keys and explicit nulls take the default ('' or 0); extra keys
    are ignored; repeated rows stay repeated.
    """
    p = F.col("p")
    return _objects(records).select(
        "record_id", *[typed_field(p, n, k).alias(n) for n, k in RECORD_FIELDS])


def clean_timestamps(records: DataFrame) -> DataFrame:
    """``record_id``, the payload's ``ts`` text and its whole-second wall clock."""
    ts_text = F.col("p").getField("ts")
    return _objects(records).select("record_id", ts_text.alias("ts_text"),
                                    wall_clock_iso(ts_text).alias("ts"))


def records_as_logs(records: DataFrame) -> DataFrame:
    """Each record once, in the log table's columns, with ``payload`` and ``reject_reason`` (NULL when accepted).

    Rows with one ``record_id`` are copies.  Reasons, the first that applies:
    ``not_json``, ``bad_time`` and ``too_long`` (a text over the log table's limit).
    """
    p = F.col("p")
    read = records.dropDuplicates(["record_id"]).select("record_id", "payload", "received_at", parse_record(F.col("payload")).alias("p"))
    fields = read.select("record_id", "payload", "received_at", is_object(p).alias("_object"), wall_clock_iso(p.getField("ts")).alias("time"),
                         *[typed_field(p, n, k).alias(n) for n, k in RECORD_FIELDS if n != "ts"])
    rows = fields.select(
        "record_id", "time", F.col("remote_ip").alias("ip"), F.col("http_method").alias("method"),
        (F.col("latency_us") / 1_000_000).cast("float").alias("response_time"), F.col("url_path").alias("url"),
        F.when(F.col("url_query") == "", "-").otherwise(F.col("url_query")).alias("param"), F.col("http_version").alias("protocol"),
        F.col("response_status").alias("response_code"), F.col("response_size").alias("response_byte"), "user_agent",
        F.date_trunc("second", "received_at").alias("ingestion_time"), "payload", "_object")
    long = over_limits(*[F.col(c) for c in ("ip", "method", "url", "protocol", "user_agent")])
    return rows.withColumn("reject_reason", F.when(~F.col("_object"), "not_json").when(F.isnull("time"), "bad_time")
                           .when(long, "too_long")).drop("_object")
