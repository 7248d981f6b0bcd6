"""Typed tables from raw collector snapshots of benchmark runs.

Each snapshot row holds one collector reading as text (``kind`` says which):
cache-server info dumps, job and dashboard listings as JSON, broker topic
and consumer-group listings as aligned text, database counters and JMX
attribute readings.  Every parser is a native expression, so snapshots of
any number of runs are reshaped in parallel, one row at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["snapshot_id", "run_id", "timestamp"]

# Fields pulled from cache-server info dumps, with their types.
INFO_FIELDS = {
    "connected_clients": "bigint",
    "used_memory": "bigint",
    "used_memory_rss": "bigint",
    "used_memory_peak": "bigint",
    "used_cpu_sys": "double",
    "used_cpu_user": "double",
    "rejected_connections": "bigint",
    "keyspace_hits": "bigint",
    "keyspace_misses": "bigint",
    "expired_keys": "bigint",
    "evicted_keys": "bigint",
    "total_commands_processed": "bigint",
    "instantaneous_ops_per_sec": "bigint",
}

# Database counter names and the columns they become.
DB_COUNTERS = {
    "Query": "query_count",
    "QueryPerSecond": "qps",
    "MemoryTracking": "memory_usage",
    "ReadBufferFromFileDescriptorRead": "read_bytes",
    "WriteBufferFromFileDescriptorWrite": "written_bytes",
    "ReadCompressedBytes": "read_rows",
    "WrittenRows": "written_rows",
}

# JMX exporter rules for the message broker, in order; the first whose
# pattern matches the whole attribute name wins.  Names and label names are
# lower-cased on output.  (pattern, metric name, labels, type)
JMX_RULES = [
    ("kafka.server<type=BrokerTopicMetrics, name=(.+)PerSec, topic=(.+)><>Count",
     "kafka_server_brokertopicmetrics_$1_total", {"topic": "$2"}, "COUNTER"),
    ("kafka.server<type=BrokerTopicMetrics, name=(.+)PerSec><>Count",
     "kafka_server_brokertopicmetrics_$1_total", {}, "COUNTER"),
    ("kafka.consumer<type=consumer-fetch-manager-metrics, client-id=(.+)><>(.+)",
     "kafka_consumer_fetch_manager_$2", {"client_id": "$1"}, "GAUGE"),
    ("kafka.producer<type=producer-metrics, client-id=(.+)><>(.+)",
     "kafka_producer_$2", {"client_id": "$1"}, "GAUGE"),
    ("kafka.network<type=RequestMetrics, name=(.+), request=(.+)><>(.+)",
     "kafka_network_requestmetrics_$1_$3", {"request": "$2"}, "GAUGE"),
    ("kafka.log<type=LogSize, name=Size, topic=(.+), partition=(.+)><>Value",
     "kafka_log_size_bytes", {"topic": "$1", "partition": "$2"}, "GAUGE"),
    ("kafka.server<type=ReplicaManager, name=(.+)><>Value",
     "kafka_server_replicamanager_$1", {}, "GAUGE"),
    ("kafka.controller<type=KafkaController, name=(.+)><>Value",
     "kafka_controller_$1", {}, "GAUGE"),
    ("java.lang<type=Memory><(.+)>(.+)",
     "kafka_jvm_memory_$2", {"area": "$1"}, "GAUGE"),
    ("java.lang<type=GarbageCollector, name=(.+)><>(.+)",
     "kafka_jvm_gc_$2", {"gc_name": "$1"}, "GAUGE"),
    ("kafka.server<type=(.+), name=(.+)><>Value",
     "kafka_server_$1_$2", {}, "GAUGE"),
]


def of_kind(snapshots: DataFrame, kind: str) -> DataFrame:
    return snapshots.filter(F.col("kind") == kind)


def _info_value(text: Column, key: str) -> Column:
    pattern = r"(?md)^" + re.escape(key) + r":([^\n]*)"
    return F.when(text.rlike(pattern), F.regexp_replace(F.regexp_extract(text, pattern, 1), "\r", ""))


def parse_info_snapshots(snapshots: DataFrame) -> DataFrame:
    """One typed row per cache-server info dump.

    A field's value is the rest of the first line starting with
    ``<field>:``; missing lines and non-numbers give NULL.  ``keyspace_db0``
    is the ``db0:`` line with ``,`` turned into ``;``.
    """
    text = F.col("text")
    fields = [_info_value(text, k).try_cast(t).alias(k) for k, t in INFO_FIELDS.items()]
    db0 = F.translate(_info_value(text, "db0"), ",", ";").alias("keyspace_db0")
    return of_kind(snapshots, "redis_info").select(*KEYS, *fields, db0)


JOBS_SCHEMA = ("jobs ARRAY<STRUCT<jid: STRING, name: STRING, state: STRING, "
               "`start-time`: BIGINT, duration: BIGINT>>")


def flatten_job_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per job listed in each job-overview snapshot.

    Snapshots without a ``jobs`` array (error objects, unparsable text)
    give no rows.
    """
    jobs = F.from_json(F.col("text"), JOBS_SCHEMA).getField("jobs")
    return of_kind(snapshots, "flink_jobs").select(*KEYS, F.explode(jobs).alias("j")).select(
        *KEYS,
        F.col("j.jid").alias("job_id"), F.col("j.name").alias("job_name"),
        F.col("j.state").alias("status"), F.col("j.`start-time`").alias("start_time"),
        F.col("j.duration").alias("duration"))


def dashboard_uids(snapshots: DataFrame) -> DataFrame:
    """The uid of every ``dash-db`` entry of each dashboard-search snapshot."""
    entries = F.from_json(F.col("text"), "ARRAY<STRUCT<uid: STRING, type: STRING>>")
    return (of_kind(snapshots, "grafana_search").select(*KEYS, F.explode(entries).alias("e"))
            .filter(F.col("e.type") == "dash-db").select(*KEYS, F.col("e.uid").alias("uid")))


def _lines_as_tokens(snapshots: DataFrame) -> DataFrame:
    lines = snapshots.select(*KEYS, F.explode(F.split(F.col("text"), "\n")).alias("line"))
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+$", "")
    return lines.select(*KEYS, F.when(trimmed != "", F.split(trimmed, r"[ \t\r]+")).alias("tok"))


def _after(tokens: Column, label: str) -> Column:
    pos = F.array_position(tokens, label)
    return F.when(pos > 0, F.try_element_at(tokens, (pos + 1).cast("int")))


def parse_topic_listings(snapshots: DataFrame) -> DataFrame:
    """One row per partition line of each topic description."""
    tok = F.col("tok")
    return (_lines_as_tokens(of_kind(snapshots, "topic_listing"))
            .filter(F.array_contains(tok, "Partition:"))
            .select(*KEYS,
                    _after(tok, "Topic:").alias("topic"),
                    _after(tok, "Partition:").try_cast("int").alias("partition"),
                    _after(tok, "Leader:").try_cast("int").alias("leader"),
                    _after(tok, "Replicas:").alias("replicas"),
                    _after(tok, "Isr:").alias("isr")))


def parse_consumer_listings(snapshots: DataFrame) -> DataFrame:
    """One row per group-partition line of each consumer-group description."""
    tok = F.col("tok")

    def field(i: int) -> Column:
        return F.try_element_at(tok, F.lit(i))

    return (_lines_as_tokens(of_kind(snapshots, "consumer_listing"))
            .filter(tok.isNotNull() & (field(1) != "GROUP"))
            .select(*KEYS,
                    field(1).alias("group"), field(2).alias("topic"),
                    field(3).try_cast("int").alias("partition"),
                    field(4).try_cast("bigint").alias("current_offset"),
                    field(5).try_cast("bigint").alias("log_end_offset"),
                    field(6).try_cast("bigint").alias("lag")))


def pivot_db_counters(snapshots: DataFrame, counters: dict[str, str] = DB_COUNTERS) -> DataFrame:
    """One wide row per run and time from counters read one per row.

    The largest reading of a name at one time counts; a counter missing, NULL or
    without a whole part (NaN) at that time gives 0.  The pivot values are listed, so no extra
    pass is needed to find them.
    """
    wide = (of_kind(snapshots, "db_counter")
            .groupBy("run_id", "timestamp").pivot("text", list(counters)).agg(F.max("value")))
    cols = []
    for name, col in counters.items():
        t = "double" if col == "qps" else "bigint"
        cols.append(F.coalesce(F.col(f"`{name}`").try_cast(t), F.lit(0).cast(t)).alias(col))
    return wide.select("run_id", "timestamp", *cols)


def _safe_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), "[^a-z0-9:_]+", "_")


def relabel_metrics(snapshots: DataFrame, rules=JMX_RULES) -> DataFrame:
    """Named, labelled samples from JMX attribute readings.

    Returns ``snapshot_id, run_id, timestamp, metric, labels, type,
    value``; labels are in the stored text form with keys ascending.
    Readings no rule matches are dropped, as the exporter drops them.
    """
    text = F.col("text")
    choice = None
    for pattern, name, labels, kind in rules:
        anchored = "^" + pattern + "$"
        metric = _safe_name(F.regexp_replace(text, anchored, name))
        pairs = sorted((k.lower(), v) for k, v in labels.items())
        label_text = F.concat(F.lit("{"), F.concat_ws(",", *[
            F.concat(F.lit(k + '="'), F.regexp_replace(text, anchored, v), F.lit('"')) for k, v in pairs
        ]), F.lit("}"))
        out = F.struct(metric.alias("metric"), label_text.alias("labels"), F.lit(kind.lower()).alias("type"))
        cond = text.rlike(anchored)
        choice = F.when(cond, out) if choice is None else choice.when(cond, out)
    return (of_kind(snapshots, "jmx").select(*KEYS, choice.alias("m"), "value")
            .filter(F.col("m").isNotNull())
            .select(*KEYS, "m.metric", "m.labels", "m.type", "value"))
