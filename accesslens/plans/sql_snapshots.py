"""DuckDB SQL stating independently what they return, for the collector-snapshot and JSON record queries."""

_INFO_LONG = ["connected_clients", "used_memory", "used_memory_rss", "used_memory_peak"]
_INFO_LONG2 = ["rejected_connections", "keyspace_hits", "keyspace_misses", "expired_keys", "evicted_keys",
               "total_commands_processed", "instantaneous_ops_per_sec"]


def _info(key: str) -> str:
    pat = f"(?m)^{key}:([^\\n]*)"
    return (f"CASE WHEN regexp_matches(text, '{pat}') "
            f"THEN replace(regexp_extract(text, '{pat}', 1), chr(13), '') END")


PARSE_INFO_SNAPSHOTS_SQL = (
    "SELECT snapshot_id, run_id, timestamp, "
    + ", ".join(f"TRY_CAST({_info(k)} AS BIGINT) AS {k}" for k in _INFO_LONG) + ", "
    + ", ".join(f"TRY_CAST({_info(k)} AS DOUBLE) AS {k}" for k in ["used_cpu_sys", "used_cpu_user"]) + ", "
    + ", ".join(f"TRY_CAST({_info(k)} AS BIGINT) AS {k}" for k in _INFO_LONG2) + ", "
    + f"replace({_info('db0')}, ',', ';') AS keyspace_db0 "
    + "FROM collector_snapshots WHERE kind = 'redis_info'"
)

FLATTEN_JOB_SNAPSHOTS_SQL = """
WITH s AS (SELECT snapshot_id, run_id, timestamp,
                  CASE WHEN json_valid(text) THEN json_extract(text, '$.jobs') END AS jobs
           FROM collector_snapshots WHERE kind = 'flink_jobs'),
j AS (SELECT snapshot_id, run_id, timestamp, unnest(CAST(jobs AS JSON[])) AS job
      FROM s WHERE json_type(jobs) = 'ARRAY')
SELECT snapshot_id, run_id, timestamp,
       json_extract_string(job, '$.jid') AS job_id, json_extract_string(job, '$.name') AS job_name,
       json_extract_string(job, '$.state') AS status,
       TRY_CAST(json_extract_string(job, '$."start-time"') AS BIGINT) AS start_time,
       TRY_CAST(json_extract_string(job, '$.duration') AS BIGINT) AS duration
FROM j
"""

DASHBOARD_UIDS_SQL = """
WITH s AS (SELECT snapshot_id, run_id, timestamp, CASE WHEN json_valid(text) THEN text::JSON END AS doc
           FROM collector_snapshots WHERE kind = 'grafana_search'),
e AS (SELECT snapshot_id, run_id, timestamp, unnest(CAST(doc AS JSON[])) AS entry
      FROM s WHERE json_type(doc) = 'ARRAY')
SELECT snapshot_id, run_id, timestamp, json_extract_string(entry, '$.uid') AS uid
FROM e WHERE json_extract_string(entry, '$.type') = 'dash-db'
"""

_TOKENS = """
WITH l AS (SELECT snapshot_id, run_id, timestamp, unnest(string_split(text, chr(10))) AS line
           FROM collector_snapshots WHERE kind = '{kind}'),
t AS (SELECT snapshot_id, run_id, timestamp,
             regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS trimmed FROM l)
SELECT snapshot_id, run_id, timestamp,
       CASE WHEN trimmed <> '' THEN regexp_split_to_array(trimmed, '[ \\t\\r]+') END AS tok FROM t
"""


def _after(label: str) -> str:
    return f"CASE WHEN list_position(tok, '{label}') > 0 THEN tok[list_position(tok, '{label}') + 1] END"


PARSE_TOPIC_LISTINGS_SQL = f"""
SELECT snapshot_id, run_id, timestamp, {_after('Topic:')} AS topic,
       TRY_CAST({_after('Partition:')} AS INTEGER) AS partition,
       TRY_CAST({_after('Leader:')} AS INTEGER) AS leader,
       {_after('Replicas:')} AS replicas, {_after('Isr:')} AS isr
FROM ({_TOKENS.format(kind='topic_listing')}) x WHERE list_contains(tok, 'Partition:')
"""

PARSE_CONSUMER_LISTINGS_SQL = f"""
SELECT snapshot_id, run_id, timestamp, tok[1] AS "group", tok[2] AS topic,
       TRY_CAST(tok[3] AS INTEGER) AS partition, TRY_CAST(tok[4] AS BIGINT) AS current_offset,
       TRY_CAST(tok[5] AS BIGINT) AS log_end_offset, TRY_CAST(tok[6] AS BIGINT) AS lag
FROM ({_TOKENS.format(kind='consumer_listing')}) x WHERE tok IS NOT NULL AND tok[1] <> 'GROUP'
"""


def _counter(name: str, kind: str) -> str:
    v = f"max(value) FILTER (WHERE text = '{name}')"
    if kind == "DOUBLE":
        return f"coalesce({v}, 0)::DOUBLE"
    return f"coalesce(CAST(trunc({v}) AS BIGINT), 0)"


PIVOT_DB_COUNTERS_SQL = f"""
SELECT run_id, timestamp,
       {_counter('Query', 'BIGINT')} AS query_count,
       {_counter('QueryPerSecond', 'DOUBLE')} AS qps,
       {_counter('MemoryTracking', 'BIGINT')} AS memory_usage,
       {_counter('ReadBufferFromFileDescriptorRead', 'BIGINT')} AS read_bytes,
       {_counter('WriteBufferFromFileDescriptorWrite', 'BIGINT')} AS written_bytes,
       {_counter('ReadCompressedBytes', 'BIGINT')} AS read_rows,
       {_counter('WrittenRows', 'BIGINT')} AS written_rows
FROM collector_snapshots WHERE kind = 'db_counter' GROUP BY 1, 2
"""

_TEXT_FIELDS = ["ts", "remote_ip", "host", "http_method", "request_uri", "url_path", "url_query", "http_version",
                "user_agent", "device_family", "country", "referrer", "request_id", "msg", "level"]
_INT_FIELDS = ["encoded_http_method", "encoded_http_version", "response_status", "encoded_status",
               "response_size", "encoded_device", "encoded_country"]
_ORDER = ["ts", "remote_ip", "latency_us", "host", "http_method", "encoded_http_method", "request_uri",
          "url_path", "url_query", "http_version", "encoded_http_version", "response_status", "encoded_status",
          "response_size", "user_agent", "device_family", "encoded_device", "country", "encoded_country",
          "referrer", "request_id", "msg", "level"]


def _json_field(name: str) -> str:
    raw = f"json_extract_string(payload, '$.\"{name}\"')"
    if name in _TEXT_FIELDS:
        return f"coalesce({raw}, '') AS {name}"
    if name == "latency_us":
        return f"coalesce(TRY_CAST({raw} AS DOUBLE), 0) AS {name}"
    return f"coalesce(TRY_CAST({raw} AS INTEGER), 0) AS {name}"


_OBJECTS = ("FROM json_log_records WHERE payload IS NOT NULL AND json_valid(payload) "
            "AND json_type(payload) = 'OBJECT'")

FLATTEN_LOG_RECORDS_SQL = "SELECT record_id, " + ", ".join(_json_field(n) for n in _ORDER) + " " + _OBJECTS

CLEAN_TIMESTAMPS_SQL = r"""
WITH o AS (SELECT record_id, json_extract_string(payload, '$.ts') AS ts_text
           FROM json_log_records WHERE payload IS NOT NULL AND json_valid(payload)
           AND json_type(payload) = 'OBJECT'),
p AS (SELECT record_id, ts_text, replace(ts_text, 'Z', '') AS t FROM o),
m AS (SELECT record_id, ts_text,
             regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:[.][0-9]+)?)?([+-][0-9]{2}:[0-9]{2})?)?')
               AS ok,
             regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2}))?)?',
                            ['d', 'hm', 'ss']) AS g
      FROM p)
SELECT record_id, ts_text,
       CASE WHEN ok THEN try_strptime(g.d || ' ' || CASE WHEN g.hm = '' THEN '00:00' ELSE g.hm END || ':'
                                      || CASE WHEN g.ss = '' THEN '00' ELSE g.ss END, '%Y-%m-%d %H:%M:%S') END AS ts
FROM m
"""

# The broker's JMX exporter rules, in order: pattern, metric name, labels, type.
_JMX_RULES = [
    ("kafka.server<type=BrokerTopicMetrics, name=(.+)PerSec, topic=(.+)><>Count",
     "kafka_server_brokertopicmetrics_\\1_total", [("topic", "\\2")], "counter"),
    ("kafka.server<type=BrokerTopicMetrics, name=(.+)PerSec><>Count",
     "kafka_server_brokertopicmetrics_\\1_total", [], "counter"),
    ("kafka.consumer<type=consumer-fetch-manager-metrics, client-id=(.+)><>(.+)",
     "kafka_consumer_fetch_manager_\\2", [("client_id", "\\1")], "gauge"),
    ("kafka.producer<type=producer-metrics, client-id=(.+)><>(.+)",
     "kafka_producer_\\2", [("client_id", "\\1")], "gauge"),
    ("kafka.network<type=RequestMetrics, name=(.+), request=(.+)><>(.+)",
     "kafka_network_requestmetrics_\\1_\\3", [("request", "\\2")], "gauge"),
    ("kafka.log<type=LogSize, name=Size, topic=(.+), partition=(.+)><>Value",
     "kafka_log_size_bytes", [("partition", "\\2"), ("topic", "\\1")], "gauge"),
    ("kafka.server<type=ReplicaManager, name=(.+)><>Value", "kafka_server_replicamanager_\\1", [], "gauge"),
    ("kafka.controller<type=KafkaController, name=(.+)><>Value", "kafka_controller_\\1", [], "gauge"),
    ("java.lang<type=Memory><(.+)>(.+)", "kafka_jvm_memory_\\2", [("area", "\\1")], "gauge"),
    ("java.lang<type=GarbageCollector, name=(.+)><>(.+)", "kafka_jvm_gc_\\2", [("gc_name", "\\1")], "gauge"),
    ("kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_\\1_\\2", [], "gauge"),
]


def _jmx_case(part: str) -> str:
    whens = []
    for pattern, name, labels, kind in _JMX_RULES:
        if part == "metric":
            value = f"regexp_replace(lower(regexp_replace(text, '^{pattern}$', '{name}')), '[^a-z0-9:_]+', '_', 'g')"
        elif part == "labels":
            pairs = " || ',' || ".join(f"'{k}=\"' || regexp_replace(text, '^{pattern}$', '{v}') || '\"'"
                                       for k, v in labels)
            value = f"'{{' || {pairs} || '}}'" if labels else "'{}'"
        else:
            value = f"'{kind}'"
        whens.append(f"WHEN regexp_full_match(text, '{pattern}') THEN {value}")
    return "CASE " + " ".join(whens) + " END"


RELABEL_METRICS_SQL = f"""
SELECT * FROM (
  SELECT snapshot_id, run_id, timestamp, {_jmx_case('metric')} AS metric, {_jmx_case('labels')} AS labels,
         {_jmx_case('type')} AS type, value
  FROM collector_snapshots WHERE kind = 'jmx') m
WHERE metric IS NOT NULL
"""

# Structured request records in the log table's columns, each once.
JSON_LOG_INGEST_SQL = f"""
SELECT DISTINCT f.record_id, t.ts AS time, remote_ip AS ip, http_method AS method, CAST(latency_us / 1000000 AS FLOAT) AS response_time,
       url_path AS url, CASE WHEN url_query = '' THEN '-' ELSE url_query END AS param, http_version AS protocol,
       response_status AS response_code, response_size AS response_byte, user_agent, date_trunc('second', received_at) AS ingestion_time
FROM ({FLATTEN_LOG_RECORDS_SQL}) f JOIN ({CLEAN_TIMESTAMPS_SQL}) t USING (record_id) JOIN json_log_records r USING (record_id)
WHERE t.ts IS NOT NULL AND strlen(remote_ip) <= 50 AND strlen(http_method) <= 10 AND strlen(url_path) <= 255
      AND strlen(http_version) <= 10 AND strlen(user_agent) <= 255
"""
