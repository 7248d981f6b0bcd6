"""Collector snapshot parsers on made-up snapshot texts."""

from accesslens.operators.json_records import clean_timestamps, flatten_log_records
from accesslens.operators.snapshots import (dashboard_uids, flatten_job_snapshots, parse_consumer_listings,
                                            parse_info_snapshots, parse_topic_listings, pivot_db_counters,
                                            relabel_metrics)

SCHEMA = "snapshot_id BIGINT, run_id STRING, architecture STRING, timestamp BIGINT, kind STRING, text STRING, value DOUBLE"


def snaps(spark, kind, texts, values=None):
    values = values or [None] * len(texts)
    return spark.createDataFrame([(i, "r", "reference", i * 10, kind, t, v)
                                  for i, (t, v) in enumerate(zip(texts, values))], SCHEMA)


def test_info_dump(spark):
    text = "# Memory\r\nused_memory:1024\r\n\r\n\r\n# Keyspace\r\ndb0:keys=1,expires=0\r\n\r\n"
    r = parse_info_snapshots(snaps(spark, "redis_info", [text, "used_memory_rss:5\r\nused_cpu_sys:x\r\n"])).collect()
    first = {x["snapshot_id"]: x for x in r}[0]
    assert first["used_memory"] == 1024 and first["keyspace_db0"] == "keys=1;expires=0"
    assert first["used_memory_rss"] is None and first["connected_clients"] is None
    second = {x["snapshot_id"]: x for x in r}[1]
    assert second["used_memory"] is None and second["used_memory_rss"] == 5 and second["used_cpu_sys"] is None


def test_jobs_and_errors(spark):
    texts = ['{"jobs":[{"jid":"a","name":"n \\"q\\"","state":"RUNNING","start-time":5,"duration":9},{"jid":"b"}]}',
             '{"errors":["boom"]}', '{"jobs":[', None]
    got = sorted((r["job_id"], r["job_name"], r["start_time"]) for r in
                 flatten_job_snapshots(snaps(spark, "flink_jobs", texts)).collect())
    assert got == [("a", 'n "q"', 5), ("b", None, None)]


def test_dashboard_uids(spark):
    texts = ['[{"uid":"a","type":"dash-db"},{"uid":"b","type":"dash-folder"}]', "not json"]
    assert [r["uid"] for r in dashboard_uids(snaps(spark, "grafana_search", texts)).collect()] == ["a"]


def test_topic_listing(spark):
    text = ("Topic: t\tTopicId: x\tPartitionCount: 2\tReplicationFactor: 1\tConfigs: \n"
            "\tTopic: t\tPartition: 0\tLeader: 1\tReplicas: 1,2\tIsr: 1\n  Topic: t  Partition: 1  Leader: -  ")
    got = sorted(tuple(r)[3:] for r in parse_topic_listings(snaps(spark, "topic_listing", [text])).collect())
    assert got == [("t", 0, 1, "1,2", "1"), ("t", 1, None, None, None)]


def test_consumer_listing(spark):
    text = "\nGROUP TOPIC PARTITION CURRENT-OFFSET LOG-END-OFFSET LAG\ng t 3 90 100 10\ng t 4 - 7 -\n\n"
    got = sorted(tuple(r)[3:] for r in parse_consumer_listings(snaps(spark, "consumer_listing", [text])).collect())
    assert got == [("g", "t", 3, 90, 100, 10), ("g", "t", 4, None, 7, None)]


def test_counter_pivot(spark):
    df = spark.createDataFrame([(1, "r", "custom", 0, "db_counter", "WrittenRows", 5.0),
                                (2, "r", "custom", 0, "db_counter", "WrittenRows", 8.0),
                                (3, "r", "custom", 0, "db_counter", "Other", 1.0),
                                (4, "r", "custom", 10, "db_counter", "QueryPerSecond", None)], SCHEMA)
    got = {r["timestamp"]: tuple(r)[2:] for r in pivot_db_counters(df).collect()}
    assert got == {0: (0, 0.0, 0, 0, 0, 0, 8), 10: (0, 0.0, 0, 0, 0, 0, 0)}


def test_relabel_first_rule_wins(spark):
    texts = ["kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=t><>Count",
             "kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec><>Count",
             "kafka.server<type=ReplicaManager, name=LeaderCount><>Value",
             "something.else<type=X><>Y"]
    got = {r["snapshot_id"]: (r["metric"], r["labels"], r["type"])
           for r in relabel_metrics(snaps(spark, "jmx", texts, [1.0] * 4)).collect()}
    assert got == {0: ("kafka_server_brokertopicmetrics_messagesin_total", '{topic="t"}', "counter"),
                   1: ("kafka_server_brokertopicmetrics_messagesin_total", "{}", "counter"),
                   2: ("kafka_server_replicamanager_leadercount", "{}", "gauge")}


def json_records(spark, payloads):
    import datetime as dt
    return spark.createDataFrame([(i, dt.datetime(2026, 1, 1), p) for i, p in enumerate(payloads)],
                                 "record_id BIGINT, received_at TIMESTAMP, payload STRING")


def test_flatten_defaults_and_non_objects(spark):
    payloads = ['{"ts":"2025-06-18","latency_us":12.5,"response_status":200,"host":null,"extra":{"a":1}}',
                "null", '{"ts": "x"', None, "[1]", '{"msg":"caf\\u00e9"}', '{"msg":"café"}']
    rows = {r["record_id"]: r for r in flatten_log_records(json_records(spark, payloads)).collect()}
    assert sorted(rows) == [0, 5, 6]
    assert rows[0]["latency_us"] == 12.5 and rows[0]["response_status"] == 200 and rows[0]["host"] == ""
    assert rows[0]["encoded_status"] == 0 and rows[5]["msg"] == rows[6]["msg"] == "café"


def test_clean_timestamps(spark):
    import datetime as dt
    texts = ["2025-06-18T19:16:30.987Z", "2025-06-18T19:16:30+07:00", "2025-06-18", "2025", "x",
             "2025-02-30T00:00:00", "2025-06-18 19:16"]
    payloads = ['{"ts":"%s"}' % t for t in texts] + ['{"a":1}']
    got = {r["record_id"]: r["ts"] for r in clean_timestamps(json_records(spark, payloads)).collect()}
    assert got == {0: dt.datetime(2025, 6, 18, 19, 16, 30), 1: dt.datetime(2025, 6, 18, 19, 16, 30),
                   2: dt.datetime(2025, 6, 18), 3: None, 4: None, 5: None,
                   6: dt.datetime(2025, 6, 18, 19, 16), 7: None}


def test_normalize_writes_every_table_as_its_query(spark):
    import os
    import tempfile
    from accesslens.plans.snapshots import TYPED_TABLES, normalize_snapshots
    from accesslens.sources.runs import read_run_table
    from accesslens.sources.versioned import read_latest
    from tests.conftest import data_dir
    snapshots = read_run_table(spark, data_dir("sf0.001"), "collector_snapshots")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    normalize_snapshots(snapshots, out)
    normalize_snapshots(snapshots, out)  # a rerun supersedes the first
    for name, build in TYPED_TABLES.items():
        stored = read_latest(spark, os.path.join(out, name))
        expected = build(snapshots)
        assert stored.count() == expected.count()
        assert stored.select(*expected.columns).exceptAll(expected).count() == 0


def test_a_counter_that_is_not_a_number_gives_zero(spark):
    from accesslens.operators.snapshots import DB_COUNTERS, pivot_db_counters

    rows = [(1, "r", "custom", 5, "db_counter", name, float("nan")) for name in DB_COUNTERS]
    found = pivot_db_counters(spark.createDataFrame(
        rows, "snapshot_id long, run_id string, architecture string, timestamp long, kind string, text string, value double")).first()
    assert [found[c] for n, c in DB_COUNTERS.items() if c != "qps"] == [0] * (len(DB_COUNTERS) - 1)


def test_only_whole_json_objects_are_records(spark):
    from pyspark.sql import functions as F

    from accesslens.functions.json_records import parse_record

    # Made-up payloads, most of them broken on purpose.
    good = ['{"ts":"a"}', ' {"ts": "a", "more": {"x": [1]}} ', "{}"]
    bad = ['{"ts":"a"} junk', '{"ts":"a"}{"ts":"b"}', '{"ts":"a"},{"ts":"b"}', "{'ts':'a'}", "null", "[]", '[{"ts":"a"}]', "1", "", None, '{"ts":"a"']
    rows = spark.createDataFrame([(x,) for x in good + bad], "payload string").select("payload", parse_record(F.col("payload")).isNotNull().alias("ok"))
    assert {r.payload for r in rows.collect() if r.ok} == set(good)
