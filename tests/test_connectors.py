"""Record mapping of the message-queue and file connectors (no broker needed)."""

import datetime as dt
import os

from pyspark.sql import functions as F
import tempfile

from accesslens.sources.kafka import PRODUCER_OPTIONS, kafka_lines_to_records
from accesslens.sources.jdbc import log_rows_for_jdbc
from accesslens.sources.runs import read_run_samples
from accesslens.sources.streams import read_log_files
from accesslens.operators.access_logs import parse_access_logs
from tests.test_access_logs import LINES


def test_kafka_rows_become_records(spark):
    rows = [(3, 17, dt.datetime(2026, 1, 1, 0, 0, 1), bytearray(LINES[0].encode())),
            (0, 5, dt.datetime(2026, 1, 1, 0, 0, 2), None)]
    raw = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    recs = {r["record_id"]: r for r in kafka_lines_to_records(raw).collect()}
    assert set(recs) == {3 * (1 << 40) + 17, 5}
    assert recs[3 * (1 << 40) + 17]["line"] == LINES[0] and recs[5]["line"] is None
    assert parse_access_logs(kafka_lines_to_records(raw)).count() == 1
    assert PRODUCER_OPTIONS == {"kafka.acks": "1", "kafka.compression.type": "snappy", "kafka.retries": "3"}


def test_jdbc_rows_have_the_table_columns(spark):
    from tests.test_access_logs import records
    logs = parse_access_logs(records(spark))
    assert log_rows_for_jdbc(logs).columns == ["time", "ip", "method", "response_time", "url", "param",
                                                "protocol", "response_code", "response_byte", "user_agent"]


def test_rotated_log_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, chunk in enumerate((LINES[:3], LINES[3:5])):
        with open(os.path.join(folder, f"access.log.{i}"), "w") as fh:
            fh.write("\n".join(chunk) + "\n")
    df = read_log_files(spark, folder)
    assert df.count() == 5
    recs = df.selectExpr("monotonically_increasing_id() AS record_id", "line", "arrival_time")
    assert parse_access_logs(recs).count() == 4


def test_missing_run_csv_gives_typed_empty_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "load.csv")
    with open(path, "w") as fh:
        fh.write("timestamp,requests_sent,http_status,response_time_ms\n100,0,200,5\n101,1,000,7\n")
    df = read_run_samples(spark, {("custom", "r1"): path, ("reference", "r0"): os.path.join(folder, "none.csv")},
                          "load_results")
    assert dict(df.dtypes)["timestamp"] == "bigint" and "datetime" in df.columns
    assert sorted((r["run_id"], r["requests_sent"]) for r in df.collect()) == [("r1", 0), ("r1", 1)]


def test_command_line_jobs(spark):
    from accesslens import jobs
    from accesslens.plans.ingest import read_log_table
    from accesslens.sources.versioned import read_latest
    from tests.conftest import data_dir
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = data_dir("sf0.001")
    jobs.main(["ingest-batch", "--records", f"{base}/access_records.parquet", "--table", f"{out}/logs",
               "--quarantine", f"{out}/quarantine", "--batch-id", "b1"])
    jobs.main(["refresh-rollups", "--table", f"{out}/logs", "--out", f"{out}/rollups"])
    jobs.main(["replay-requests", "--tables", base, "--out", f"{out}/replay"])
    logs = read_log_table(spark, f"{out}/logs")
    web = read_latest(spark, f"{out}/rollups/web", ["date"])
    assert logs.count() == web.agg(F.sum("request_count")).first()[0] > 0
    assert read_latest(spark, f"{out}/replay/outcomes").count() > 0
