"""The streaming jobs reproduce the batch results across stops and restarts."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from accesslens.operators.access_logs import LOG_COLUMNS, log_rejects, parse_access_logs
from accesslens.operators.log_stats import web_log_stats_1m
from accesslens.plans.ingest import (log_ingest_batch, minute_rollups_long, read_log_table, read_quarantine,
                                     read_rollups_long, rollup_repair, rollup_tables_refresh)
from accesslens.sources.streams import read_records_stream
from accesslens.streaming.ingest import ingest_stream
from accesslens.streaming.rollups import minute_rollups, read_stream_rollup, split_rollups, stream_minute_rollups
from tests.conftest import data_dir


def _records(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "access_records.parquet"))


def _land_in_three(spark, records, landing):
    bounds = records.approxQuantile("record_id", [1 / 3, 2 / 3], 0.0)
    parts = [records.filter(F.col("record_id") <= bounds[0]),
             records.filter((F.col("record_id") > bounds[0]) & (F.col("record_id") <= bounds[1])),
             records.filter(F.col("record_id") > bounds[1])]
    for part in parts:
        part.repartitionByRange(2, "record_id").write.mode("append").parquet(landing)
        yield


def test_ingest_stream_equals_batch_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    for _ in _land_in_three(spark, records, f"{root}/landing"):
        q = ingest_stream(read_records_stream(spark, f"{root}/landing", max_files_per_trigger=1),
                          f"{root}/logs", f"{root}/quarantine", f"{root}/checkpoint",
                          trigger={"availableNow": True}, console_rows=0)
        q.awaitTermination()
    # A rerun with nothing new adds nothing.
    q = ingest_stream(read_records_stream(spark, f"{root}/landing"), f"{root}/logs", f"{root}/quarantine",
                      f"{root}/checkpoint", trigger={"availableNow": True}, console_rows=0)
    q.awaitTermination()
    streamed = read_log_table(spark, f"{root}/logs")
    batch = parse_access_logs(records)
    assert streamed.count() == batch.count()
    assert streamed.select(*LOG_COLUMNS).exceptAll(batch).count() == 0
    quarantine = read_quarantine(spark, f"{root}/quarantine")
    assert quarantine.exceptAll(log_rejects(records)).count() == 0
    assert quarantine.count() == log_rejects(records).count()


def test_two_checkpoints_keep_each_others_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    for half in (0, 1):
        records.filter(F.col("record_id") % 2 == half).write.parquet(f"{root}/landing-{half}")
        ingest_stream(read_records_stream(spark, f"{root}/landing-{half}"), f"{root}/logs", f"{root}/quarantine",
                      f"{root}/checkpoint-{half}", trigger={"availableNow": True}, console_rows=0).awaitTermination()
    assert read_log_table(spark, f"{root}/logs").count() == parse_access_logs(records).count()


def test_stream_rollups_are_bounded_by_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    for _ in _land_in_three(spark, records, f"{root}/landing"):
        logs = parse_access_logs(read_records_stream(spark, f"{root}/landing", max_files_per_trigger=1))
        q = stream_minute_rollups(logs, f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True})
        q.awaitTermination()
    streamed = {r["timestamp"]: r for r in read_stream_rollup(spark, f"{root}/out", "web").collect()}
    batch = {r["timestamp"]: r for r in web_log_stats_1m(parse_access_logs(records)).collect()}
    assert streamed and set(streamed) <= set(batch)
    for minute, row in streamed.items():
        b = batch[minute]
        assert 1 <= row["request_count"] <= b["request_count"]
        assert b["min_response_time"] <= row["min_response_time"] <= row["max_response_time"] <= b["max_response_time"]
    # Every minute is written once, however many micro-batches ran.
    assert read_stream_rollup(spark, f"{root}/out", "web").count() == len(streamed)
    assert read_stream_rollup(spark, f"{root}/out", "interface").count() > 0
    assert read_stream_rollup(spark, f"{root}/out", "ip").count() > 0


def test_grouping_sets_match_batch_rollups(spark):
    logs = parse_access_logs(_records(spark))
    parts = split_rollups(minute_rollups(logs))
    got = {r["timestamp"]: r for r in parts["web"].collect()}
    want = {r["timestamp"]: r for r in web_log_stats_1m(logs).collect()}
    assert got.keys() == want.keys()
    for minute, row in want.items():
        for col, value in row.asDict().items():
            if isinstance(value, float):
                assert got[minute][col] == pytest.approx(value, rel=1e-12)
            else:
                assert got[minute][col] == value


def test_rewriting_a_batch_supersedes_it_without_deleting(spark):
    from accesslens.operators.access_logs import parse_records
    from accesslens.plans.ingest import write_log_batch
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    parsed = parse_records(records)
    for _ in range(2):  # a retry of the same batch
        write_log_batch(parsed, f"{root}/logs", f"{root}/quarantine", "batch-1")
    second = parsed.filter(F.col("record_id") <= records.agg(F.min("record_id")).first()[0] + 9)
    write_log_batch(second, f"{root}/logs", f"{root}/quarantine", "batch-2")
    logs = read_log_table(spark, f"{root}/logs")
    accepted = parse_access_logs(records).count()
    assert logs.count() == accepted + second.filter("reject_reason IS NULL").count()
    # both attempts of batch-1 are still stored
    raw = spark.read.parquet(f"{root}/logs")
    assert raw.filter("ingest_batch = 'batch-1'").select("version").distinct().count() == 2


def test_stream_rollups_count_every_surely_counted_row(spark):
    import pandas as pd
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    bounds = records.approxQuantile("record_id", [0.25, 0.5, 0.75], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):  # one file per write, in record_id order
        part = records
        if lo is not None:
            part = part.filter(F.col("record_id") > lo)
        if hi is not None:
            part = part.filter(F.col("record_id") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    logs = parse_access_logs(read_records_stream(spark, f"{root}/landing", max_files_per_trigger=1))
    stream_minute_rollups(logs, f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    streamed = {r["timestamp"]: r["request_count"] for r in read_stream_rollup(spark, f"{root}/out", "web").collect()}
    rows = parse_access_logs(records).select("record_id", "time").toPandas().sort_values("record_id")
    prev_max = rows["time"].cummax().shift(1)
    minute = rows["time"].dt.floor("min")
    sure = prev_max.isna() | ((minute + pd.Timedelta(minutes=1)) > (prev_max - pd.Timedelta(minutes=1)))
    closed_before = rows["time"].max() - pd.Timedelta(minutes=1)
    need = rows[sure].assign(minute=minute[sure]).groupby("minute").size()
    for m, n in need.items():
        if m + pd.Timedelta(minutes=1) <= closed_before:
            assert streamed.get(m.to_pydatetime(), 0) >= n


def test_batch_without_rejects_has_an_empty_quarantine(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    good = records.join(log_rejects(records), "record_id", "left_anti")
    log_ingest_batch(good, f"{root}/logs", f"{root}/quarantine", "first")
    assert read_quarantine(spark, f"{root}/quarantine").count() == 0
    assert read_log_table(spark, f"{root}/logs").count() == good.dropDuplicates(["record_id"]).count()


def test_refresh_replaces_only_the_minutes_given(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = parse_access_logs(_records(spark))
    rollup_tables_refresh(logs, out)
    before = read_rollups_long(spark, out)
    minute = F.date_trunc("minute", "time")
    one = logs.select(F.min(minute)).first()[0]
    part = logs.filter(minute == F.lit(one))
    rollup_tables_refresh(part.unionByName(part), out)
    after = read_rollups_long(spark, out)
    assert after.count() == before.count()
    rows = after.filter("rollup = 'web'").agg(F.sum("request_count")).first()[0]
    assert rows == logs.count() + part.count()


def test_repair_completes_streamed_minutes_in_place(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = _records(spark)
    logs = parse_access_logs(records)
    want = {tuple(r)[:4]: r for r in minute_rollups_long(logs).collect()}

    def stream():
        rows = parse_access_logs(read_records_stream(spark, f"{root}/landing", max_files_per_trigger=1))
        stream_minute_rollups(rows, f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()

    for _ in _land_in_three(spark, records, f"{root}/landing"):
        stream()
    late = logs.select(F.date_trunc("minute", "time").alias("timestamp")).distinct().orderBy("timestamp").limit(5)
    before = {tuple(r)[:3]: r.request_count for r in read_rollups_long(spark, f"{root}/out").collect()}
    some = rollup_repair(logs, f"{root}/out", late).collect()
    five = {r.timestamp for r in late.collect()}
    assert {tuple(r)[:4] for r in some if r.timestamp in five} == {k for k in want if k[1] in five}
    assert {tuple(r)[:3]: r.request_count for r in some if r.timestamp not in five} == {k: n for k, n in before.items() if k[1] not in five}
    for streamed in (before, {k[:3]: k[3] for k in want}):
        found = rollup_repair(logs, f"{root}/out").collect()
        assert {tuple(r)[:4] for r in found} == set(want) and len(found) == len(want)
        assert all(r.streamed_count is None or r.streamed_count <= r.request_count for r in found)
    assert {tuple(r)[:3]: r.streamed_count for r in found} == streamed
    # The stream goes on: a row much later closes the minutes that were open.
    last = records.orderBy(F.desc("record_id")).limit(1)
    far = last.withColumn("line", F.lit('10.0.0.1 - - [20/Mar/2026:00:00:00 +0000] time:0.1 s "GET / HTTP/1.1" 200 1 "-" "made up"'))
    far.withColumn("record_id", F.col("record_id") + 1).write.mode("append").parquet(f"{root}/landing")
    stream()
    assert {tuple(r)[:3] for r in read_rollups_long(spark, f"{root}/out").collect()} >= {k[:3] for k in want}
