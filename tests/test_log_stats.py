"""Minute rollups, the ingestion slice and latency summaries on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from accesslens.operators.first_rows import first_rows, time_levels
from accesslens.operators.log_stats import (ingestion_latency, ingestion_slice, interface_stats_1m,
                                            ip_stats_1m, stored_row_count, web_log_stats_1m)
from tests.test_access_logs import LINES, records
from accesslens.operators.access_logs import parse_access_logs

T0 = dt.datetime(2025, 6, 18, 19, 0, 0)


def test_rollups_on_sample_lines(spark):
    logs = parse_access_logs(records(spark, LINES[:4]))
    web = {r["timestamp"]: r for r in web_log_stats_1m(logs).collect()}
    a, b = web[dt.datetime(2025, 6, 18, 19, 16)], web[dt.datetime(2025, 6, 18, 19, 17)]
    assert (a["request_count"], a["band_1_5s"], a["band_5_10s"], a["band_10s_plus"]) == (3, 1, 1, 0)
    assert a["avg_response_time"] == pytest.approx(2.001333333, rel=1e-9)
    assert (a["min_response_time"], a["max_response_time"]) == (0.004, 5.0)
    assert (b["request_count"], b["avg_response_time"], b["band_5_10s"]) == (1, 10.0, 1)
    assert interface_stats_1m(logs).count() == 2
    assert ip_stats_1m(logs).count() == 3


def test_rollup_counts_sum_to_stored_rows(spark):
    logs = parse_access_logs(records(spark))
    total = stored_row_count(logs).first()["stored_rows"]
    for df in (web_log_stats_1m(logs), interface_stats_1m(logs), ip_stats_1m(logs)):
        assert df.agg(F.sum("request_count")).first()[0] == total


def _latency_rows(spark, latencies, with_null=True):
    rows = []
    for i, lat in enumerate(latencies):
        ing = T0 + dt.timedelta(minutes=i)
        rows.append((i + 1, ing - dt.timedelta(seconds=lat), ing))
    if with_null:
        rows.append((99, None, T0))
    return spark.createDataFrame(rows, "record_id BIGINT, time TIMESTAMP, ingestion_time TIMESTAMP")


def test_latency_summary(spark):
    r = ingestion_latency(_latency_rows(spark, [50, 40, 1, 2, 3, 10])).first()
    assert (r["min_latency_seconds"], r["max_latency_seconds"]) == (1, 10)
    assert r["avg_latency_seconds"] == pytest.approx(4.0)
    assert r["p50_latency_seconds"] == pytest.approx(2.5)
    assert r["p95_latency_seconds"] == pytest.approx(8.95)
    assert r["p99_latency_seconds"] == pytest.approx(9.79)


def test_latency_of_two_rows_is_all_null(spark):
    r = ingestion_latency(_latency_rows(spark, [5, 6])).first()
    assert all(v is None for v in r)


def test_negative_latency_stays(spark):
    rows = ingestion_slice(_latency_rows(spark, [0, 0, -3, 4], with_null=False)).collect()
    assert sorted(r["latency_seconds"] for r in rows) == [-3, 4]


def _random_table(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ing = T0 + dt.timedelta(days=rnd.randint(0, 2), seconds=rnd.randint(0, 5))
        rows.append((i, ing - dt.timedelta(seconds=rnd.randint(0, 3)), ing))
    return spark.createDataFrame(rows, "record_id BIGINT, time TIMESTAMP, ingestion_time TIMESTAMP")


@pytest.mark.parametrize("n", [1, 2, 7, 150, 399, 400, 1000])
def test_first_rows_equals_sorted_prefix(spark, n):
    df = _random_table(spark, 400, seed=n)
    order = ["ingestion_time", "time", "record_id"]
    levels = time_levels("ingestion_time") + time_levels("time")
    got = sorted(r["record_id"] for r in first_rows(df, levels, order, n).collect())
    want = sorted(r["record_id"] for r in df.orderBy(*order).limit(n).collect())
    assert got == want


def test_slice_offset_and_limit(spark):
    df = _random_table(spark, 300, seed=5)
    order = ["ingestion_time", "time", "record_id"]
    want = [r["record_id"] for r in df.orderBy(*order).collect()][2:102]
    got = sorted(r["record_id"] for r in ingestion_slice(df, offset=2, limit=100).collect())
    assert got == sorted(want)


def test_approx_percentiles_are_within_neighbouring_ranks(spark):
    df = _random_table(spark, 500, seed=9)
    exact = ingestion_slice(df, limit=None).select("latency_seconds")
    approx = ingestion_latency(df, limit=None, exact=False).first()
    for x in (50, 95, 99):
        lo, hi = exact.agg(F.percentile("latency_seconds", max(x - 1, 0) / 100),
                           F.percentile("latency_seconds", min(x + 1, 100) / 100)).first()
        assert lo <= approx[f"p{x}_latency_seconds"] <= hi
