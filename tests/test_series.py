"""Counter rates, as-of steps, matchers and panel reductions on made-up samples."""

import datetime as dt
import math

import pytest

from accesslens.operators.series import (counter_rate, divide_series, last_not_nan, max_by_label,
                                         sample_at_steps, select_series)

EPOCH = dt.datetime(1970, 1, 1)


def samples(spark, series):
    rows = []
    for labels, points in series.items():
        for sec, value in points:
            rows.append(("m", labels, EPOCH + dt.timedelta(seconds=sec), float(value)))
    return spark.createDataFrame(rows, "metric STRING, labels STRING, ts TIMESTAMP, value DOUBLE")


RATE_SERIES = {
    '{s="steady"}': [(0, 100), (15, 130), (30, 160), (45, 190), (60, 220)],
    '{s="reset"}': [(15, 100), (30, 130), (45, 10), (60, 40)],
    '{s="young"}': [(30, 1), (45, 31), (60, 61)],
    '{s="stops"}': [(5, 100), (15, 120)],
    '{s="single"}': [(60, 7)],
}


def test_rates_at_one_minute(spark):
    df = counter_rate(samples(spark, RATE_SERIES), 60, 15)
    at60 = {r["labels"]: r["value"] for r in df.filter("ts = timestamp'1970-01-01 00:01:00'").collect()}
    assert at60['{s="steady"}'] == pytest.approx(2.0)
    assert at60['{s="reset"}'] == pytest.approx(1.5555556, rel=1e-6)
    assert at60['{s="young"}'] == pytest.approx(1.0166667, rel=1e-6)
    assert at60['{s="stops"}'] == pytest.approx(0.6666667, rel=1e-6)
    assert '{s="single"}' not in at60


def test_duplicate_samples_count_once(spark):
    series = {k: v + v for k, v in RATE_SERIES.items()}
    a = {(r["labels"], r["ts"]): r["value"] for r in counter_rate(samples(spark, RATE_SERIES)).collect()}
    b = {(r["labels"], r["ts"]): r["value"] for r in counter_rate(samples(spark, series)).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)


def test_lookback_boundaries(spark):
    df = sample_at_steps(samples(spark, {"{a=\"1\"}": [(0, 5)], "{a=\"2\"}": [(300, 9)]}), 300, 15)
    present = {(r["labels"], int((r["ts"] - EPOCH).total_seconds())) for r in df.collect()}
    assert ('{a="1"}', 0) in present and ('{a="1"}', 240) in present and ('{a="1"}', 285) in present
    assert ('{a="1"}', 300) not in present


def test_next_sample_takes_over(spark):
    df = sample_at_steps(samples(spark, {"{a=\"1\"}": [(0, 5), (20, 7)]}), 300, 15)
    got = {int((r["ts"] - EPOCH).total_seconds()): r["value"] for r in df.collect()}
    assert got == {0: 5.0, 15: 5.0}


def test_nan_is_returned_as_nan(spark):
    df = sample_at_steps(samples(spark, {"{a=\"1\"}": [(0, float("nan"))]}), 300, 15)
    assert math.isnan(df.first()["value"])


def test_negative_matcher_is_anchored_and_missing_label_is_empty(spark):
    df = samples(spark, {'{user="root"}': [(0, 1)], '{user="rooted"}': [(0, 2)], '{job="x"}': [(0, 3)],
                         '{user="admin"}': [(0, 4)]})
    kept = {r["labels"] for r in select_series(df, "m", [("user", "!~", "root|admin")]).collect()}
    assert kept == {'{user="rooted"}', '{job="x"}'}


def test_positive_matcher_is_case_sensitive(spark):
    df = samples(spark, {'{name="Grafana"}': [(0, 1)], '{name="grafana"}': [(0, 2)]})
    kept = {r["labels"] for r in select_series(df, "m", [("name", "=~", "grafana")]).collect()}
    assert kept == {'{name="grafana"}'}


def test_last_value_skips_nan(spark):
    df = samples(spark, {'{a="1"}': [(0, 1), (10, 2), (20, float("nan"))], '{a="2"}': [(0, float("nan"))]})
    got = {r["labels"]: (r["value"], r["ts"]) for r in last_not_nan(df).collect()}
    assert got == {'{a="1"}': (2.0, EPOCH + dt.timedelta(seconds=10))}


def test_max_by_label_ignores_nan_unless_all_nan(spark):
    rows = [('{job_id="j",x="1"}', EPOCH, 1.0), ('{job_id="j",x="2"}', EPOCH, float("nan")),
            ('{x="3"}', EPOCH, float("nan"))]
    df = spark.createDataFrame(rows, "labels STRING, ts TIMESTAMP, value DOUBLE")
    got = {r["job_id"]: r["value"] for r in max_by_label(df, "job_id").collect()}
    assert got["j"] == 1.0 and math.isnan(got[""])


def test_divide_drops_unmatched_and_zero_is_null(spark):
    left = spark.createDataFrame([("a", EPOCH, 4.0), ("b", EPOCH, 1.0), ("c", EPOCH, 1.0)],
                                 "labels STRING, ts TIMESTAMP, value DOUBLE")
    right = spark.createDataFrame([("a", EPOCH, 2.0), ("b", EPOCH, 0.0)], "labels STRING, ts TIMESTAMP, value DOUBLE")
    got = {r["labels"]: r["value"] for r in divide_series(left, right).collect()}
    assert got == {"a": 2.0, "b": None}


def test_rate_plan_shuffles_once_per_series(spark):
    df = samples(spark, RATE_SERIES)
    plan = counter_rate(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_time_buckets_do_not_change_results(spark):
    import os
    from tests.conftest import data_dir
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "metric_samples.parquet"))
    for op in (counter_rate, sample_at_steps):
        wide = {(r["metric"], r["labels"], r["ts"]): r["value"] for r in op(df, 60, 15, bucket_seconds=3600).collect()}
        narrow = {(r["metric"], r["labels"], r["ts"]): r["value"] for r in op(df, 60, 15, bucket_seconds=7).collect()}
        assert wide and wide.keys() == narrow.keys()
        assert all(wide[k] == pytest.approx(narrow[k], rel=1e-9, abs=1e-12, nan_ok=True) for k in wide)
