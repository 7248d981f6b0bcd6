"""Benchmark-run cleaning, tagging, comparisons and rates on made-up samples."""


from accesslens.operators.runs import (achieved_rate, classify_components, clean_container_stats,
                                       compare_means, overlay_runs, write_throughput)

STATS_SCHEMA = ("timestamp BIGINT, name STRING, cpu_perc STRING, mem_usage STRING, mem_perc STRING, "
                "net_io STRING, block_io STRING, pids INT, architecture STRING, run_id STRING")


def stats(spark, rows):
    return spark.createDataFrame(rows, STATS_SCHEMA)


def test_clean_container_stats(spark):
    df = stats(spark, [(1, "doris-be-1", "12.50%", "1.5GiB / 8GiB", "18.75%", "", "", 3, "reference", "r1"),
                       (2, "doris-be-1", "--", "--", "--", "", "", None, "reference", "r1"),
                       (3, "x", "1%", "891.10MiB / 8GiB", "2%", "", "", 1, "custom", "r2"),
                       (4, "x", "1%", "12kB / 8GiB", "2%", "", "", 1, "custom", "r2")])
    got = {r["timestamp"]: r for r in clean_container_stats(df).collect()}
    assert got[1]["cpu_percent"] == 12.5 and got[1]["mem_percent"] == 18.75
    assert got[1]["mem_usage_mb"] == 1.5 and got[1]["mem_usage_bytes"] == 1610612736
    assert got[2]["cpu_percent"] is None and got[2]["mem_usage_mb"] is None and got[2]["mem_usage_bytes"] is None
    assert got[3]["mem_usage_bytes"] == 934386073 and got[4]["mem_usage_bytes"] == 12000


def test_classify_multi_and_none(spark):
    df = stats(spark, [(1, "Flink-Kafka-1", "1%", "1B / 1B", "1%", "", "", 1, "reference", "r"),
                       (2, "grafana", "1%", "1B / 1B", "1%", "", "", 1, "reference", "r"),
                       (3, "filebeat", "1%", "1B / 1B", "1%", "", "", 1, "reference", "r"),
                       (4, "filebeat", "1%", "1B / 1B", "1%", "", "", 1, "custom", "r")])
    got = sorted((r["timestamp"], r["component"]) for r in classify_components(df).collect())
    assert got == [(1, "messaging"), (1, "processing"), (4, "ingestion")]


def test_compare_means(spark):
    df = spark.createDataFrame([("reference", 200.0), ("custom", 150.0), ("custom", None)],
                               "architecture STRING, v DOUBLE")
    r = compare_means(df, "v").first()
    assert (r["change_percent"], r["verdict"]) == (-25.0, "faster")
    r = compare_means(spark.createDataFrame([("reference", 0.0), ("custom", 1.0)], "architecture STRING, v DOUBLE"),
                      "v").first()
    assert r["change_percent"] is None and r["verdict"] is None
    r = compare_means(spark.createDataFrame([("reference", 3.0), ("custom", 3.0)], "architecture STRING, v DOUBLE"),
                      "v").first()
    assert (r["change_percent"], r["verdict"]) == (0.0, "slower")


def test_write_throughput_example(spark):
    rows = [(0, 0), (10, 500), (20, None), (30, 900), (40, 100)]
    df = spark.createDataFrame([("r", "custom", t, w) for t, w in rows],
                               "run_id STRING, architecture STRING, timestamp BIGINT, written_rows BIGINT")
    got = [r["write_rate"] for r in write_throughput(df).orderBy("timestamp").collect()]
    assert got == [50.0, 0.0, 0.0, -80.0]


def test_achieved_rate_checkpoints(spark):
    rows = [("r", "custom", 100 + i // 7, i, "200", 5) for i in range(2500)]
    df = spark.createDataFrame(rows, "run_id STRING, architecture STRING, timestamp BIGINT, "
                                     "requests_sent BIGINT, http_status STRING, response_time_ms BIGINT")
    got = {(r["requests"], r["is_final"]): (r["elapsed_seconds"], r["rate"]) for r in achieved_rate(df).collect()}
    assert got[(1000, False)] == (142, 7.04)
    assert got[(2000, False)] == (285, 7.01)
    assert got[(2500, True)] == (357, 7.0)
    assert len(got) == 3


def test_overlay_needs_both_sides(spark):
    s = stats(spark, [(100, "doris-be-1", "10%", "1B / 1B", "5%", "", "", 1, "reference", "r1"),
                      (110, "clickhouse-1", "20%", "1B / 1B", "6%", "", "", 1, "custom", "c1"),
                      (90, "clickhouse-1", "20%", "1B / 1B", "6%", "", "", 1, "custom", "c0")])
    db = spark.createDataFrame([(105, 1.0, None, "reference", "r1"), (120, 2.0, 7, "custom", "c1")],
                               "timestamp BIGINT, qps DOUBLE, memory_usage BIGINT, architecture STRING, run_id STRING")
    tm = spark.createDataFrame([], "timestamp BIGINT, dashboard_id STRING, load_time_ms BIGINT, "
                                   "architecture STRING, run_id STRING")
    got = sorted((r["run_id"], r["measure"], r["elapsed_seconds"]) for r in overlay_runs(s, db, tm).collect())
    assert got == [("c1", "qps", 10), ("c1", "storage_cpu_percent", 0), ("c1", "storage_mem_percent", 0),
                   ("r1", "qps", 5), ("r1", "storage_cpu_percent", 0), ("r1", "storage_mem_percent", 0)]


def test_write_throughput_across_hour_buckets(spark):
    rows = [(t, w) for t, w in [(0, 0), (10, 500), (20, None), (30, 900), (40, 100), (40, 100), (50, 300)]]
    df = spark.createDataFrame([("r", "custom", t, w) for t, w in rows],
                               "run_id STRING, architecture STRING, timestamp BIGINT, written_rows BIGINT")
    wide = sorted((r["timestamp"], r["write_rate"]) for r in write_throughput(df).collect())
    narrow = sorted((r["timestamp"], r["write_rate"]) for r in write_throughput(df, bucket_seconds=7).collect())
    assert wide == narrow == [(10, 50.0), (20, 0.0), (30, 0.0), (40, -80.0), (40, 0.0), (50, 20.0)]


def test_last_before_is_bucket_independent(spark):
    from pyspark.sql import functions as F
    from accesslens.operators.neighbours import last_before
    rows = [("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 9, "y"), ("a", 10, None), ("b", 4, None),
            ("b", 5, "z"), ("a", 30, None)]
    df = spark.createDataFrame(rows, "k STRING, seq BIGINT, v STRING")
    for size in (1, 2, 7, 100):
        got = {(r["k"], r["seq"]): r["before_v"]
               for r in last_before(df, ["k"], ["seq"], "v", F.floor(F.col("seq") / F.lit(size))).collect()}
        assert got == {("a", 1): None, ("a", 2): None, ("a", 3): "x", ("a", 9): "x", ("a", 10): "y",
                       ("a", 30): "y", ("b", 4): None, ("b", 5): None}


def test_percentages_with_a_type_suffix_are_no_numbers(spark):
    from pyspark.sql import functions as F

    from accesslens.functions.numbers import to_double

    want = {"5d%": None, "5%": 5.0, " 1.5e1": 15.0, "--": None, "": None, "1f": None, ".5%": 0.5, "5%%": None}
    rows = spark.createDataFrame([(x,) for x in want], "x string").select("x", to_double(F.col("x"), "%?").alias("n")).collect()
    assert {r.x: r.n for r in rows} == want
