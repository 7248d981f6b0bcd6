"""Plan checks: every named query stays in the JVM and never builds all pairs."""

import re

import pytest

from accesslens.plans import entities, json_logs, logs, metrics, runs, snapshots
from tests.conftest import data_dir

# A window spec whose first argument is an ordering has no partition keys.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]*(ASC|DESC)")

LAZY_QUERIES = [
    logs.parse_access_logs, logs.parse_access_logs_utc, logs.log_rejects, logs.stored_row_count,
    logs.ingestion_slice, logs.ingestion_latency, logs.ingestion_latency_approx, logs.web_log_stats_1m,
    logs.interface_stats_1m, logs.ip_stats_1m, logs.parse_log_sql_function,
    metrics.counter_rate, metrics.sample_at_steps, metrics.select_series, metrics.gauge_last_value,
    metrics.ingestion_throughput, metrics.read_throughput, metrics.avg_query_time, metrics.query_latency,
    metrics.broker_throughput, metrics.job_throughput, metrics.job_throughput_gauge,
    metrics.container_cpu_percent, metrics.container_memory_rate, metrics.container_memory_mb,
    runs.clean_container_stats, runs.classify_components, runs.component_usage, runs.compare_query_time,
    runs.compare_dashboard_load, runs.dashboard_load_times, runs.achieved_rate, runs.write_throughput,
    runs.latest_runs, runs.overlay_runs,
    snapshots.parse_info_snapshots, snapshots.flatten_job_snapshots, snapshots.dashboard_uids,
    snapshots.parse_topic_listings, snapshots.parse_consumer_listings, snapshots.pivot_db_counters,
    snapshots.relabel_metrics, json_logs.flatten_log_records, json_logs.clean_timestamps,
    entities.resolve_tokens, entities.current_user, entities.get_contacts, entities.get_addresses,
    entities.list_addresses, entities.search_contacts, entities.contact_search_pages,
    entities.validate_requests, entities.export_users, entities.export_contacts, entities.entity_orphans,
    entities.register_users, entities.create_contacts, entities.create_addresses, entities.update_contacts,
    entities.update_addresses, entities.update_users, entities.login_logout, entities.delete_contacts,
    entities.delete_addresses,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_python_or_cartesian_product(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    # A window without a partition spec would move all its rows into one task.
    assert not UNPARTITIONED_WINDOW.search(plan)


def test_scan_reads_only_needed_columns(spark):
    df = logs.web_log_stats_1m(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<record_id:bigint,arrival_time:timestamp,line:string>" in text


def test_metric_filter_reaches_the_scan(spark):
    df = metrics.ingestion_throughput(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,doris_be_load_rows)]" in text


def test_window_check_detects_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(bad._jdf.queryExecution().executedPlan().toString())
    assert not UNPARTITIONED_WINDOW.search(good._jdf.queryExecution().executedPlan().toString())
