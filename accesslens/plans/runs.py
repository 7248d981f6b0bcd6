"""Named queries and the comparison job over benchmark-run samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import runs as ops
from accesslens.session import new_work_path, use_utc
from accesslens.sources.runs import read_run_table
from accesslens.sources.versioned import append_version, new_version, read_latest


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_run_table(spark, base, name)


def clean_container_stats(spark: SparkSession, base: str) -> DataFrame:
    """Container samples as numbers: CPU %, memory %, memory used in MB and bytes."""
    return ops.clean_container_stats(_t(spark, base, "container_stats"))


def classify_components(spark: SparkSession, base: str) -> DataFrame:
    """Container samples tagged with their pipeline components."""
    return ops.classify_components(_t(spark, base, "container_stats"))


def component_usage(spark: SparkSession, base: str) -> DataFrame:
    """Mean CPU and memory percent per architecture and component."""
    return ops.component_usage(_t(spark, base, "container_stats"))


def compare_query_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean store query time, candidate against baseline."""
    return ops.compare_means(_t(spark, base, "db_samples"), "avg_query_time_ms")


def compare_dashboard_load(spark: SparkSession, base: str) -> DataFrame:
    """Mean dashboard load time, candidate against baseline."""
    return ops.compare_means(_t(spark, base, "dashboard_timings"), "load_time_ms")


def dashboard_load_times(spark: SparkSession, base: str) -> DataFrame:
    """Mean dashboard load time per architecture and dashboard."""
    return ops.dashboard_load_times(_t(spark, base, "dashboard_timings"))


def achieved_rate(spark: SparkSession, base: str) -> DataFrame:
    """Requests per second the load generator achieved, per run."""
    return ops.achieved_rate(_t(spark, base, "load_results"))


def write_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Rows written per second between neighbouring database samples."""
    return ops.write_throughput(_t(spark, base, "db_samples"))


def latest_runs(spark: SparkSession, base: str) -> DataFrame:
    """The latest run of each architecture."""
    return ops.latest_runs(_t(spark, base, "container_stats"))


def overlay_runs(spark: SparkSession, base: str) -> DataFrame:
    """The latest runs' series on one elapsed-time axis."""
    return ops.overlay_runs(_t(spark, base, "container_stats"), _t(spark, base, "db_samples"),
                            _t(spark, base, "dashboard_timings"))


def run_benchmark_comparison(stats: DataFrame, db: DataFrame, timings: DataFrame, out_path: str) -> None:
    """Compare the latest baseline and candidate runs and write four tables.

    ``comparison``, ``component_usage``, ``write_throughput`` and
    ``overlay`` are appended under ``out_path`` as one new version, all
    restricted to the latest run of each architecture.
    """
    runs = ops.latest_runs(stats)
    stats_r = ops.restrict_to_runs(stats, runs)
    db_r = ops.restrict_to_runs(db, runs)
    timings_r = ops.restrict_to_runs(timings, runs)
    tables = {
        "comparison": ops.comparison_table(stats_r, db_r, timings_r),
        "component_usage": ops.component_usage(stats_r),
        "write_throughput": ops.write_throughput(db_r),
        "overlay": ops.overlay_runs(stats_r, db_r, timings_r, runs),
    }
    version = new_version()
    for name, df in tables.items():
        append_version(df, f"{out_path}/{name}", version=version)


def benchmark_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Run the comparison job into a fresh location and return the comparison table."""
    out = new_work_path(spark, "benchmark-comparison")
    run_benchmark_comparison(_t(spark, base, "container_stats"), _t(spark, base, "db_samples"),
                             _t(spark, base, "dashboard_timings"), out)
    return read_latest(spark, f"{out}/comparison")


def benchmark_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the history of all runs' measures into a fresh location and return it."""
    names = ("load_results", "container_stats", "db_samples", "dashboard_timings", "collector_snapshots")
    out = new_work_path(spark, "benchmark-history")
    append_version(ops.benchmark_history(ops.run_measures(*[_t(spark, base, n) for n in names])), out)
    return read_latest(spark, out)
