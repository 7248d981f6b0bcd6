"""Named queries over scraped metric samples (table ``metric_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import series
from accesslens.plans import panels
from accesslens.session import new_work_path, use_utc
from accesslens.sources.tables import read_table
from accesslens.sources.versioned import append_version, read_latest

ARCHIVE_SCHEMA = ("metric string, labels string, timestamp timestamp, sample_count long, min_value double, max_value double, "
                  "avg_value double, last_value double, increase double")


def _samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "metric_samples")


def counter_rate(spark: SparkSession, base: str) -> DataFrame:
    """1 m per-second rate of every counter series at 15 s steps."""
    s = _samples(spark, base).filter(~F.col("metric").isin(list(panels.GAUGES)))
    return series.counter_rate(s, 60, 15)


def sample_at_steps(spark: SparkSession, base: str) -> DataFrame:
    """Every gauge series read at 15 s steps with a 5 m lookback."""
    s = _samples(spark, base).filter(F.col("metric").isin(list(panels.GAUGES)))
    return series.sample_at_steps(s, 300, 15)


def select_series(spark: SparkSession, base: str) -> DataFrame:
    """Latency-sum samples of every user except the administrative ones."""
    return series.select_series(_samples(spark, base), "doris_fe_query_latency_ms_sum",
                                [("user", "!~", panels.ADMIN_USERS)])


def gauge_last_value(spark: SparkSession, base: str) -> DataFrame:
    """Each series' last value that is not NaN, as single-value gauges show it."""
    return series.last_not_nan(_samples(spark, base))


def archive_samples(samples: DataFrame, path: str) -> None:
    """Write the minute archive of ``samples`` as a new version of the table at ``path``."""
    append_version(series.minute_archive(samples, panels.GAUGES), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the latest archive at ``path``."""
    return read_latest(spark, path, schema=ARCHIVE_SCHEMA)


def metric_archive(spark: SparkSession, base: str) -> DataFrame:
    """Thin all samples to one row per series and minute; write the archive and return its rows."""
    out = new_work_path(spark, "metric-archive")
    archive_samples(_samples(spark, base), out)
    return read_archive(spark, out)


def _panel(name: str):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return panels.PANELS[name](_samples(spark, base))
    query.__name__ = name
    query.__doc__ = panels.PANELS[name].__doc__
    return query


ingestion_throughput = _panel("ingestion_throughput")
read_throughput = _panel("read_throughput")
avg_query_time = _panel("avg_query_time")
query_latency = _panel("query_latency")
broker_throughput = _panel("broker_throughput")
job_throughput = _panel("job_throughput")
job_throughput_gauge = _panel("job_throughput_gauge")
container_cpu_percent = _panel("container_cpu_percent")
container_memory_rate = _panel("container_memory_rate")
container_memory_mb = _panel("container_memory_mb")


def panel_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh all panels into a fresh results table and return its rows."""
    out = new_work_path(spark, "panels")
    panels.panel_refresh(_samples(spark, base), out)
    return panels.read_panels(spark, out)
