"""Statistics over the log table: stored rows, ingestion latency and the
per-minute rollups of traffic, per URL path and per client address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.operators.first_rows import first_rows, time_levels
from accesslens.session import new_work_path

LATENCY_COLUMNS = ("min_latency_seconds", "max_latency_seconds", "avg_latency_seconds",
                   "p50_latency_seconds", "p95_latency_seconds", "p99_latency_seconds")


def stored_row_count(logs: DataFrame) -> DataFrame:
    """``stored_rows``: the number of rows in the log table."""
    return logs.agg(F.count(F.lit(1)).alias("stored_rows"))


def _response_seconds() -> Column:
    # response_time is stored as FLOAT; read it back through its shortest
    # decimal text so 0.004 sums as 0.004 and not as 0.004000000189989805.
    return F.col("response_time").cast("string").cast("double")


def _minute_rollup(logs: DataFrame, group: list[Column], bands: bool) -> DataFrame:
    rt = _response_seconds()
    aggs = [
        F.count(F.lit(1)).alias("request_count"),
        F.avg(rt).alias("avg_response_time"),
        F.min(rt).alias("min_response_time"),
        F.max(rt).alias("max_response_time"),
    ]
    if bands:
        aggs += [
            F.count_if((rt >= 1) & (rt < 5)).alias("band_1_5s"),
            F.count_if((rt >= 5) & (rt <= 10)).alias("band_5_10s"),
            F.count_if(rt > 10).alias("band_10s_plus"),
        ]
    minute = F.date_trunc("minute", F.col("time")).alias("timestamp")
    return logs.groupBy(minute, *group).agg(*aggs)


def web_log_stats_1m(logs: DataFrame) -> DataFrame:
    """Per minute: request count, mean/min/max response time, slow-request bands.

    Bands are 1 <= s < 5, 5 <= s <= 10 and s > 10 seconds.  Empty minutes
    give no row.  Partial aggregation keeps the shuffle to one row per
    minute and task.
    """
    return _minute_rollup(logs, [], bands=True)


def interface_stats_1m(logs: DataFrame) -> DataFrame:
    """Per minute and URL path: request count and mean/min/max response time."""
    return _minute_rollup(logs, [F.col("url").alias("interface")], bands=False)


def ip_stats_1m(logs: DataFrame) -> DataFrame:
    """Per minute and client address: request count and mean/min/max response time.

    A hot address (a load tester) only adds one partial row per task and
    minute, thanks to map-side combine.
    """
    return _minute_rollup(logs, [F.col("ip").alias("ip_address")], bands=False)


def latency_seconds() -> Column:
    """Whole seconds from request time to ingestion, truncated toward zero."""
    return F.expr("timestampdiff(SECOND, time, ingestion_time)")


def _latency_input(logs: DataFrame) -> DataFrame:
    return logs.select("record_id", "time", "ingestion_time").filter(
        F.col("time").isNotNull() & F.col("ingestion_time").isNotNull())


_SLICE_ORDER = ["ingestion_time", "time", "record_id"]


def _slice_levels() -> list[Column]:
    return time_levels("ingestion_time") + time_levels("time")


def ingestion_slice(logs: DataFrame, offset: int = 2, limit: int | None = 1_000_000) -> DataFrame:
    """The earliest-ingested rows: order by ingestion time, then time, then
    record id; skip ``offset`` rows and keep ``limit`` (all when None).

    Returns record_id, time, ingestion_time and latency_seconds.  The
    three-column input is written to the working folder once, since finding
    the slice's boundary takes a few small passes over it.
    """
    path = new_work_path(logs.sparkSession, "latency-input")
    _latency_input(logs).write.parquet(path)
    rows = logs.sparkSession.read.parquet(path)
    if limit is None:
        chosen = rows
        head = first_rows(rows, _slice_levels(), _SLICE_ORDER, offset) if offset > 0 else None
    else:
        chosen = first_rows(rows, _slice_levels(), _SLICE_ORDER, offset + limit)
        head = chosen.orderBy(*_SLICE_ORDER).limit(offset) if offset > 0 else None
    if head is not None:
        # At most ``offset`` rows: a proven bound, so broadcasting is safe.
        chosen = chosen.join(F.broadcast(head.select("record_id")), "record_id", "left_anti")
    return chosen.select("record_id", "time", "ingestion_time",
                         latency_seconds().alias("latency_seconds"))


def ingestion_latency(logs: DataFrame, offset: int = 2, limit: int | None = 1_000_000,
                      exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Min, max, mean and p50/p95/p99 of ingestion latency over the slice.

    ``exact`` percentiles interpolate linearly between closest ranks; the
    approximate form returns data values within about ``1/accuracy`` of the
    requested rank, for slices too large to sort.
    """
    lat = ingestion_slice(logs, offset, limit).select(F.col("latency_seconds").alias("l"))
    if exact:
        pct = [F.percentile(F.col("l"), F.lit(p)) for p in (0.5, 0.95, 0.99)]
    else:
        pct = [F.percentile_approx(F.col("l"), p, accuracy).cast("double") for p in (0.5, 0.95, 0.99)]
    return lat.agg(
        F.min("l").cast("long").alias("min_latency_seconds"),
        F.max("l").cast("long").alias("max_latency_seconds"),
        F.avg("l").alias("avg_latency_seconds"),
        pct[0].alias("p50_latency_seconds"),
        pct[1].alias("p95_latency_seconds"),
        pct[2].alias("p99_latency_seconds"),
    )
