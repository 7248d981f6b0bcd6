"""Time-series operators over scraped samples ``(metric, labels, ts, value)``.

A series is a metric with its full label set.  Range queries are evaluated
at steps that are multiples of ``step`` since the epoch, between the
earliest and latest sample time of the input.

A window ordered by time finds each sample's neighbours (dropping exact
copies on the way); it is partitioned by series and hour so that a dense
series is not one task.  Each sample is then expanded to the few steps
whose range holds it (range / step rows) and aggregated per series and
step, combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.labels import full_match, label_value

SERIES = ["metric", "labels"]
_US = 1_000_000


def series_predicate(metric: str | list[str] | None = None,
                     matchers: list[tuple[str, str, str]] = ()) -> Column:
    """The filter of :func:`select_series` as one boolean column."""
    cond = F.lit(True)
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        cond = cond & F.col("metric").isin(names)
    for key, op, arg in matchers:
        v = label_value(F.col("labels"), key)
        cond = cond & {"=": v == F.lit(arg), "!=": v != F.lit(arg),
                       "=~": full_match(v, arg), "!~": ~full_match(v, arg)}[op]
    return cond


def select_series(samples: DataFrame, metric: str | list[str] | None = None,
                  matchers: list[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of ``metric`` whose labels satisfy every matcher.

    A matcher is ``(label, op, regex)`` with ``op`` one of ``=``, ``!=``,
    ``=~`` and ``!~``.  Regexes match the whole value; a missing label
    reads as ``''``.  Rows are returned unchanged.
    """
    return samples.filter(series_predicate(metric, matchers))


def scale_series(series: DataFrame, factor: float) -> DataFrame:
    """Multiply every value by ``factor`` (e.g. 100 for percent, 1/2**20 for MiB)."""
    return series.withColumn("value", F.col("value") * F.lit(float(factor)))


def step_range(lo_us: int | None, hi_us: int | None, step_us: int) -> tuple[int, int]:
    """First and last step (microseconds) inside [lo, hi]; empty when there are no samples."""
    if lo_us is None:
        return 0, -1
    return -(-lo_us // step_us) * step_us, (hi_us // step_us) * step_us


def time_bounds(samples: DataFrame, predicates: dict[str, Column]) -> dict[str, tuple[int | None, int | None]]:
    """Earliest and latest sample time (microseconds) of several selections, in one pass."""
    us = F.unix_micros("ts")
    aggs = []
    for i, pred in enumerate(predicates.values()):
        aggs += [F.min(F.when(pred, us)).alias(f"lo{i}"), F.max(F.when(pred, us)).alias(f"hi{i}")]
    row = samples.agg(*aggs).first()
    return {name: (row[f"lo{i}"], row[f"hi{i}"]) for i, name in enumerate(predicates)}


def _step_bounds(samples: DataFrame, step_us: int, bounds=None) -> tuple[int, int]:
    """First and last step inside the samples' time range (or the given bounds).

    One small aggregate, read once; an empty input gives an empty range.
    """
    if bounds is None:
        bounds = time_bounds(samples, {"all": F.lit(True)})["all"]
    return step_range(bounds[0], bounds[1], step_us)


def _with_neighbours(samples: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Distinct samples with the previous value and next time of their series.

    Exact copies share (series, ts) and are dropped first.  The window is
    partitioned by series and time bucket, so one long, dense series is
    spread over many tasks; the neighbours of a bucket's first and last
    samples come from a small per-bucket summary (first and last sample of
    each series and bucket) and its own window over buckets.
    """
    keys = SERIES + ["bucket"]
    w = Window.partitionBy(*keys).orderBy("us")
    s = samples.select(*SERIES, F.unix_micros("ts").alias("us"), "value").withColumn(
        "bucket", F.floor(F.col("us") / F.lit(bucket_seconds * _US)).cast("long"))
    s = s.withColumn("_p", F.lag("us").over(w)).filter(
        F.col("_p").isNull() | (F.col("_p") != F.col("us"))).drop("_p")
    s = s.select(*keys, "us", "value",
                 F.lag("value").over(w).alias("prev_value"), F.lead("us").over(w).alias("next_us"))
    edges = s.groupBy(*keys).agg(F.min("us").alias("first_us"), F.max_by("value", "us").alias("last_value"))
    wb = Window.partitionBy(*SERIES).orderBy("bucket")
    edges = edges.select(*keys, F.lag("last_value").over(wb).alias("before_value"),
                         F.lead("first_us").over(wb).alias("after_us"))
    return s.join(edges, keys, "left").select(
        *SERIES, "us", "value",
        F.coalesce(F.col("prev_value"), F.col("before_value")).alias("prev_value"),
        F.coalesce(F.col("next_us"), F.col("after_us")).alias("next_us"))


def _explode_steps(df: DataFrame, first: Column, last: Column, lo: int, hi: int,
                   step_us: int) -> DataFrame:
    first = F.greatest(first, F.lit(lo))
    last = F.least(last, F.lit(hi))
    steps = F.when(first <= last, F.sequence(first, last, F.lit(step_us).cast("long")))
    return df.withColumn("t", F.explode(steps))


def counter_rate(samples: DataFrame, range_seconds: int = 60, step_seconds: int = 15,
                 keep_metric: bool = True, bucket_seconds: int = 3600, bounds=None) -> DataFrame:
    """Per-second increase of each counter over ``(t - range, t]`` at every step.

    With ``n >= 2`` samples from ``(t0, v0)`` to ``(t1, v1)`` in the range:
    the increase is ``v1 - v0`` plus the earlier value at each drop between
    consecutive samples (a counter reset); it is extrapolated toward the
    range edges unless an edge is farther than 1.1 average gaps (then half
    a gap is used), and never below a zero counter value.  Returns
    ``metric, labels, ts, value``; fewer than two samples give no row.
    """
    r_us, step_us = range_seconds * _US, step_seconds * _US
    lo, hi = _step_bounds(samples, step_us, bounds)
    s = _with_neighbours(samples, bucket_seconds).withColumn(
        "reset", F.when(F.col("value") < F.col("prev_value"), F.col("prev_value")).otherwise(F.lit(0.0)))
    first = F.expr(f"CAST(ceil(us / {step_us}D) AS BIGINT) * {step_us}")
    last = F.expr(f"CAST(floor((us + {r_us} - 1) / {step_us}D) AS BIGINT) * {step_us}")
    per_step = _explode_steps(s, first, last, lo, hi, step_us).groupBy(*SERIES, "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("us").alias("t0"), F.max("us").alias("t1"),
        F.min_by("value", "us").alias("v0"), F.max_by("value", "us").alias("v1"),
        (F.sum("reset") - F.min_by("reset", "us")).alias("resets"),
    ).filter(F.col("n") >= 2)
    r = float(range_seconds)
    increase = F.col("v1") - F.col("v0") + F.col("resets")
    span = (F.col("t1") - F.col("t0")) / F.lit(float(_US))
    gap = span / (F.col("n") - 1)
    head = (F.col("t0") - (F.col("t") - F.lit(r_us))) / F.lit(float(_US))
    tail = (F.col("t") - F.col("t1")) / F.lit(float(_US))
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    head = F.when((increase > 0) & (F.col("v0") >= 0), F.least(head, span * F.col("v0") / increase)).otherwise(head)
    value = increase * (span + head + tail) / span / F.lit(r)
    cols = (["metric"] if keep_metric else []) + ["labels"]
    return per_step.select(*cols, F.timestamp_micros("t").alias("ts"), value.alias("value"))


def sample_at_steps(samples: DataFrame, lookback_seconds: int = 300, step_seconds: int = 15,
                    keep_metric: bool = True, bucket_seconds: int = 3600, bounds=None) -> DataFrame:
    """Each series' latest sample at every step, looking back ``lookback`` seconds.

    A sample at ``ts`` answers the steps ``t`` with ``ts <= t < ts +
    lookback`` until the series' next sample.  Each sample expands only to
    the steps it answers, so the output is produced without a join.
    """
    lb_us, step_us = lookback_seconds * _US, step_seconds * _US
    lo, hi = _step_bounds(samples, step_us, bounds)
    s = _with_neighbours(samples, bucket_seconds)
    end = F.least(F.coalesce(F.col("next_us"), F.col("us") + F.lit(lb_us)), F.col("us") + F.lit(lb_us))
    first = F.expr(f"CAST(ceil(us / {step_us}D) AS BIGINT) * {step_us}")
    last = F.floor((end - 1) / F.lit(float(step_us))).cast("long") * F.lit(step_us)
    cols = (["metric"] if keep_metric else []) + ["labels"]
    return _explode_steps(s, first, last, lo, hi, step_us).select(
        *cols, F.timestamp_micros("t").alias("ts"), "value")


def minute_archive(samples: DataFrame, gauges: list[str] | tuple[str, ...], bucket_seconds: int = 3600) -> DataFrame:
    """One row per series and minute with its extremes, mean, last value and counter increase.

    Copies count once, NaN and NULL values not at all.  A counter's increase sums what
    each sample of the minute rose by since the sample before it, also when that lies
    in an earlier minute; after a drop, a restart from 0, that is the value itself.  So
    increases of neighbouring minutes add up.  Gauges, named by metric, have none.
    """
    s = _with_neighbours(samples.filter(~F.isnan("value") & F.col("value").isNotNull()), bucket_seconds)
    value, before = F.col("value"), F.col("prev_value")
    rise = F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)
    minute = F.timestamp_seconds(F.floor(F.col("us") / F.lit(60 * _US)) * 60).alias("timestamp")
    return s.withColumn("rise", F.when(~F.col("metric").isin(list(gauges)), rise)).groupBy(*SERIES, minute).agg(
        F.count("*").alias("sample_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.max_by("value", "us").alias("last_value"), F.sum("rise").alias("increase"))


def divide_series(left: DataFrame, right: DataFrame, on: list[str] = ("labels", "ts")) -> DataFrame:
    """Match series one to one on labels and step and divide; unmatched drop out.

    Division by zero gives NULL.
    """
    on = list(on)
    return left.alias("l").join(right.alias("r"), on, "inner").select(
        *on, F.try_divide(F.col("l.value"), F.col("r.value")).alias("value"))


def max_by_label(series: DataFrame, key: str) -> DataFrame:
    """Maximum across series at each step, grouped by label ``key`` (missing reads as '').

    NaN only wins when every value at that step is NaN.
    """
    v = F.col("value")
    return series.groupBy(label_value(F.col("labels"), key).alias(key), "ts").agg(
        F.coalesce(F.max(F.when(~F.isnan(v), v)), F.max(v)).alias("value"))


def last_not_nan(samples: DataFrame) -> DataFrame:
    """Each series' latest sample whose value is not NaN; all-NaN series give no row."""
    good = samples.filter(~F.isnan("value") & F.col("value").isNotNull())
    return good.groupBy(*SERIES).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    ).select(*SERIES, "ts", "value")
