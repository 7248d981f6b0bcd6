"""Benchmark-run analysis: clean container samples, tag pipeline components,
compare two architectures and derive rates over run samples.

Runs are identified by ``architecture`` (``reference`` is the baseline,
``custom`` the candidate) and ``run_id``, whose text starts with the run's
start time, so the greatest run id is the latest run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.numbers import to_double
from accesslens.operators.neighbours import previous_values
from accesslens.operators.snapshots import of_kind, parse_consumer_listings

BASELINE, CANDIDATE = "reference", "custom"
#: HTTP status of a request that got no answer.
FAILED_STATUS = "000"

# Pipeline components per architecture: a container belongs to a component
# when its name contains one of the substrings, case-insensitively.
COMPONENT_RULES = {
    "reference": {
        "ingestion": ("flume", "nginx"),
        "messaging": ("kafka",),
        "processing": ("flink",),
        "storage": ("doris", "redis"),
    },
    "custom": {
        "ingestion": ("filebeat", "nginx"),
        "messaging": ("kafka",),
        "processing": ("flink",),
        "storage": ("clickhouse",),
    },
}

# Multipliers of the memory units in container stats.
MEMORY_UNITS = {"B": 1, "kB": 1000, "KiB": 1024, "MB": 10**6, "MiB": 2**20, "GB": 10**9, "GiB": 2**30}


def _percent(text: Column) -> Column:
    return to_double(text, "%?")


def clean_container_stats(stats: DataFrame) -> DataFrame:
    """Numbers from container samples: CPU and memory percent, memory used.

    ``mem_usage_mb`` is the first number in ``mem_usage`` with its unit
    ignored (``1.5GiB`` gives 1.5); ``mem_usage_bytes`` applies the unit
    exactly in decimal arithmetic and truncates.  Unparsable text is NULL.
    """
    first_number = F.regexp_extract("mem_usage", r"([0-9.]+)", 1)
    quantity = F.regexp_extract("mem_usage", r"([0-9.]+)\s*([A-Za-z]*)", 1)
    unit = F.regexp_extract("mem_usage", r"([0-9.]+)\s*([A-Za-z]*)", 2)
    factors = F.create_map(*[x for k, v in MEMORY_UNITS.items() for x in (F.lit(k), F.lit(v))])
    factor = factors[unit].cast("decimal(20,0)")
    nbytes = (quantity.try_cast("decimal(24,8)") * factor).cast("long")
    return stats.select(
        "run_id", "architecture", "timestamp",
        F.timestamp_seconds("timestamp").alias("datetime"),
        "name",
        _percent(F.col("cpu_perc")).alias("cpu_percent"),
        _percent(F.col("mem_perc")).alias("mem_percent"),
        first_number.try_cast("double").alias("mem_usage_mb"),
        F.when(F.length(unit) > 0, nbytes).alias("mem_usage_bytes"),
    )


def component_tags(name: Column, architecture: Column, rules: dict = COMPONENT_RULES) -> Column:
    """Array of the components a container name belongs to (possibly empty)."""
    lowered = F.lower(name)
    components = sorted({c for per_arch in rules.values() for c in per_arch})
    tags = []
    for comp in components:
        cond = reduce(lambda a, b: a | b, [
            (architecture == F.lit(arch)) & reduce(lambda x, y: x | y, [lowered.contains(s) for s in subs])
            for arch, per_arch in rules.items() for c, subs in per_arch.items() if c == comp
        ])
        tags.append(F.when(cond, F.lit(comp)))
    return F.array_compact(F.array(*tags))


def classify_components(stats: DataFrame, rules: dict = COMPONENT_RULES) -> DataFrame:
    """One row per sample and matching component; no match gives no row."""
    return stats.select("run_id", "architecture", "timestamp", "name",
                        F.explode(component_tags(F.col("name"), F.col("architecture"), rules)).alias("component"))


def tagged_usage_samples(stats: DataFrame, rules: dict = COMPONENT_RULES) -> DataFrame:
    """Cleaned samples, one row per matching component."""
    cleaned = clean_container_stats(stats)
    return cleaned.withColumn("component", F.explode(component_tags(F.col("name"), F.col("architecture"), rules)))


def component_usage(stats: DataFrame, rules: dict = COMPONENT_RULES) -> DataFrame:
    """Mean CPU and memory percent per architecture and component over all samples."""
    return tagged_usage_samples(stats, rules).groupBy("architecture", "component").agg(
        F.avg("cpu_percent").alias("avg_cpu_percent"),
        F.avg("mem_percent").alias("avg_mem_percent"))


def change_and_verdict(baseline: Column, candidate: Column) -> tuple[Column, Column]:
    """Percent change of the candidate over a positive baseline, and its verdict."""
    change = F.when(baseline > 0, (candidate - baseline) / baseline * 100)
    verdict = F.when(change < 0, F.lit("faster")).when(change >= 0, F.lit("slower"))
    return change, verdict


def compare_means(df: DataFrame, column: str, measure: str | None = None,
                  baseline: str = BASELINE, candidate: str = CANDIDATE) -> DataFrame:
    """One row comparing the mean of ``column`` between two architectures."""
    arch = F.col("architecture")
    means = df.agg(
        F.avg(F.when(arch == baseline, F.col(column))).cast("double").alias("baseline_mean"),
        F.avg(F.when(arch == candidate, F.col(column))).cast("double").alias("candidate_mean"))
    change, verdict = change_and_verdict(F.col("baseline_mean"), F.col("candidate_mean"))
    return means.select(F.lit(measure or column).alias("measure"), "baseline_mean", "candidate_mean",
                        change.alias("change_percent"), verdict.alias("verdict"))


def dashboard_load_times(timings: DataFrame) -> DataFrame:
    """Mean load time per architecture and dashboard, with the number of rows."""
    return timings.groupBy("architecture", "dashboard_id").agg(
        F.avg("load_time_ms").alias("avg_load_time_ms"), F.count(F.lit(1)).alias("samples"))


def achieved_rate(results: DataFrame, every: int = 1000) -> DataFrame:
    """Requests per second achieved per run: at every ``every``-th request and overall.

    Elapsed time runs from the run's first recorded row; the rate is cut,
    not rounded, to two decimals with integer arithmetic, and NULL when no
    time has passed.  Per-run totals are a small aggregate joined back to
    the checkpoint rows (one in ``every``).
    """
    runs = results.groupBy("run_id", "architecture").agg(
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"), F.count(F.lit(1)).alias("n"))
    marks = results.filter(((F.col("requests_sent") + 1) % every) == 0).select(
        "run_id", "architecture", (F.col("requests_sent") + 1).alias("requests"), "timestamp")
    checkpoints = marks.join(runs, ["run_id", "architecture"]).filter(F.col("requests") <= F.col("n")).select(
        "run_id", "architecture", "requests", (F.col("timestamp") - F.col("t0")).alias("elapsed_seconds"),
        F.lit(False).alias("is_final"))
    final = runs.select("run_id", "architecture", F.col("n").alias("requests"),
                        (F.col("t1") - F.col("t0")).alias("elapsed_seconds"), F.lit(True).alias("is_final"))
    both = checkpoints.unionByName(final)
    rate = F.when(F.col("elapsed_seconds") != 0,
                  F.expr("(requests * 100) div elapsed_seconds") / F.lit(100.0))
    return both.select("run_id", "architecture", F.col("requests").cast("long"),
                       F.col("elapsed_seconds").cast("long"), rate.cast("double").alias("rate"), "is_final")


def write_throughput(db: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Rows written per second between neighbouring samples of each run.

    NULL operands, a zero time step or a non-finite result give 0; negative
    rates (counter restarts) stay; each run's first row has no rate.  The
    neighbour lookup is spread over runs and hours, so one long run is not
    one task.
    """
    has_rows = db.groupBy("run_id").agg(F.count("written_rows").alias("c")).filter(F.col("c") > 0)
    df = db.join(has_rows.select("run_id"), "run_id", "left_semi").select(
        "run_id", "architecture", "timestamp", "written_rows")
    df = previous_values(df, ["run_id"], ["timestamp", "written_rows"], ["timestamp", "written_rows"],
                         F.floor(F.col("timestamp") / F.lit(bucket_seconds)))
    rate = F.try_divide((F.col("written_rows") - F.col("prev_written_rows")).cast("double"),
                        (F.col("timestamp") - F.col("prev_timestamp")).cast("double"))
    rate = F.when(F.isnan(rate) | (F.abs(rate) == float("inf")), F.lit(0.0)).otherwise(F.coalesce(rate, F.lit(0.0)))
    return df.filter(F.col("prev_timestamp").isNotNull()).select("run_id", "architecture", "timestamp",
                                                                 rate.alias("write_rate"))


def latest_runs(samples: DataFrame) -> DataFrame:
    """The run whose id sorts last, per architecture."""
    return samples.groupBy("architecture").agg(F.max("run_id").alias("run_id"))


def restrict_to_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of ``df`` belonging to the given runs (one small row per run)."""
    return df.join(runs.select("architecture", "run_id"), ["architecture", "run_id"], "left_semi")


def overlay_runs(stats: DataFrame, db: DataFrame, timings: DataFrame,
                 runs: DataFrame | None = None) -> DataFrame:
    """Long-form series of the chosen runs on one elapsed-time axis.

    Measures: ``storage_cpu_percent`` and ``storage_mem_percent`` per
    storage container, ``qps``, ``db_memory_usage`` and
    ``dashboard_load_ms`` per dashboard.  Elapsed seconds count from each
    run's first container sample.  A measure is kept only when both
    architectures have a value for it.
    """
    runs = latest_runs(stats) if runs is None else runs
    stats_r = restrict_to_runs(stats, runs)
    t0 = stats_r.groupBy("architecture", "run_id").agg(F.min("timestamp").alias("t0"))
    storage = tagged_usage_samples(stats_r).filter(F.col("component") == "storage")
    parts = [
        storage.select("architecture", "run_id", F.lit("storage_cpu_percent").alias("measure"),
                       F.col("name").alias("series"), "timestamp", F.col("cpu_percent").alias("value")),
        storage.select("architecture", "run_id", F.lit("storage_mem_percent").alias("measure"),
                       F.col("name").alias("series"), "timestamp", F.col("mem_percent").alias("value")),
    ]
    db_r = restrict_to_runs(db, runs)
    for measure, col in (("qps", "qps"), ("db_memory_usage", "memory_usage")):
        parts.append(db_r.select("architecture", "run_id", F.lit(measure).alias("measure"),
                                 F.lit(None).cast("string").alias("series"), "timestamp",
                                 F.col(col).cast("double").alias("value")))
    parts.append(restrict_to_runs(timings, runs).select(
        "architecture", "run_id", F.lit("dashboard_load_ms").alias("measure"),
        F.col("dashboard_id").alias("series"), "timestamp", F.col("load_time_ms").cast("double").alias("value")))
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())
    # The measures are the five named above, so the list of those with
    # values on both sides is a bounded handful of names.
    both = [r["measure"] for r in rows.groupBy("measure").agg(
        F.countDistinct("architecture").alias("k")).filter(F.col("k") >= 2).collect()]
    return (rows.filter(F.col("measure").isin(both)).join(t0, ["architecture", "run_id"])
            .select("architecture", "run_id", "measure", "series",
                    (F.col("timestamp") - F.col("t0")).alias("elapsed_seconds"), "value"))


def comparison_table(stats: DataFrame, db: DataFrame, timings: DataFrame) -> DataFrame:
    """Baseline against candidate for every measure of the given samples.

    ``cpu_<component>`` and ``mem_<component>`` for each component with
    samples on either side, ``avg_query_time_ms`` and ``load_time_ms``.
    """
    arch = F.col("architecture")
    per_comp = tagged_usage_samples(stats).groupBy("component").agg(
        F.avg(F.when(arch == BASELINE, F.col("cpu_percent"))).alias("b_cpu"),
        F.avg(F.when(arch == CANDIDATE, F.col("cpu_percent"))).alias("c_cpu"),
        F.avg(F.when(arch == BASELINE, F.col("mem_percent"))).alias("b_mem"),
        F.avg(F.when(arch == CANDIDATE, F.col("mem_percent"))).alias("c_mem"))
    usage = per_comp.select(F.inline(F.array(
        F.struct(F.concat(F.lit("cpu_"), F.col("component")).alias("measure"),
                 F.col("b_cpu").alias("baseline_mean"), F.col("c_cpu").alias("candidate_mean")),
        F.struct(F.concat(F.lit("mem_"), F.col("component")).alias("measure"),
                 F.col("b_mem").alias("baseline_mean"), F.col("c_mem").alias("candidate_mean")))))
    change, verdict = change_and_verdict(F.col("baseline_mean"), F.col("candidate_mean"))
    usage = usage.select("measure", "baseline_mean", "candidate_mean",
                         change.alias("change_percent"), verdict.alias("verdict"))
    return (usage.unionByName(compare_means(db, "avg_query_time_ms"))
            .unionByName(compare_means(timings, "load_time_ms")))


def run_measures(results: DataFrame, stats: DataFrame, db: DataFrame, timings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``architecture, run_id, measure, value``: every measure of every run that has one.

    ``achieved_rate`` is the run's overall rate, ``failed_percent`` the share of
    requests without an answer, ``max_consumer_lag`` the largest lag of any
    consumer; all others are means over the run's samples.
    """
    run = ["architecture", "run_id"]

    def means(df: DataFrame, **columns: Column) -> DataFrame:
        found = df.groupBy(*run).agg(*[F.avg(c).cast("double").alias(name) for name, c in columns.items()])
        return found.unpivot(run, list(columns), "measure", "value")

    final = achieved_rate(results).filter("is_final").select(*run, F.lit("achieved_rate").alias("measure"), F.col("rate").alias("value"))
    usage = tagged_usage_samples(stats).groupBy(*run, "component").agg(
        F.avg("cpu_percent").alias("cpu_"), F.avg("mem_percent").alias("mem_")).unpivot([*run, "component"], ["cpu_", "mem_"], "kind", "value")
    lags = parse_consumer_listings(snapshots).groupBy("snapshot_id").agg(F.max("lag").alias("lag"))
    lags = lags.join(of_kind(snapshots, "consumer_listing").select("snapshot_id", "architecture", "run_id"), "snapshot_id")
    parts = [
        final,
        means(results, failed_percent=F.when(F.col("http_status") == FAILED_STATUS, 100.0).otherwise(0.0),
              response_time_ms=F.col("response_time_ms")),
        means(db, avg_query_time_ms=F.col("avg_query_time_ms")),
        means(timings, load_time_ms=F.col("load_time_ms")),
        usage.select(*run, F.concat("kind", "component").alias("measure"), "value"),
        lags.groupBy(*run).agg(F.max("lag").cast("double").alias("value")).select(*run, F.lit("max_consumer_lag").alias("measure"), "value"),
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())


def benchmark_history(measures: DataFrame) -> DataFrame:
    """Each measure of a run beside its value in the architecture's previous run that has it."""
    order = Window.partitionBy("architecture", "measure").orderBy("run_id")
    before = F.lag("value").over(order)
    return measures.select("architecture", "run_id", "measure", "value", F.lag("run_id").over(order).alias("previous_run_id"),
                           before.alias("previous_value")).withColumn(
        "change_percent", change_and_verdict(F.col("previous_value"), F.col("value"))[0])
