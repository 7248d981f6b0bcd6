"""The log table's files: which of them readers use, and their compaction.

Each ingest batch adds files under its date and batch.  A compaction rewrites
a day's rows into few files and then adds one commit record, a single small
file that says which batches' files the new ones stand for.  Until that record
is there readers use the old files, from then on the new ones; no file is
deleted or changed.  Rewritten rows keep the name of their batch: if a batch is
written again after a failure, its newer attempt still takes their place.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.access_logs import LOG_COLUMNS
from accesslens.sources.versioned import VERSION, append_version, new_version

SCHEMA = ("record_id long, time timestamp, ip string, method string, response_time float, url string, param string, protocol string, "
          "response_code int, response_byte int, user_agent string, ingestion_time timestamp, source_batch string, "
          f"date date, ingest_batch string, {VERSION} string")
COMMITS = f"compaction string, date date, source_batch string, {VERSION} string"
#: Rows of a compacted file, about 100 MB of them. One task sorts them by time, for which they take about 600 MB of memory.
FILE_ROWS = 2_000_000


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """What each day's latest compaction stands for."""
    try:
        found = spark.read.schema(COMMITS).parquet(f"{path}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)
    latest = found.groupBy("date").agg(F.max("compaction").alias("compaction"))
    return found.join(latest, ["date", "compaction"], "left_semi")


def visible_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the log table once, with its storage columns and ``file``.

    Which files count follows from folder names and commit records alone, so
    the joins' small sides have one row per date and batch.  Each stands for at
    least one file, and the driver lists those anyway; so the last join can
    broadcast them and leaves the table's rows where they are read.
    """
    table = spark.read.schema(SCHEMA).parquet(path)
    commits = _commits(spark, path)
    folders = table.select("date", "ingest_batch", VERSION).distinct()
    own = folders.filter(F.col("ingest_batch") != F.col(VERSION)).select("date", F.col("ingest_batch").alias("source_batch"), VERSION)
    attempts = own.unionByName(commits.select("date", "source_batch", VERSION))
    newest = attempts.groupBy("source_batch").agg(F.max(VERSION).alias(VERSION))
    kept = commits.join(newest, ["source_batch", VERSION], "left_semi").select(
        "date", F.col("compaction").alias("ingest_batch"), F.col("compaction").alias(VERSION), "source_batch")
    plain = own.join(newest, ["source_batch", VERSION], "left_semi").join(commits, ["date", "source_batch", VERSION], "left_anti").select(
        "date", F.col("source_batch").alias("ingest_batch"), VERSION, F.lit("").alias("source_batch"))
    rows = table.select("*", F.col("_metadata.file_path").alias("file")).withColumn("source_batch", F.coalesce("source_batch", F.lit("")))
    return rows.join(F.broadcast(kept.unionByName(plain)), ["date", "ingest_batch", VERSION, "source_batch"], "left_semi")


def _files(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "file").agg(F.count("*").alias("n")).groupBy("date").agg(
        F.count("*").alias("files"), F.sum("n").alias("row_count"))


def compact_log_days(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the closed days of a log table into few files, without changing any row.

    A day is closed when it lies before the date of the latest ingestion.  Days
    that already have as few files as they need are left alone.  Returns one row
    per day: ``day``, ``row_count``, ``compacted`` (whether it is closed),
    ``files_before`` and ``files_after``.
    """
    rows = visible_rows(spark, path)
    last = rows.agg(F.to_date(F.max("ingestion_time"))).first()[0]
    # One row per day: few enough for the driver, whatever the table's size.
    days = _files(rows).withColumn("closed", F.col("date") < F.lit(last)).withColumn(
        "wanted", F.ceil(F.col("row_count") / FILE_ROWS).cast("int")).collect()
    todo = {d.date: d for d in days if d.closed and d.files > d.wanted}
    if todo:
        name = new_version()
        firsts = accumulate((d.wanted for d in todo.values()), initial=0)
        plan = spark.createDataFrame([(d.date, d.wanted, first) for d, first in zip(todo.values(), firsts)], "date date, wanted int, first int")
        source = F.when(F.col("source_batch") == "", F.col("ingest_batch")).otherwise(F.col("source_batch"))
        chosen = rows.filter(F.col("date").isin(list(todo))).withColumn("source_batch", source)
        # Every file has a task of its own; dealt by hash, one task could get several days.
        file = (F.col("first") + F.pmod(F.xxhash64("record_id"), "wanted")).cast("int")
        dealt = chosen.join(F.broadcast(plan), "date").repartitionById(sum(d.wanted for d in todo.values()), file).sortWithinPartitions("date", "time")
        append_version(dealt.select(*LOG_COLUMNS, "source_batch", "date", F.lit(name).alias("ingest_batch")), path, ["date", "ingest_batch"], name)
        written = spark.read.schema(SCHEMA).parquet(path).filter(F.col("ingest_batch") == name)
        found = {r.date: r["count"] for r in written.groupBy("date").count().collect()}
        if found != {d.date: d.row_count for d in todo.values()}:
            raise RuntimeError("the log table changed while it was compacted; nothing was committed")
        _commit(_sources(rows, list(todo), _commits(spark, path)), path, name)
    after = {r.date: r.files for r in _files(visible_rows(spark, path)).collect()}
    return spark.createDataFrame([(d.date, d.row_count, d.closed, d.files, after[d.date]) for d in days],
                                 "day date, row_count long, compacted boolean, files_before long, files_after long")


def _sources(rows: DataFrame, dates: list, commits: DataFrame) -> DataFrame:
    """The batches, with the version read, behind the visible rows of ``dates``."""
    held = rows.filter(F.col("date").isin(dates)).select("date", "ingest_batch", VERSION, "source_batch").distinct()
    plain = held.filter("source_batch = ''").select("date", F.col("ingest_batch").alias("source_batch"), VERSION)
    again = held.filter("source_batch != ''").select("date", "source_batch").join(commits, ["date", "source_batch"]).select(*plain.columns)
    return plain.unionByName(again)


def _commit(sources: DataFrame, path: str, name: str) -> None:
    """One file, so the compaction counts for all its days at once or not at all."""
    sources.select(F.lit(name).alias("compaction"), "date", "source_batch", VERSION).coalesce(1).write.mode("append").parquet(f"{path}/_commits")
