"""Loading rotated log files: each line once, with ids that last, whatever happens in between."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.operators.access_logs import parse_records
from accesslens.plans.ingest import read_log_table, read_quarantine
from accesslens.sources.tables import read_table
from accesslens.streaming import log_files
from tests.conftest import data_dir


def _lines(spark):
    """The sample lines as files hold them, on one of two days."""
    line = F.regexp_replace(F.coalesce("line", F.lit("")), "[\r\n]", " ")
    return read_table(spark, data_dir("sf0.001"), "access_records").select("record_id", line.alias("line"), F.pmod("record_id", F.lit(2)).alias("day"))


def _write(lines, folder):
    for day in (0, 1):
        lines.filter(F.col("day") == day).orderBy("record_id").select("line").coalesce(1).write.text(f"{folder}/day-{day}")
        yield


def _parsed(lines):
    return Counter(tuple(r) for r in parse_records(lines.withColumn("arrival_time", F.lit(None).cast("timestamp"))).select(
        "time", "ip", "url", "response_byte", "reject_reason").collect())


def _stored(spark, root):
    logs, rejects = read_log_table(spark, f"{root}/logs"), read_quarantine(spark, f"{root}/quarantine")
    ids = [r[0] for r in logs.select("record_id").unionByName(rejects.select("record_id")).collect()]
    assert len(ids) == len(set(ids))
    rows = Counter((*r, None) for r in map(tuple, logs.select("time", "ip", "url", "response_byte").collect()))
    return rows, Counter((r.line, r.reject_reason) for r in rejects.collect())


def test_files_are_loaded_once_over_restarts_and_a_failure(spark, monkeypatch):
    root, lines = tempfile.mkdtemp(prefix="run-", dir="/tmp"), _lines(spark).persist()

    def run():
        log_files.ingest_log_files(spark, f"{root}/files", f"{root}/logs", f"{root}/quarantine", f"{root}/checkpoint",
                                   trigger={"availableNow": True}).awaitTermination()

    steps = _write(lines, f"{root}/files")
    next(steps)
    run()
    first = {r.record_id: r.url for r in read_log_table(spark, f"{root}/logs").collect()}
    next(steps)
    # The second load fails after it was written; the next run repeats it, with files split anew.
    write = log_files.write_log_batch

    def fail(*args):
        write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(log_files, "write_log_batch", fail)
    with pytest.raises(Exception, match="stopped"):
        run()
    ids = {r.record_id: r.url for r in read_log_table(spark, f"{root}/logs").collect()}
    assert first.items() < ids.items()
    monkeypatch.setattr(log_files, "write_log_batch", write)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        run()
        assert {r.record_id: r.url for r in read_log_table(spark, f"{root}/logs").collect()} == ids
        log_files.load_log_files(spark, f"{root}/files", f"{root}/batch/logs", f"{root}/batch/quarantine", "all")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, (rows, rejects) = _parsed(lines), _stored(spark, root)
    assert rows == Counter({k: n for k, n in want.items() if k[-1] is None})
    assert rows.total() + rejects.total() == lines.count()
    assert _stored(spark, f"{root}/batch") == (rows, rejects)
