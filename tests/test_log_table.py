"""Compacting the log table: every row stays readable once, whatever happens in between."""

import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.operators.access_logs import parse_records
from accesslens.plans.ingest import read_log_table, write_log_batch
from accesslens.sources import log_table
from accesslens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_records(read_table(spark, data_dir("sf0.001"), "access_records").repartition(3)).persist()


def _ingest(parsed, root, parts, keys=None):
    for i in keys if keys is not None else range(parts):
        write_log_batch(parsed.filter(F.col("record_id") % parts == i), f"{root}/logs", f"{root}/quarantine", f"batch-{i}")


def _same(spark, root, parsed):
    found, want = read_log_table(spark, f"{root}/logs"), parsed.filter("reject_reason IS NULL").select(*read_log_table(spark, f"{root}/logs").columns)
    return found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_compaction_keeps_every_row_and_later_rows_are_added(spark, parsed, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _ingest(parsed, root, 3, keys=[0, 1])
    report = {r.day: r for r in log_table.compact_log_days(spark, f"{root}/logs").collect()}
    last = parsed.agg(F.to_date(F.max("ingestion_time"))).first()[0]
    for day, r in report.items():
        assert r.compacted == (day < last)
        assert r.files_after == (1 if r.compacted else r.files_before)
    assert max(r.files_before for r in report.values()) > 1
    assert sum(r.row_count for r in report.values()) == parsed.filter("reject_reason IS NULL AND record_id % 3 < 2").count()
    # A late batch and a repeated attempt of a compacted one.
    _ingest(parsed, root, 3, keys=[2, 0])
    assert _same(spark, root, parsed)
    log_table.compact_log_days(spark, f"{root}/logs")
    assert _same(spark, root, parsed)
    again = log_table.compact_log_days(spark, f"{root}/logs").collect()
    assert all(r.files_after == r.files_before for r in again)
    assert _same(spark, root, parsed)


def test_each_compacted_file_has_a_task_of_its_own(spark, parsed, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _ingest(parsed, root, 2)
    monkeypatch.setattr(log_table, "FILE_ROWS", 100)
    report = log_table.compact_log_days(spark, f"{root}/logs").collect()
    assert max(r.files_after for r in report) > 1
    files = [r.file for r in log_table.visible_rows(spark, f"{root}/logs").filter("source_batch != ''").select("file").distinct().collect()]
    # Spark names a file after the task that wrote it: part-00012-...
    tasks = {file.rsplit("/", 1)[1].split("-")[1] for file in files}
    assert len(tasks) == len(files) == sum(r.files_after for r in report if r.compacted)
    assert _same(spark, root, parsed)


def test_a_run_that_breaks_off_before_its_commit_changes_nothing(spark, parsed, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _ingest(parsed, root, 2)

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(log_table, "_commit", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        log_table.compact_log_days(spark, f"{root}/logs")
    assert _same(spark, root, parsed)
    monkeypatch.undo()
    log_table.compact_log_days(spark, f"{root}/logs")
    assert _same(spark, root, parsed)
