"""Append-only, versioned Parquet output.

Jobs never delete or overwrite what is already stored.  Each write adds
its rows under a new ``version`` partition, whose value sorts by write
time; readers keep, per key (an ingest batch, a date, a panel, or the
whole table), only the rows of the latest version.  A retried batch or a
rerun of a job therefore replaces earlier results for readers while the
files of earlier attempts stay untouched, to be expired by the table's
retention policy.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def new_version() -> str:
    """A unique version name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def stream_batch_key(checkpoint: str, batch_id: int) -> str:
    """A micro-batch's key: the same when it is replayed, another for any other checkpoint folder."""
    return f"s{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}-{batch_id:012d}"


def append_version(df: DataFrame, path: str, partitions: list[str] | tuple[str, ...] = (),
                   version: str | None = None) -> str:
    """Append ``df`` under ``path`` as one new version; returns the version name."""
    version = version or new_version()
    (df.withColumn(VERSION, F.lit(version)).write.mode("append")
       .partitionBy(*partitions, VERSION).parquet(path))
    return version


def latest(df: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows of the latest version per ``keys`` (of the whole table when empty).

    With partition columns as keys the versions present are read from the
    folder names alone, so the lookup is small: one row per key and version.
    """
    keys = list(keys)
    if not keys:
        newest = df.agg(F.max(VERSION)).first()[0]
        return df.filter(F.col(VERSION) == F.lit(newest)).drop(VERSION)
    newest = df.select(*keys, VERSION).distinct().groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    return df.join(newest, keys + [VERSION], "left_semi").drop(VERSION)


def read_latest(spark: SparkSession, path: str, keys: list[str] | tuple[str, ...] = (),
                schema: str | None = None) -> DataFrame:
    """Read a versioned table, keeping the latest version per ``keys``.

    A table that may have no rows yet needs its ``schema``, partition columns
    included, as there is no file to take it from.
    """
    return latest((spark.read.schema(f"{schema}, {VERSION} string") if schema else spark.read).parquet(path), keys)
