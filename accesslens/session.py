"""Session helpers: time zone and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log times are wall-clock values and metric times are UTC instants; both
    are stored as Spark timestamps, which display in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    That is the folder named by ``spark.checkpoint.dir``, or else one in the
    session's warehouse; on a cluster all executors can read both.
    """
    sc = spark.sparkContext
    folder = (sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
              or sc.getCheckpointDir())
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
