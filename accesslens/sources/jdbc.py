"""Relational database connector: parallel reads and batched inserts over JDBC."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a table in ``num_partitions`` parallel slices of ``partition_column``.

    The column's bounds are looked up first so the slices cover the table;
    without a partition column the table is read by one task.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"], numPartitions=num_partitions, properties=props)


def write_jdbc_with_retries(df: DataFrame, url: str, table: str, properties: dict | None = None,
                            batch_size: int = 100, retries: int = 3, backoff_seconds: float = 1.0) -> None:
    """Append ``df`` to ``table`` in statements of ``batch_size`` rows, retrying the write."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    for attempt in range(retries + 1):
        try:
            df.write.jdbc(url, table, mode="append", properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (attempt + 1))


def log_rows_for_jdbc(logs: DataFrame) -> DataFrame:
    """The ten columns a relational log table receives; it stamps ingestion time itself."""
    return logs.select("time", "ip", "method", "response_time", "url", "param", "protocol",
                       "response_code", "response_byte", F.col("user_agent"))
