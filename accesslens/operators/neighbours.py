"""The previous row of each key in time order, spread over many tasks.

A window partitioned only by key puts a hot key (one run, one series, one
user holding a large share of the rows) into one task.  Partitioning by key
and time bucket spreads it; the first row of each bucket then takes its
predecessor from a small per-bucket summary (the bucket's last row) and a
window over the buckets of each key, which has few rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                    bucket: Column) -> DataFrame:
    """``df`` with ``prev_<col>`` for each of ``cols``: the value on the previous row.

    Rows are ordered by ``order`` (ascending, nulls first) within each key;
    ``bucket`` must be non-decreasing in that order (e.g. the hour of the
    row's time).  The first row of a key gets NULLs.
    """
    k = list(keys) + ["_bucket"]
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*k).orderBy(*order)
    rows = df.select("*", *[F.lag(c).over(w).alias("prev_" + c) for c in cols],
                     F.row_number().over(w).alias("_rn"))
    last = df.groupBy(*k).agg(*[F.max_by(c, F.struct(*order)).alias("last_" + c) for c in cols])
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = last.select(*k, *[F.lag("last_" + c).over(wb).alias("before_" + c) for c in cols])
    out = rows.join(before, k, "left")
    first = F.col("_rn") == 1
    for c in cols:
        out = out.withColumn("prev_" + c, F.when(first, F.col("before_" + c)).otherwise(F.col("prev_" + c)))
    return out.drop("_bucket", "_rn", *["before_" + c for c in cols])


def last_before(df: DataFrame, keys: list[str], order: list[str], col: str, bucket: Column,
                name: str | None = None) -> DataFrame:
    """``df`` with ``name``: the latest non-NULL ``col`` on an earlier row of the key.

    Within a bucket a window carries values forward; each bucket's own
    latest value is summarised per key and bucket and carried across the
    buckets of the key by a window with few rows per key.
    """
    name = name or f"before_{col}"
    k = list(keys) + ["_bucket"]
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*k).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_in", F.last(col, ignorenulls=True).over(w))
    per_bucket = df.groupBy(*k).agg(
        F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(*order))).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*k, F.last("_last", ignorenulls=True).over(wb).alias("_carry"))
    out = rows.join(carried, k, "left").withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
    return out.drop("_bucket", "_in", "_carry")
