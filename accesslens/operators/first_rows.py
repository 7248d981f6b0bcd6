"""Exact first-N rows of a large table under a total order, without a global sort.

``orderBy(...).limit(n)`` plans a top-N whose last step merges up to ``n``
rows from every partition in a single task, which does not hold for large
``n`` over many partitions.  Here the boundary is narrowed level by level:
rows are counted per coarse bucket (a small aggregate with map-side
combine), the bucket where the running count reaches ``n`` is found, all
rows of earlier buckets are kept by a pushed-down filter, and only the
boundary bucket is refined with the next, finer bucket.  The last level
takes the few remaining rows from one bucket with a small top-N.

Each level must have few buckets inside the previous level's boundary
bucket (for times: days, then the 24 hours of one day, then the 3,600
seconds of one hour), so its counts are a bounded list read by the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cutoff(df: DataFrame, bucket: Column, need: int):
    """(cutoff bucket, rows in earlier buckets) where the running count reaches ``need``.

    Returns ``(None, total)`` when ``df`` holds fewer than ``need`` rows.
    """
    counts = df.groupBy(bucket.alias("b")).count().orderBy("b").collect()
    before = 0
    for row in counts:
        if before + row["count"] >= need:
            return row["b"], before
        before += row["count"]
    return None, before


def first_rows(df: DataFrame, levels: list[Column], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by ``order`` (a total order).

    ``levels`` are bucket expressions from coarse to fine, each consistent
    with ``order`` (among rows of the same coarser buckets, a row in an
    earlier bucket sorts before every row of a later one), and each with a
    small number of buckets inside one bucket of the level before.
    """
    if n <= 0:
        return df.limit(0)
    kept: list[Column] = []
    boundary: Column = F.lit(True)
    need = n
    for bucket in levels:
        cut, before = _cutoff(df.filter(boundary), bucket, need)
        if cut is None:
            kept.append(boundary)
            return df.filter(reduce(lambda a, b: a | b, kept))
        kept.append(boundary & (bucket < F.lit(cut)))
        boundary = boundary & (bucket == F.lit(cut))
        need -= before
    head = df.filter(reduce(lambda a, b: a | b, kept))
    tail = df.filter(boundary).orderBy(*order).limit(need)
    return head.unionByName(tail)


def time_levels(col: str) -> list[Column]:
    """Day, hour and second buckets of a timestamp column."""
    c = F.col(col)
    return [F.to_date(c), F.date_trunc("hour", c), F.date_trunc("second", c)]
