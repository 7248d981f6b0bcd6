"""Intermediate tables in the shared working folder, and reading sorted rows by group.

A written table cuts the lineage, so a lost executor costs only the tasks
that read it; and a join of two such tables shuffles both sides plainly,
which lets adaptive execution split hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import new_work_path


#: Rows that Python workers get at once: few enough for long texts.
BATCH_ROWS = 2000
#: Lets Spark delete a query's shuffle files when it ends, not when the driver's memory is next collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The folders written in each open block of :func:`passing_tables`, innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes in this block when it ends, but for its results."""
    written: list[str] = []
    token = _passing.set((*_passing.get(), written))
    try:
        yield
    finally:
        _passing.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """Write ``df`` to a new folder and return it as read from there.

    The shuffles behind it are of no more use then, so their disk is freed.
    A ``result`` outlives the block of :func:`passing_tables` it is written in.
    """
    spark = df.sparkSession
    path, settings = new_work_path(spark, name), {FREE_SHUFFLES: "true", "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path, compression="zstd")  # texts take less disk than by the default
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    blocks = _passing.get()[:-1] if result else _passing.get()
    if blocks:
        blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of neighbouring rows with equal LONG ``keys``, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(len(batch), bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        first = tuple(c[0] for c in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        last = tuple(c[-1] for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


FILTER_BITS = 1 << 25


def hashed_slot(column: str) -> Column:
    """A value's place in the bitmaps that :func:`slot_filter` makes."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def slot_filter(values: DataFrame, slot: Column) -> np.ndarray:
    """A bitmap, always of ``FILTER_BITS`` bits, of the slots of all ``values``.

    Rows whose slot is clear are surely not among them.  It spares a join the
    shuffle of most rows that would find no partner, whatever the sizes.
    """
    words = values.select(slot.alias("slot")).selectExpr(
        "shiftright(slot, 6) AS word", "shiftleft(1L, CAST(slot % 64 AS INT)) AS bit")
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def in_filter(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 6] >> (slots & 63)) & 1 == 1


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows again, cut only where the LONG ``key`` changes; null is a value of its own."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).fill_null(-(1 << 63)).to_numpy()
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        change = np.flatnonzero(keys[1:] != keys[:-1])
        cut = int(change[-1]) + 1 if len(change) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
