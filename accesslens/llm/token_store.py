"""Token files with random access to any single id.

Ids are written as directly addressable codes.  The lowest byte of every id
forms the first level; a bitmap marks the ids that go on, and their next bytes
form the next level, and so on.  A directory of how many marks stand before
each 512 bits leads from a place in one level to its place in the next, so any
id is read with a few lookups and nothing around it is decoded.

The file is a Parquet table of segments, each with whole documents in
ascending ``doc_id`` order.

Defined results: a null or empty text is its end id alone.  Rows that share a
``doc_id`` follow each other, each with an end id.  A null ``doc_id`` comes
first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.tokens import SLICE_BYTES, encoder, tokenizer_json
from accesslens.llm.words import slices
from accesslens.session import new_work_path
from accesslens.sources.tables import read_table

END_ID = 0
BLOCK_BITS = 512
SEGMENTS = "part long, segment long, doc_ids array<long>, sizes array<long>, n_tokens long, codes binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Per level: how many bytes it has, the bytes, the directory (unsigned
    32-bit), then the bitmap; a level of no bytes ends the codes.
    """
    out, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS, bool)
        bits[:len(rest)] = more
        before = np.concatenate([[0], np.cumsum(bits.reshape(-1, BLOCK_BITS).sum(axis=1))[:-1]])
        out += [np.uint32(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), before.astype(np.uint32).tobytes(),
                np.packbits(bits, bitorder="little").tobytes()]
        rest = rest[more] >> np.uint32(8)
    return b"".join(out + [bytes(4)])


class Codes:
    """Reads ids from what :func:`pack_codes` made."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while n := int(np.frombuffer(data, np.uint32, 1, at)[0]):
            blocks = -(-n // BLOCK_BITS)
            low = np.frombuffer(data, np.uint8, n, at + 4)
            before = np.frombuffer(data, np.uint32, blocks, at + 4 + n)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at + 4 + n + 4 * blocks)
            self.levels.append((low, before, bits))
            at += 4 + n + 4 * blocks + blocks * BLOCK_BITS // 8

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, (low, before, bits) in enumerate(self.levels):
            value |= int(low[place]) << (8 * level)
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            block = place // BLOCK_BITS
            own = int.from_bytes(bits[block * BLOCK_BITS // 8:(place >> 3) + 1].tobytes(), "little")
            place = int(before[block]) + (own & ((1 << (place % BLOCK_BITS)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level from the last."""
        rest = np.zeros(0, np.uint32)
        for low, _, bits in reversed(self.levels):
            values = low.astype(np.uint32)
            values[np.flatnonzero(np.unpackbits(bits, count=len(low), bitorder="little"))] |= rest << np.uint32(8)
            rest = values
        return rest


def write_tokens(docs: DataFrame, path: str, definition: str) -> None:
    """Encode all texts and write them to ``path`` in ascending ``doc_id`` order."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(definition), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, size=SLICE_BYTES)):
            ids, bounds = tokens.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], END_ID)
            yield pa.RecordBatch.from_pydict({
                "part": [part], "segment": [number], "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())), "n_tokens": [len(ids)], "codes": [pack_codes(ids)]})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SEGMENTS).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``first``, the number of ids before each.

    The driver adds up one number per task of the writer; places within a task
    come from a window over its own segments.
    """
    table = spark.read.schema(SEGMENTS).parquet(path)
    sums = sorted((r.part, r.n) for r in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sums])]).tolist()
    parts = spark.createDataFrame([(part, n) for (part, _), n in zip(sums, before)], "part long, before long")
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = table.select("part", "segment", "n_tokens").withColumn("within", F.sum("n_tokens").over(within) - F.col("n_tokens"))
    places = places.join(F.broadcast(parts), "part").select("part", "segment", (F.col("before") + F.col("within")).alias("first"))
    return table.join(places, ["part", "segment"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, doc_ids, sizes, first in zip(*[batch.column(c) for c in ("codes", "doc_ids", "sizes", "first")]):
                raw = Codes(codes.as_py()).all().astype("<u4").tobytes()
                ends = np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                ids = [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids.values, "start": starts + first.as_py(),
                                                  "n_tokens": ends - starts, "ids": pa.array(ids, pa.binary())})

    return _segments(spark, path).select("codes", "doc_ids", "sizes", "first").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def read_places(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The id at each ``place`` (LONG, from 0 over the whole file) of ``places``; others than the file has are left out."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, first, wanted in zip(*[batch.column(c) for c in ("codes", "first", "wanted")]):
                codes, at = Codes(codes.as_py()), wanted.values.to_numpy()
                yield pa.RecordBatch.from_pydict({"place": at, "id": np.array([codes[int(x) - first.as_py()] for x in at], np.int64)})

    table = _segments(spark, path)
    spans = table.select("part", "segment", "first", "n_tokens")
    found = places.select("place").distinct().join(spans, F.expr("place >= first AND place < first + n_tokens")).groupBy(
        "part", "segment").agg(F.collect_list("place").alias("wanted"))
    return table.join(found, ["part", "segment"]).select("codes", "first", "wanted").mapInArrow(look_up, "place long, id long")


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the ``documents`` table as a token file, read it back, and give each document's place and checksum."""
    path = new_work_path(spark, "tokens")
    write_tokens(read_table(spark, base, "documents"), path, tokenizer_json())
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
