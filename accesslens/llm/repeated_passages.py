"""Repeated passages across documents, by a sparse suffix array.

A passage counts as repeated when at least 50 words in a row also stand in
another document.  Suffixes are kept only at places that the content selects:
of the 21 runs of 30 words in any 50 words, the one with the smallest hash.
Equal passages select equal places, so a repeated passage always has a kept
suffix whose first 30 words recur.  Only around those are the neighbouring
suffixes, up to 20 words to the left, sorted by their first 50 words; equal
neighbours in that order mark words that repeat, and marks that touch grow
into whole passages to both sides.

Defined results: the occurrence in the document with the smallest ``doc_id``
stays; what a document repeats only within itself is left alone.  Null, empty
and short texts have no passages.  Rows that share a ``doc_id`` count as one
document.  Words are compared as they are written, blanks between them are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.storage import FILTER_BITS, in_filter, slot_filter, stored
from accesslens.llm.words import Words, code_points, slices, split_words
from accesslens.sources.tables import read_table

MIN_WORDS = 50
KEY_WORDS = 30
SPANS = "array<struct<start:int,end:int>>"


def _kept_suffixes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``MIN_WORDS``: its first word, its hash, and the hash of the kept suffix in it."""
    first, passages = words.grams(MIN_WORDS)
    if not len(first):
        return first, passages, passages
    at, keys = words.grams(KEY_WORDS)
    every = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    every[at] = keys
    window = np.lib.stride_tricks.sliding_window_view(every, MIN_WORDS - KEY_WORDS + 1)
    return first, passages, window[first].min(axis=1)


def _shared_keys(docs: DataFrame) -> DataFrame:
    """Kept suffixes whose first words stand in more than one document."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            first, _, keys = _kept_suffixes(words)
            text = words.text_of_word()[first]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"key": keys[new].view(np.int64), "doc_id": ids[text[new]]})

    rows = docs.mapInArrow(keys, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return stored(rows.filter("a != b").select("key"), "passage-keys")


def _suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes around shared keys: first 50 words' hash, document, and where those words stand."""
    shared = _shared_keys(docs)
    low = slot_filter(shared, F.col("key").bitwiseAND(FILTER_BITS - 1))
    high = slot_filter(shared, F.shiftrightunsigned("key", 32).bitwiseAND(FILTER_BITS - 1))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            first, passages, keys = _kept_suffixes(words)
            mask = np.uint64(FILTER_BITS - 1)
            keep = in_filter(low, (keys & mask).astype(np.int64)) & in_filter(high, ((keys >> np.uint64(32)) & mask).astype(np.int64))
            first, text = first[keep], words.text_of_word()[first[keep]]
            chars = code_points(words.data)
            begin = chars[words.offsets[text]]
            yield pa.RecordBatch.from_pydict({
                "suffix": passages[keep].view(np.int64), "doc_id": batch.column("doc_id").to_numpy(zero_copy_only=False)[text],
                "start": (chars[words.starts[first]] - begin).astype(np.int32),
                "end": (chars[words.ends[first + MIN_WORDS - 1]] - begin).astype(np.int32)})

    return docs.mapInArrow(suffixes, "suffix long, doc_id long, start int, end int")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose suffix stands before them under another ``doc_id``, which is their ``source``.

    The first document of a task's range may go on from the range before it,
    so its rows are given without a source; and so is the document in which
    the range's last suffix was first seen, as a row without a place.
    """
    suffix = source = opening = None
    for batch in batches:
        if not len(batch):
            continue
        s, d = batch.column("suffix").to_numpy(), batch.column("doc_id").to_numpy()
        new = np.ones(len(s), bool)
        new[1:] = s[1:] != s[:-1]
        new[0] = s[0] != suffix
        sources = np.where(new, d, 0)
        at = np.maximum.accumulate(np.where(new, np.arange(len(s)), -1))
        sources = np.where(at >= 0, d[at], source if source is not None else 0)
        opening = (s[0], d[0]) if opening is None else opening
        head = (s == opening[0]) & (d == opening[1])
        keep = (d != sources) | head
        yield pa.RecordBatch.from_pydict({
            "suffix": s[keep], "doc_id": d[keep],
            "start": batch.column("start").filter(pa.array(keep)), "end": batch.column("end").filter(pa.array(keep)),
            "source": pa.array(sources[keep], mask=head[keep])})
        suffix, source = s[-1], sources[-1]
    if suffix is not None:
        yield pa.RecordBatch.from_pydict({
            "suffix": np.array([suffix]), "doc_id": np.array([source]),
            "start": pa.array([None], pa.int32()), "end": pa.array([None], pa.int32()), "source": pa.array([None], pa.int64())})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the touching places of each document."""
    for batch in batches:
        spans = []
        for places in batch.column("places"):
            both = np.array([places.values.field("start").to_numpy(), places.values.field("end").to_numpy()])
            both = both[:, np.argsort(both[0])]
            reach = np.maximum.accumulate(both[1])
            first = np.flatnonzero(np.concatenate([[True], both[0][1:] > reach[:-1] + 1]))
            last = np.append(first[1:], len(reach)) - 1
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(both[0][first], reach[last])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
            spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), batch.column("source_id")],
            ["doc_id", "spans", "source_id"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``, ``source_id``) of documents that repeat an earlier document's passages.

    ``spans`` are places in code points, end exclusive; ``source_id`` is the
    smallest ``doc_id`` that holds one of them before.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    order = ["suffix", "doc_id"]
    found = stored(_suffixes(docs).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_neighbours, "suffix long, doc_id long, start int, end int, source long"), "passage-repeats")
    # At most one row per task: a suffix that a range ended with, and the first document that holds it.
    ends = found.filter("start IS NULL").groupBy("suffix").agg(F.min("doc_id").alias("holder"))
    opened = found.filter("start IS NOT NULL AND source IS NULL").join(F.broadcast(ends), "suffix").filter("holder < doc_id")
    places = found.filter("source IS NOT NULL").select("doc_id", "start", "end", "source").unionByName(
        opened.select("doc_id", "start", "end", F.col("holder").alias("source")))
    grouped = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("places"), F.min("source").alias("source_id"))
    return grouped.select("doc_id", "places", "source_id").mapInArrow(_merge, f"doc_id long, spans {SPANS}, source_id long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents of which only blanks stay go."""
    found = repeated_passages(docs).select(F.col("doc_id").alias("repeating"), "spans")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(found, F.col("doc_id") == F.col("repeating"), "left")
    text = F.col("text")
    cut = lambda at, x: F.struct(F.concat(at["text"], F.substring(text, at["end"] + 1, x["start"] - at["end"])).alias("text"),
                                 x["end"].alias("end"))
    rest = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), cut,
                       lambda at: F.concat(at["text"], F.substring(text, at["end"] + 1, F.length(text))))
    left = rows.withColumn("rest", F.when(F.col("spans").isNull(), text).otherwise(rest))
    left = left.filter("spans IS NULL OR rest RLIKE '[^ \\\\t-\\\\r]'")
    return left.select(*[F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(read_table(spark, base, "documents"))
