"""Aligning the tokens of two tokenizers over the same texts.

The byte offsets where tokens of both end cut a text into groups; inside a
group, two tokens are linked when their bytes overlap.  An id pair's count is
the number of documents that hold it linked, over the whole corpus.

Most links join ids that stand for the same bytes.  These follow from a map
made once from the two vocabularies, so they are counted in vectors as long as
the first vocabulary.  Only the other pairs are summed by key over the corpus.

Defined results: texts that are null, empty, or not reproduced by either
tokenizer have no tokens.  Special tokens' strings inside texts are plain
text.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.key_totals import KEYS, add_up, deal, key_bits, pack, run_starts, sums_of, unpack
from accesslens.llm.storage import stored
from accesslens.llm.tokens import SLICE_BYTES, encoder, tokenizer_json
from accesslens.llm.words import slices, text_bytes
from accesslens.sources.tables import read_table

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, same_docs binary, same_sizes array<int>, same_ids binary, same_times binary, "
          "pairs binary, pair_sizes array<int>, pair_places binary, pair_times binary")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
#: An odd factor spreads pairs over all 64 bits, and its inverse leads back.
_SPREAD = 0x9E3779B97F4A7C15
_BACK = pow(_SPREAD, -1, 1 << 64)
_aligners: dict[int, Aligner] = {}


def sentencepiece_model(path: str | None = None) -> bytes:
    """A sentencepiece model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_bytes(library) -> list[bytes]:
    """The bytes that each id of a sentencepiece model with a mark for blanks stands for."""
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def same_bytes(pieces: list[bytes], others: list[bytes]) -> np.ndarray:
    """For each id of ``pieces`` the last id of ``others`` with the same bytes, or -1; ids for lone bytes come before the rest."""
    ids = {piece: i for i, piece in enumerate(others)}
    return np.array([ids.get(p, -1) for p in pieces], np.int64)


class Aligner:
    """Both tokenizers in one process, with their tables."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(definition, special=False), SentencePieceProcessor(model_proto=model)
        b = piece_bytes(self.b)
        self.a_bytes, self.b_bytes = pa.array(self.a.pieces, pa.large_binary()), pa.array(b, pa.large_binary())
        self.a_sizes, self.b_sizes = self.a.sizes, np.array([len(x) for x in b])
        self.same = same_bytes(self.a.pieces, b)
        n, m = len(self.a_sizes), len(b)
        #: Every id as it is written in a list of groups, by the sign that follows it.
        self.written = pa.array([f"{i}{sign}" for size, signs in ((n, ",|"), (m, (",", ";", ""))) for sign in signs for i in range(size)],
                                pa.large_string())

    def encode(self, texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids and bounds of each text by both tokenizers; texts that either does not reproduce have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        a_ids, a_bounds = self.a.encode(spaced)
        lists = self.b.encode(texts.to_pylist(), num_threads=1)
        b_bounds = np.cumsum([0, *map(len, lists)])
        b_ids = np.fromiter((i for x in lists for i in x), np.int64, b_bounds[-1])
        data, offsets = text_bytes(spaced)
        usable, whole = np.diff(offsets) > 1, data.tobytes()
        for table, ids, bounds in ((self.a_bytes, a_ids, a_bounds), (self.b_bytes, b_ids, b_bounds)):
            joined, places = text_bytes(table.take(pa.array(ids)).cast(pa.large_binary()).view(pa.large_string()))
            joined, places = joined.tobytes(), places[bounds].tolist()
            usable &= [whole[a:b] == joined[c:d] for a, b, c, d in zip(offsets[:-1].tolist(), offsets[1:].tolist(), places[:-1], places[1:])]
        out = []
        for ids, bounds in ((a_ids, a_bounds), (b_ids, b_bounds)):
            sizes = np.diff(bounds)
            out.append((ids[np.repeat(usable, sizes)].astype(np.int64), np.cumsum([0, *np.where(usable, sizes, 0)])))
        return out[0], out[1]

    def align(self, texts: pa.Array) -> dict:
        """Everything that a block holds of its texts."""
        (a, a_bounds), (b, b_bounds) = self.encode(texts)
        n = len(texts)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 2
        # Each stretch between neighbouring ends lies in one token of either side: it is their link.
        places = np.flatnonzero(ends)
        kind = ends[places]
        a_of, b_of = np.cumsum(kind & 1) - (kind & 1), np.cumsum(kind >> 1) - (kind >> 1)
        text_of_a = np.repeat(np.arange(n), np.diff(a_bounds))
        text = text_of_a[a_of]
        out = {"n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": np.bincount(text[kind == 3], minlength=n),
               "n_links": np.bincount(text, minlength=n)}
        out["groups_sha256"] = self._digests(a, b, a_bounds, b_bounds, ends, a_ends, b_ends)
        one, other = a[a_of], b[b_of]
        regular = self.same[one] == other
        ids, sizes, times = _distinct(text[regular], one[regular], n)
        out |= {"same_docs": pack(np.bincount(ids, minlength=len(self.same)).astype(np.int32)), "same_sizes": sizes,
                "same_ids": pack(ids.astype(np.int32)), "same_times": pack(times.astype(np.int32))}
        keys = (one[~regular] << 32 | other[~regular]).astype(np.uint64) * np.uint64(_SPREAD)
        pairs = np.sort(keys)
        pairs = pairs[run_starts(pairs)]
        ids, sizes, times = _distinct(text[~regular], np.searchsorted(pairs, keys), n)
        return out | {"pairs": pairs.tobytes(), "pair_sizes": sizes, "pair_places": pack(ids.astype(np.int32)),
                      "pair_times": pack(times.astype(np.int32))}

    def _digests(self, a, b, a_bounds, b_bounds, ends, a_ends, b_ends) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        groups = np.cumsum(ends == 3)
        a_group, b_group = groups[a_ends - 1], groups[b_ends - 1]
        n_groups = int(groups[-1])
        a_before, b_before = (np.cumsum(np.append(0, np.bincount(x, minlength=n_groups))) for x in (a_group, b_group))
        written = np.empty(len(a) + len(b), np.int64)
        n, m = len(self.a_sizes), len(self.b_sizes)
        written[np.arange(len(a)) + b_before[a_group]] = a + np.where(ends[a_ends] == 3, n, 0)
        b = b + 2 * n + np.where(ends[b_ends] == 3, m, 0)
        b[b_bounds[1:][np.diff(b_bounds) > 0] - 1] += m
        written[np.arange(len(b)) + a_before[b_group + 1]] = b
        data, places = text_bytes(self.written.take(pa.array(written)))
        cuts = places[a_bounds + b_bounds].tolist()
        return [hashlib.sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:])]


def _distinct(text: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each of ``n`` texts in turn, how many each text has, and how often they occur there."""
    width = int(ids.max()) + 1 if len(ids) else 1
    keys = np.sort(text * width + ids)
    starts = run_starts(keys) if len(keys) else np.zeros(0, np.int64)
    found = keys[starts]
    return found % width, np.bincount(found // width, minlength=n).astype(np.int32), np.diff(np.append(starts, len(keys)))


def _highest(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For each first id among the pairs, its highest count, as ``id * 2^40 + count``."""
    ids = (keys * np.uint64(_BACK) >> np.uint64(32)).astype(np.int64)
    values = np.sort(ids << 40 | sums[:, 0].astype(np.int64))
    return values[np.append(run_starts(values >> 40)[1:], len(values)) - 1]


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``definition`` is the text of a byte-level tokenizer file (A), which is given
    each text after a blank; ``model`` a sentencepiece model (B), which adds
    that blank itself.  Columns: ``doc_id``; how many tokens, groups and links
    there are (``n_a``, ``n_b``, ``n_groups``, ``n_links``); ``n_best``, the links
    whose count is the highest of their A id; ``count_sum``, the sum of all
    links' counts; and ``groups_sha256``, a digest of the groups.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((definition, model))
        if key not in _aligners:
            _aligners[key] = Aligner(definition, model)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, size=SLICE_BYTES)):
            found = _aligners[key].align(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"block": [(part << 32) + number], "doc_ids": [batch.column("doc_id").to_pylist()]} | {
                name: [x.tolist() if isinstance(x, np.ndarray) else x] for name, x in found.items()}, schema)

    lists = {name: pa.list_(pa.int64()) for name in ("doc_ids", *COUNTS)}
    lists |= {"groups_sha256": pa.list_(pa.string()), "same_sizes": pa.list_(pa.int32()), "pair_sizes": pa.list_(pa.int32()), "block": pa.int64()}
    schema = pa.schema([(name, lists.get(name, pa.binary())) for name in (x.split()[0] for x in BLOCKS.split(", "))])
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, BLOCKS), "aligned-blocks")
    bits = key_bits((blocks.agg(F.sum(F.length("pairs"))).first()[0] or 0) // 8)

    def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, places in zip(*batch.columns):
                keys = np.frombuffer(pairs.as_py(), np.uint64)
                if len(keys):
                    yield from deal(0, block.as_py(), keys, [np.bincount(unpack(places.as_py(), np.int32), minlength=len(keys))], bits)

    def same_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch.column("same_docs"):
                total = unpack(x.as_py(), np.int32) + (total if len(total) else 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": held, "n": total[held].astype(np.int64)})

    sums = stored(add_up(blocks.select("block", "pairs", "pair_places").mapInArrow(pair_keys, KEYS), _highest), "pair-counts")
    # No more rows than the first vocabulary has ids reach the driver from either table.
    same = blocks.select("same_docs").mapInArrow(same_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    best = sums.select(F.explode("notes").alias("x")).groupBy(F.shiftright("x", 40).alias("id")).agg(
        F.max(F.col("x").bitwiseAND((1 << 40) - 1)).alias("n")).toArrow()
    size = max([0, *(pc.max(x["id"]).as_py() + 1 for x in (same, best) if len(x))])
    counts, highest = np.zeros(size, np.int64), np.zeros(size, np.int64)
    counts[same["id"].to_numpy()] = same["n"].to_numpy()
    highest[best["id"].to_numpy()] = best["n"].to_numpy()
    highest = np.maximum(highest, counts)

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        n = len(row["doc_ids"])
        ids, pairs = unpack(row["same_ids"], np.int32), np.frombuffer(row["pairs"], np.uint64)
        places = unpack(row["pair_places"], np.int32)
        firsts = (pairs * np.uint64(_BACK) >> np.uint64(32)).astype(np.int64)[places]
        count = np.concatenate([counts[ids], sums_of(found, 0)[0][:, 0].astype(np.int64)[places]])
        times = np.concatenate([unpack(row["same_times"], np.int32), unpack(row["pair_times"], np.int32)]).astype(np.int64)
        text = np.concatenate([np.repeat(np.arange(n), row["same_sizes"]), np.repeat(np.arange(n), row["pair_sizes"])])
        is_best = count == highest[np.concatenate([ids, firsts])]
        count_sum, n_best = np.zeros(n, np.int64), np.zeros(n, np.int64)
        np.add.at(count_sum, text, count * times)
        np.add.at(n_best, text, is_best * times)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **{c: pa.array(row[c], pa.int64()) for c in COUNTS},
                         "n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups_sha256"]})

    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(finish, ALIGNED)


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """The alignment of the ``documents`` table by the two tokenizers in ``$TOKENIZER_DIR``."""
    return align_tokens(read_table(spark, base, "documents"), tokenizer_json(), sentencepiece_model())
