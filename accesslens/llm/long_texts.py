"""Byte-level BPE of whole texts, long ones encoded in parts by many tasks.

A long text is cut into leaves without regard to words.  Leaves are encoded
each for itself and concatenated like a tree: at every join, a window of the
text around it is encoded again and grows until its ids agree with those of
both sides over several tokens; the window's ids then replace what lies
between.  Where a side never agrees, the window ends up covering it.

Defined results: a null or empty text has no ids and decodes to the empty
text.  Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.storage import sorted_groups
from accesslens.llm.tokens import SLICE_BYTES, Encoder, encoder, tokenizer_json
from accesslens.llm.words import slices
from accesslens.sources.tables import read_table

#: Characters of a leaf; texts of up to so many are encoded whole.
LEAF = 16_384
#: Tokens on each side of a join in the first window.
WINDOW = 32
#: Neighbouring tokens over which a window must agree with a side.
AGREE = 4


def _text(tokens: Encoder, ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.pieces.__getitem__, ids.tolist()))


def _agreement(one: np.ndarray, one_ends: np.ndarray, two: np.ndarray, two_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``AGREE`` tokens in a row have equal ids and ends in both encodings: the last of each row, in both."""
    _, i, j = np.intersect1d(one_ends, two_ends, assume_unique=True, return_indices=True)
    same = one[i] == two[j]
    run = np.ones(max(len(i) - AGREE + 1, 0), bool)
    for k in range(AGREE):
        last = len(i) - AGREE + 1 + k
        run &= same[k:last] & (i[k:last] == i[:len(run)] + k) & (j[k:last] == j[:len(run)] + k)
    at = np.flatnonzero(run) + AGREE - 1
    return i[at], j[at]


def concatenate(tokens: Encoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The encoding of two neighbouring texts together, from the encoding of each."""
    size = WINDOW
    while True:
        a, b = max(len(left) - size, 0), min(size, len(right))
        # A window begins and ends with whole characters.
        while a > 0 and tokens.pieces[left[a]][0] & 0xC0 == 0x80:
            a -= 1
        while b < len(right) and tokens.pieces[right[b]][0] & 0xC0 == 0x80:
            b += 1
        text = _text(tokens, left[a:]) + _text(tokens, right[:b])
        window = np.array(tokens.library.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        ends = np.cumsum(tokens.sizes[window])
        left_ends = np.cumsum(tokens.sizes[left[a:]])
        right_ends = np.cumsum(tokens.sizes[right[:b]]) + left_ends[-1]
        i, j = _agreement(left[a:], left_ends, window, ends) if a else (np.zeros(1, int) - 1, np.zeros(1, int) - 1)
        k, m = _agreement(right[:b], right_ends, window, ends) if b < len(right) else (np.array([b - 1]), np.array([len(window) - 1]))
        # A special token cut by the join reaches less than its length to either side.
        if a:
            clear = left_ends[i] <= left_ends[-1] - tokens.longest_special
            i, j = i[clear], j[clear]
        if b < len(right):
            clear = right_ends[np.maximum(k - AGREE, 0)] - left_ends[-1] >= tokens.longest_special
            k, m = k[clear & (k >= AGREE)], m[clear & (k >= AGREE)]
        if len(i) and len(k) and j[0] <= m[0]:
            return np.concatenate([left[:a + i[0] + 1], window[j[0] + 1:m[0] + 1], right[k[0] + 1:]])
        size *= 2


def concatenate_all(tokens: Encoder, leaves: list[np.ndarray]) -> np.ndarray:
    """Join neighbours pair by pair until one encoding is left."""
    while len(leaves) > 1:
        pairs = [concatenate(tokens, a, b) for a, b in zip(leaves[::2], leaves[1::2])]
        leaves = pairs + leaves[len(leaves) // 2 * 2:]
    return leaves[0]


def _described(tokens: Encoder, ids: np.ndarray) -> tuple[int, str, str]:
    listed = ",".join(map(str, ids.tolist())).encode()
    text = _text(tokens, ids).decode(errors="replace").encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(text).hexdigest()


def encode_documents(docs: DataFrame, definition: str, digest: bool = False) -> DataFrame:
    """(``doc_id``, ``ids``) with the ids as little-endian unsigned 32-bit integers.

    With ``digest``: the number of ids and SHA-256 digests of the ids, as text
    with commas, and of the text they decode to, instead of ``ids``.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digest else ["doc_id", "ids"]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "doc_id long, ids binary"

    def rows(tokens: Encoder, doc_ids: list, encoded: list[np.ndarray]) -> pa.RecordBatch:
        values = [_described(tokens, x) if digest else (x.astype("<u4").tobytes(),) for x in encoded]
        columns = [pa.array(doc_ids, pa.int64()), *map(pa.array, zip(*values))]
        return pa.RecordBatch.from_arrays(columns, names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition)
        for batch in slices(batches, size=SLICE_BYTES):
            ids, bounds = tokens.encode(batch.column("text"))
            yield rows(tokens, batch.column("doc_id").to_pylist(), [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition)
        for batch in slices(batches, size=SLICE_BYTES):
            ids, bounds = tokens.encode(batch.column("text"))
            parts = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("row", "leaf", "doc_id")], pa.array(parts, pa.binary())],
                                             ["row", "leaf", "doc_id", "ids"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition)
        for group in sorted_groups(batches, ["row"]):
            parts = [np.frombuffer(x, np.uint32) for x in group["ids"].to_pylist()]
            yield rows(tokens, group["doc_id"].to_pylist()[:1], [concatenate_all(tokens, parts)])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > LEAF, F.lit(False))
    cut = docs.filter(is_long).withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.posexplode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{LEAF}}}"), F.lit(0))).alias("leaf", "text"))
    parts = cut.repartition("row", "leaf").mapInArrow(leaves, "row long, leaf int, doc_id long, ids binary")
    trees = parts.repartition("row").sortWithinPartitions("row", "leaf").mapInArrow(joined, schema)
    return docs.filter(~is_long).mapInArrow(whole, schema).unionByName(trees)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode the ``documents`` table with the tokenizer in ``$TOKENIZER_DIR``."""
    return encode_documents(read_table(spark, base, "documents"), tokenizer_json(), digest=True)
