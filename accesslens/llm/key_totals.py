"""Sums by key over a whole corpus, returned to each block of documents that holds the key.

A block lists its distinct 64-bit keys in ascending order with one or more
amounts each.  Keys are dealt by their first bits, so each task adds up one
range of keys and sends every block its sums, in the order of its keys.  A
block holds a key once however often its documents do, which keeps frequent
keys as cheap as rare ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Keys that one group of :func:`add_up` holds on average.
GROUP_KEYS = 1_000_000
KEYS = "kind int, part long, block long, keys binary, amounts binary"
SUMS = "kind int, part long, block long, sums binary, first binary, notes array<long>"


def pack(values: np.ndarray) -> bytes:
    """``values``, compressed: all first bytes, then all second ones and so on, which takes far less than their usual order."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    change = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=change[1:])
    return np.flatnonzero(change)


def key_bits(n: int) -> int:
    """How many first bits deal ``n`` keys into groups of about ``GROUP_KEYS``."""
    return max(0, -(-n // GROUP_KEYS) - 1).bit_length()


def deal(kind: int, block: int, keys: np.ndarray, amounts: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``KEYS`` for ascending uint64 ``keys``; every array of ``amounts`` has one number per key."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    starts = run_starts(part)
    amounts = np.column_stack([np.asarray(a, np.float64) for a in amounts])
    ends = np.append(starts[1:], len(keys))
    yield pa.RecordBatch.from_pydict({
        "kind": np.full(len(starts), kind, np.int32), "part": part[starts], "block": np.full(len(starts), block, np.int64),
        "keys": pa.array([pack(keys[a:b]) for a, b in zip(starts, ends)], pa.binary()),
        "amounts": pa.array([pack(amounts[a:b]) for a, b in zip(starts, ends)], pa.binary())})


def add_up(rows: DataFrame, note: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``SUMS`` for rows of ``KEYS``, one row for each.

    ``first`` marks, bit by bit, the keys for which this block was chosen
    among all that hold them.  One row of each group also has what ``note``
    says of the group's distinct keys and their sums, a row per key.
    """
    def add(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        keys = [unpack(x.as_py(), np.uint64) for x in group["keys"]]
        bounds = np.cumsum([0, *map(len, keys)])
        keys = np.concatenate(keys)
        amounts = np.concatenate([unpack(x.as_py(), np.float64).reshape(b - a, -1)
                                  for x, a, b in zip(group["amounts"], bounds[:-1], bounds[1:])])
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        sums = np.add.reduceat(amounts[order], starts, axis=0)
        back = np.empty_like(amounts)
        back[order] = np.repeat(sums, np.diff(np.append(starts, len(keys))), axis=0)
        first = np.zeros(len(keys), bool)
        first[order[starts]] = True
        notes = [note(keys[order[starts]], sums).tolist() if note else None]
        spans = list(zip(bounds[:-1], bounds[1:]))
        return pa.table({
            "kind": group["kind"], "part": group["part"], "block": group["block"],
            "sums": pa.array([pack(back[a:b]) for a, b in spans], pa.binary()),
            "first": pa.array([np.packbits(first[a:b]).tobytes() for a, b in spans], pa.binary()),
            "notes": pa.array(notes + [None] * (len(spans) - 1), pa.list_(pa.int64()))})

    return rows.groupBy("kind", "part").applyInArrow(add, SUMS)


def sums_of(rows: pa.Table, kind: int, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A block's sums of one kind, a row per key in ascending order, and which keys it was chosen for."""
    own = rows.filter(pc.equal(rows["kind"], kind)).sort_by("part")
    sums = [unpack(x.as_py(), np.float64).reshape(-1, columns) for x in own["sums"]]
    first = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(s)).astype(bool) for x, s in zip(own["first"], sums)]
    return np.concatenate([np.zeros((0, columns)), *sums]), np.concatenate([np.zeros(0, bool), *first])
