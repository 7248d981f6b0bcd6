"""Signature trees: prune pairs of sets that cannot be similar enough.

A set's signature is a bitmap with a bit for the hash of every element.  A
tree node holds the bitwise OR of its sets' bitmaps, the range of their sizes
and the largest number of elements that share a bit with another element of
the same set.  No two sets of two nodes share more elements than the common
bits plus that number, so node pairs whose sizes or bitmaps rule out the
similarity are dropped with all that is below them.  Large sets have longer
bitmaps; trees use them folded to ``BITS``, and pairs that pass are held
against each other at full length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BITS = 2048
FAN_OUT = 8
STEP = 1 << 15


def signature(values: np.ndarray) -> bytes:
    """The bitmap of a set of 64-bit hashes, with at least two bits for each element."""
    n = max(BITS, 1 << (2 * len(values) - 1).bit_length() if len(values) else 0)
    bits = np.zeros(n, np.uint8)
    bits[(values % np.uint64(n)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The shorter bitmap of the same set, in 64-bit words."""
    return np.bitwise_or.reduce(bitmap.reshape(-1, words), axis=0)


def bitmap_rows(values: pa.Array | pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bitmaps at full length, and all folded to ``BITS`` as rows."""
    full = [np.frombuffer(x, np.uint64) for x in values.to_pylist()]
    return full, np.array([x if len(x) == BITS // 64 else folded(x, BITS // 64) for x in full])


def still_similar(a: list[np.ndarray], b: list[np.ndarray], m: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets, of sizes ``m`` and ``n``, may reach ``percent`` by their full bitmaps."""
    keep = np.ones(len(a), bool)
    for k in np.flatnonzero([min(len(x), len(y)) > BITS // 64 for x, y in zip(a, b)]):
        words = min(len(a[k]), len(b[k]))
        x, y = folded(a[k], words), folded(b[k], words)
        shared = min(m[k] - np.bitwise_count(x).sum(dtype=np.int64), n[k] - np.bitwise_count(y).sum(dtype=np.int64))
        overlap = np.bitwise_count(x & y).sum(dtype=np.int64) + shared
        keep[k] = (100 + percent) * overlap >= percent * (m[k] + n[k])
    return keep


@dataclass
class Level:
    bitmaps: np.ndarray   # (nodes, BITS / 64) of uint64
    least: np.ndarray     # smallest and largest set size below the node
    most: np.ndarray
    shared: np.ndarray    # most elements of a set that share a bit with another of it
    group: np.ndarray     # the group that all sets below belong to, or -1


def tree_level(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray | None = None) -> Level:
    """The sets themselves as nodes; without ``groups``, each counts as apart from all others."""
    groups = np.full(len(sizes), -1) if groups is None else groups
    return Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64), groups)


def tree(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[Level]:
    """Levels from the sets themselves up to at most ``FAN_OUT`` nodes; sets come sorted by size."""
    levels = [tree_level(bitmaps, sizes, groups)]
    while len(levels[-1].least) > FAN_OUT:
        below = levels[-1]
        at = np.arange(0, len(below.least), FAN_OUT)
        low, high = np.minimum.reduceat(below.group, at), np.maximum.reduceat(below.group, at)
        levels.append(Level(np.bitwise_or.reduceat(below.bitmaps, at), np.minimum.reduceat(below.least, at),
                            np.maximum.reduceat(below.most, at), np.maximum.reduceat(below.shared, at),
                            np.where(low == high, low, -1)))
    return levels


def may_be_similar(a: Level, b: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may hold sets of two groups whose Jaccard similarity reaches ``percent``."""
    fits = ((a.group[i] != b.group[j]) | (a.group[i] < 0)) & (
        100 * a.most[i] >= percent * b.least[j]) & (100 * b.most[j] >= percent * a.least[i])
    i, j = i[fits], j[fits]
    common = np.bitwise_count(a.bitmaps[i] & b.bitmaps[j]).sum(axis=1, dtype=np.int64)
    overlap = common + np.minimum(a.shared[i], b.shared[j])
    fits[fits] = (100 + percent) * overlap >= percent * (a.least[i] + b.least[j])
    return fits


def similar_pairs(a: list[Level], b: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets, one from each tree, that may reach ``percent`` and differ in group."""
    down, other = len(a) - 1, len(b) - 1
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(a[down].least)), np.arange(len(b[other].least)), indexing="ij"))
    while True:
        parts = [may_be_similar(a[down], b[other], i[k:k + STEP], j[k:k + STEP], percent) for k in range(0, len(i), STEP)]
        keep = np.concatenate(parts) if parts else np.zeros(0, bool)
        i, j = i[keep], j[keep]
        if not (down or other) or not len(i):
            return i, j
        if down >= other:
            down -= 1
            i, j = _children(i, j, len(a[down].least))
        else:
            other -= 1
            j, i = _children(j, i, len(b[other].least))


def _children(nodes: np.ndarray, others: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    others = np.repeat(others, FAN_OUT)
    return below[below < n], others[below < n]
