"""Word hashing over Arrow string columns, a whole slice of documents at a time.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return; all of these are ASCII, so working on UTF-8 bytes
gives the same words as working on characters.  Words and runs of words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Hashing takes about a hundred bytes of memory for each byte of a slice.
SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = 0xC2B2AE3D27D4EB4F | 1
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray      # the texts' bytes
    offsets: np.ndarray   # where each text starts in data, and the end
    hashes: np.ndarray    # one hash per word
    starts: np.ndarray    # byte where each word starts in data
    ends: np.ndarray      # byte after each word's last
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``k`` words inside one text."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))
        first = np.flatnonzero(left >= k)
        return first, run_hashes(self.hashes, first, k)


def run_hashes(hashes: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Order-sensitive hashes of the ``k`` words from each position in ``first``."""
    if not len(first):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_GRAM_BASE, len(hashes)), out=total[1:])
    return mix((total[first + k] - total[first]) * _power(_inverse(_GRAM_BASE), len(hashes))[first] + np.uint64(k))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its texts' offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text with hashes; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if lower:
        data = _LOWER[data]
    solid = np.ones(n + 1, bool)
    np.logical_not(_BLANK[data], out=solid[:n])
    solid[n] = False
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        values = (data.astype(np.uint64) + np.uint64(1)) * solid[:n] * _power(_BASE, n)
        hashes = mix(np.add.reduceat(values, starts) * _power(_inverse(_BASE), n)[starts])
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of text, so that memory
    follows the longest text and not the batch size."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string())
        sizes = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + len(lengths) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def code_points(data: np.ndarray) -> np.ndarray:
    """How many characters start before each byte of UTF-8 ``data`` (and in all of it)."""
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=count[1:])
    return count
