"""Encoding whole Arrow columns with a byte-level BPE tokenizer file.

No token of such a tokenizer spans the border between a character that is not
white space and the blank after it.  So a text falls into units, each a word
with the blanks before it, that the tokenizers library encodes alike alone and
in place.  Each distinct unit is encoded once and looked up from then on.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa

from accesslens.llm.words import _BLANK, text_bytes

#: Larger than for hashing words, as each slice looks up its distinct units.
SLICE_BYTES = 2_000_000
#: Units remembered before the table starts anew, to bound its memory.
REMEMBERED = 1_000_000
_encoders: dict[tuple, Encoder] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    It is read once, where the query is planned, and sent along with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str, special: bool = True) -> Encoder:
    """The process's encoder for a tokenizer file's text; without ``special``, texts never give special tokens."""
    key = hash(definition), special
    if key not in _encoders:
        _encoders[key] = Encoder(definition, special)
    return _encoders[key]


def _unit_borders(data: np.ndarray) -> np.ndarray:
    """Places of blanks after a character that is surely not white space.

    Besides ASCII, white space has two-byte characters that start with C2 and
    some of three bytes; after those and their like no border is set.
    """
    before = np.concatenate([[32], data[:-1]]) if len(data) else data
    second = np.concatenate([[32, 32], data[:-2]])[:len(data)]
    plain = np.where(before < 128, ~_BLANK[before] & ((before < 0x1C) | (before > 0x1F)), (second >= 0xC3) & (second <= 0xDF))
    return np.flatnonzero(_BLANK[data] & plain)


def token_bytes(library) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer.

    Its vocabulary writes bytes as characters: printable ones as themselves,
    the others, in order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = library.get_added_tokens_decoder()
    tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    return [t.encode() if i in added else bytes(byte_of[c] for c in t) for i, t in enumerate(tokens)]


class Encoder:
    def __init__(self, definition: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = not special
        #: Bytes of text that each id stands for.
        self.pieces = token_bytes(self.library)
        self.sizes = np.array([len(x) for x in self.pieces])
        self.longest_special = max([0, *(len(x.content.encode()) for x in self.library.get_added_tokens_decoder().values())])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _learn(self, units: list[bytes], joined: bool) -> None:
        """Encode new units; those that may stand side by side go through the library as one text."""
        texts = [b"".join(units).decode()] if joined else [u.decode() for u in units]
        found = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array(found[0] if joined else [i for x in found for i in x], np.uint32)
        if joined:
            sizes = np.cumsum(self.sizes[ids])
            ends = np.searchsorted(sizes, np.cumsum([len(u) for u in units])) + 1
        else:
            ends = np.cumsum([len(x) for x in found])
        n = len(self.known)
        start = self.ends[n - 1] if n else 0
        while start + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(units) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start:start + len(ids)] = ids
        self.ends[n:n + len(units)] = start + ends
        self.known.update(zip(units, range(n, n + len(units))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and where each text starts, with the end."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = border[_unit_borders(data)] = True
        cuts = np.flatnonzero(border)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        places, raw = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1].tolist(), distinct.buffers()[2].to_pybytes()
        units = [raw[a:b] for a, b in zip(places[:-1], places[1:])]
        if len(self.known) > REMEMBERED:
            self._forget()
        which = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        new = np.flatnonzero(which < 0)
        # The first and last unit of a text need not border on others like the rest do.
        edges = np.searchsorted(cuts, offsets)
        alone = np.zeros(len(units), bool)
        alone[codes[edges[edges < len(codes)]]] = alone[codes[edges[edges > 0] - 1]] = True
        for some, joined in ((new[alone[new]], False), (new[~alone[new]], True)):
            for at in range(0, len(some), 10_000):
                part = some[at:at + 10_000]
                which[part] = len(self.known) + np.arange(len(part))
                self._learn([units[i] for i in part.tolist()], joined)
        which = which[codes]
        ends = self.ends[which]
        starts = np.where(which > 0, self.ends[which - 1], 0)
        total = np.concatenate([[0], np.cumsum(ends - starts)])
        ids = self.ids[np.repeat(starts - total[:-1], ends - starts) + np.arange(total[-1])]
        return ids, total[edges]
