r"""Chat formatting: turns to one training text per conversation, with its loss mask.

A turn reads ``### role: text </turn>`` and a line break.  Backslashes, ``#``
and ``<`` inside texts and roles, and colons inside roles, get a backslash
before them, so that no text can pass for a mark and every text can be read
back.  Whole batches are assembled at once: the lengths of all segments give
their places, and headers and contents are copied into one buffer.

Defined results: turns go by ``turn`` (null first), ties by role and text.  A
null role or text is empty.  Each row without ``conv_id`` is a conversation of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.storage import whole_groups
from accesslens.llm.words import code_points, slices, text_bytes

HEAD, AFTER_ROLE, TAIL = b"### ", b": ", b" </turn>\n"
LEARNED_ROLE = "assistant"
_MARKED = np.zeros(256, bool)
_MARKED[[ord(c) for c in "\\#<"]] = True
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*)", re.DOTALL)


def _escaped(texts: pa.Array, also: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, which bytes need a backslash, and each text's length with those."""
    data, offsets = text_bytes(texts)
    marked = _MARKED[data]
    for other in also:
        marked |= data == other
    before = np.concatenate([[0], np.cumsum(marked)])
    return data, offsets, marked, np.diff(offsets) + np.diff(before[offsets])


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> None:
    """Copy each text to its place, with a backslash before every marked byte."""
    before = np.concatenate([[0], np.cumsum(marked)])
    to = np.arange(len(data)) + np.repeat(places - offsets[:-1] - before[offsets[:-1]], np.diff(offsets)) + before[1:]
    out[to] = data
    out[to[marked] - 1] = ord("\\")


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer; where each starts, with the end; where its text starts and ends."""
    role, text = _escaped(roles, b":"), _escaped(texts)
    sizes = np.stack([np.full(len(roles), len(HEAD)), role[3], np.full(len(roles), len(AFTER_ROLE)),
                      text[3], np.full(len(roles), len(TAIL))], axis=1)
    places = np.concatenate([[0], np.cumsum(sizes.ravel())])
    starts = places[:-1].reshape(-1, 5)
    out = np.empty(places[-1], np.uint8)
    for column, mark in ((0, HEAD), (2, AFTER_ROLE), (4, TAIL)):
        out[starts[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(out, starts[:, 1], *role[:3])
    _scatter(out, starts[:, 3], *text[:3])
    return out, np.append(starts[:, 0], places[-1]), starts[:, 3], starts[:, 4]


def format_conversations(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``text``, ``learned``): one text per conversation, and the
    spans of it, in code points with the end exclusive, that the loss covers."""
    def render(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for rows in groups:
            rows = rows.combine_chunks()
            ids, roles, texts = (rows[c].combine_chunks() for c in ("conv_id", "role", "text"))
            out, starts, begin, end = assemble(roles, texts)
            keys, single = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]) | single)
            bounds = np.append(starts[first], len(out))
            formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
            chars = code_points(out)
            own = np.searchsorted(first, np.arange(len(keys)), "right") - 1
            learned = np.flatnonzero(roles.fill_null("").to_numpy(zero_copy_only=False) == LEARNED_ROLE)
            shift = chars[bounds[own[learned]]]
            spans = pa.StructArray.from_arrays([pa.array(chars[begin[learned]] - shift), pa.array(chars[end[learned]] - shift)], ["start", "end"])
            lists = pa.ListArray.from_arrays(np.searchsorted(own[learned], np.arange(len(first) + 1)).astype(np.int32), spans)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted.cast(pa.string()), lists], ["conv_id", "text", "learned"])

    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    columns = "conv_id long, text string, learned array<struct<start:long,end:long>>"
    # Single turns need no other row, so they stay in the tasks that read them.
    single = turns.filter("conv_id IS NULL").select("conv_id", "role", "text").mapInArrow(
        lambda batches: render(pa.Table.from_batches([x]) for x in slices(batches)), columns)
    return (turns.filter("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(lambda batches: render(whole_groups(batches, "conv_id")), columns).unionByName(single))


def plain(text: str) -> str:
    """A formatted text without the added backslashes."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    parts = text.split(TAIL.decode())[:-1]
    return [tuple(plain(x) for x in _TURN.fullmatch(part).groups()) for part in parts]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe turns and learned texts by size and SHA-256."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("learned").to_pylist()):
                back = read_turns(text)
                learned = "".join(plain(text[x["start"]:x["end"]]) for x in spans)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in back).encode()).hexdigest()
                found.append((len(back), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*found))],
                                                 ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(describe, columns)
