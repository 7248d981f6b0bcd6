"""Scoring documents with a Katz backoff model of word pairs learned from the corpus.

A word's probability after another is its discounted share of what followed
there in training; where the pair was never seen, it is the word's own
probability times the backoff weight of the word before.  Counts of up to five
are discounted by Good-Turing estimates, and each weight is exactly what makes
the probabilities after its word sum to 1.  Unseen words share what discounting
leaves of the words' own probabilities.

Texts are held as blocks of word numbers.  Pair counts and backoff weights lie
in tables partitioned by hash, from which every block gets those of its own
pairs and words; no vocabulary is gathered anywhere.

Defined results: a null or empty text is its end alone.  A text's first word
follows the end of another.  Documents without an id are scored and not learned
from.  With nothing to learn from, every token has probability 1.  Repeated rows
are learned from and scored each by itself.  64-bit hashes stand for words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.key_totals import KEYS, add_up, deal, key_bits, pack, run_starts, sums_of, unpack
from accesslens.llm.storage import stored
from accesslens.llm.words import mix, slices, split_words
from accesslens.sources.tables import read_table

#: Tokens of a block, unless one text alone has more.
BLOCK_TOKENS = 1_500_000
#: The highest count that is discounted.
DISCOUNTED = 5
END = np.uint64(0)
WORDS, PAIRS, WEIGHTS = 1, 2, 3
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, tokens binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Block:
    """Documents as numbers of their words.  ``words`` are ascending hashes, ``pairs`` ascending (before, word) numbers."""

    def __init__(self, row: dict):
        self.id, self.doc_ids, self.held_out = row["block"], row["doc_ids"], np.array(row["held_out"], bool)
        self.sizes, self.words = np.array(row["sizes"], np.int64), np.frombuffer(row["words"], np.uint64)
        self.tokens = unpack(row["tokens"], np.int32).astype(np.int64)
        self.learned = np.repeat(~self.held_out, self.sizes)
        before = np.empty_like(self.tokens)
        # Every text ends with the end mark, so the token before a text's first is always one.
        before[1:], before[0] = self.tokens[:-1], self.tokens[-1]
        self.token_pairs = before * len(self.words) + self.tokens
        ordered = np.sort(self.token_pairs)
        pairs = ordered[run_starts(ordered)]
        keys = mix(self.words[pairs // len(self.words)] * np.uint64(0x9E3779B97F4A7C15) + mix(self.words[pairs % len(self.words)] + np.uint64(1)))
        # Pairs are listed by key, as their sums come back in this order.
        self.by_key = np.argsort(keys)
        self.pairs, self.pair_keys = pairs, keys[self.by_key]

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.learned], minlength=len(self.words))

    def pair_counts(self) -> np.ndarray:
        """Training counts in the order of ``pair_keys``."""
        return np.bincount(np.searchsorted(self.pairs, self.token_pairs[self.learned]), minlength=len(self.pairs))[self.by_key]

    def in_pair_order(self, by_key: np.ndarray) -> np.ndarray:
        out = np.empty_like(by_key)
        out[self.by_key] = by_key
        return out


def _write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        hashes = np.concatenate([x[2] for x in held])
        words = np.sort(hashes)
        words = words[run_starts(words)]
        tokens = np.searchsorted(words, hashes)
        sizes = np.concatenate([x[1] for x in held])
        row = {"block": (part << 32) + number, "doc_ids": pa.concat_arrays([x[0].column("doc_id") for x in held]).to_pylist(),
               "held_out": pa.concat_arrays([x[0].column("held_out") for x in held]).to_pylist(), "sizes": sizes.tolist(),
               "words": words.tobytes(), "tokens": pack(tokens.astype(np.int32))}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
            ("words", pa.binary()), ("tokens", pa.binary())]))

    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True)
        sizes = np.diff(words.bounds) + 1
        if held and sum(len(x[2]) for x in held) + sizes.sum() > BLOCK_TOKENS:
            yield block()
            held, number = [], number + 1
        held.append((batch.select(["doc_id", "held_out"]), sizes, np.insert(words.hashes, words.bounds[1:], END)))
    if held:
        yield block()


def discounts(tally: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, ..., ``DISCOUNTED``, and of more.

    ``tally[r]`` words or pairs have a count of r, the last has the rest.  Good-Turing estimates are
    used up to the highest count for which they make sense for it and all lower
    ones; where they do not even for 1, every count loses a half.
    """
    n = [int(x) for x in tally]
    for top in range(DISCOUNTED, 0, -1):
        if not all(n[1:top + 2]):
            continue
        rest = (top + 1) * n[top + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest < 1 else 0.0 for r in range(1, top + 1)]
        if all(0 < x < 1 for x in kept):
            return np.array([0.0, *(r * (1 - x) for r, x in enumerate(kept, 1)), *[0.0] * (DISCOUNTED + 1 - top)])
    return np.array([0.0, *[0.5] * (DISCOUNTED + 1)])


def _tally(_: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """How many keys have a count of 0, 1, ..., one more than is discounted, and of more."""
    return np.bincount(np.minimum(sums[:, 0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)


class Model:
    """The numbers that all tasks need: corpus sizes and discounts."""

    def __init__(self, n_tokens: int, word_tally: np.ndarray, pair_tally: np.ndarray):
        self.n_tokens, self.n_words = n_tokens, int(word_tally[1:].sum())
        self.off_words, self.off_pairs = discounts(word_tally), discounts(pair_tally)
        off = (self.off(self.off_words, np.arange(len(word_tally))) * word_tally).sum()
        self.unseen = off / n_tokens if n_tokens else 1.0

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words by their counts; all unseen words together have one."""
        if not self.n_tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, (counts - self.off(self.off_words, counts)) / self.n_tokens, self.unseen)

    @staticmethod
    def off(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return table[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]

    def history(self, counts: np.ndarray, freed: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words before others: what their pairs' counts are divided by, and their backoff weights.

        Where no pair after a word is discounted, one unseen event is added to its count.
        """
        whole = (counts > 0) & (freed == 0)
        size = np.where(counts > 0, counts + whole, 1.0)
        weight = np.where(counts > 0, (freed + whole) / size / np.maximum(1 - lower, self.unseen), 1.0)
        return size, weight


def _history_rows(model: Model, bits: int):
    """For each word of a block, what the pairs after it that the block was chosen for add to its weight."""
    def rows(block: pa.Table, sums: pa.Table) -> pa.Table:
        own = Block(block.to_pylist()[0])
        words, _ = sums_of(sums, WORDS)
        pairs, first = sums_of(sums, PAIRS)
        pairs, first = own.in_pair_order(pairs[:, 0]), own.in_pair_order(first)
        before, word = own.pairs // len(own.words), own.pairs % len(own.words)
        first &= pairs > 0
        freed = np.bincount(before[first], model.off(model.off_pairs, pairs[first]), len(own.words))
        lower = np.bincount(before[first], model.word(words[:, 0])[word[first]], len(own.words))
        return pa.Table.from_batches(deal(WEIGHTS, own.id, own.words, [freed, lower], bits))

    return rows


def _scores(model: Model):
    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        own = Block(block.to_pylist()[0])
        words = sums_of(sums, WORDS)[0][:, 0]
        pairs = own.in_pair_order(sums_of(sums, PAIRS)[0][:, 0])
        weights, _ = sums_of(sums, WEIGHTS, 2)
        size, weight = model.history(words, weights[:, 0], weights[:, 1])
        before, word = own.pairs // len(own.words), own.pairs % len(own.words)
        seen = (pairs - model.off(model.off_pairs, pairs)) / size[before]
        with np.errstate(divide="ignore"):
            chance = np.log10(np.where(pairs > 0, seen, weight[before] * model.word(words)[word]))
        base = np.log10((words + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
        text = np.repeat(np.arange(len(own.sizes)), own.sizes)
        n = len(own.sizes)
        return pa.table({
            "doc_id": pa.array(own.doc_ids, pa.int64()), "held_out": own.held_out, "n_tokens": own.sizes,
            "n_known": np.bincount(text, words[own.tokens] > 0, n).astype(np.int64), "train_tokens": np.full(n, model.n_tokens),
            "base_score": np.bincount(text, base[own.tokens], n),
            "score": np.bincount(text, chance[np.searchsorted(own.pairs, own.token_pairs)], n)})

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model learned from those for which ``held_out`` is false.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus 0.1) and ``score`` (by the model).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    blocks = stored(docs.mapInArrow(_write_blocks, BLOCKS), "word-blocks")
    n_words, *n_tokens = blocks.select(F.length("words").alias("bytes"), F.arrays_zip("held_out", "sizes").alias("x")).select(
        F.expr("bytes div 8").alias("n"), *[F.aggregate(F.filter("x", lambda x: x["held_out"] == held), F.lit(0).cast("long"),
                                                        lambda n, x: n + x["sizes"]).alias(f"n{held:d}") for held in (False, True)]
    ).agg(F.sum("n"), F.sum("n0"), F.sum("n1")).na.fill(0).first()
    pair_bits, word_bits = key_bits(sum(n_tokens)), key_bits(n_words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = Block(batch.slice(i, 1).to_pylist()[0])
                yield from deal(WORDS, own.id, own.words, [own.word_counts()], word_bits)
                yield from deal(PAIRS, own.id, own.pair_keys, [own.pair_counts()], pair_bits)

    counts = stored(add_up(blocks.mapInArrow(keys, KEYS), _tally), "word-counts")
    tallies = {WORDS: np.zeros(DISCOUNTED + 3), PAIRS: np.zeros(DISCOUNTED + 3)}
    for kind, count, n in counts.select("kind", F.posexplode("notes")).groupBy("kind", "pos").agg(F.sum("col")).collect():
        tallies[kind][count] = n
    model = Model(n_tokens[0], tallies[WORDS], tallies[PAIRS])
    by_block = blocks.groupBy("block")
    histories = by_block.cogroup(counts.groupBy("block")).applyInArrow(_history_rows(model, word_bits), KEYS)
    weights = stored(add_up(histories), "backoff-weights")
    return by_block.cogroup(counts.unionByName(weights).groupBy("block")).applyInArrow(_scores(model), SCORES)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the ``documents`` table; a tenth of the documents, by a checksum of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, base, "documents"), held_out)
