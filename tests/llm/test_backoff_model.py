"""Backoff scores against a plain version, and how well they tell language from noise."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.llm import backoff_model, key_totals

WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = None


def _tokens(text):
    return [m.lower() for m in WORD.findall(text or "")] + [END]


def _off(counts):
    """Good-Turing discounts by count, or a half where they make no sense."""
    n = Counter(counts)
    for top in range(5, 0, -1):
        if all(n[r] for r in range(1, top + 2)) and n[1] > (top + 1) * n[top + 1]:
            rest = (top + 1) * n[top + 1] / n[1]
            kept = {r: ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest) for r in range(1, top + 1)}
            if all(0 < x < 1 for x in kept.values()):
                return lambda c: c * (1 - kept.get(c, 1))
    return lambda c: 0.5


def _plain(rows):
    """(score, chance) with chance(word, before) for all documents; every third is held out."""
    learned = [_tokens(t) for i, t in rows if i % 3]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([END, *t], t))
    off_words, off_pairs, n = _off(words.values()), _off(pairs.values()), words.total()
    unseen = sum(off_words(c) for c in words.values()) / n
    after = {}
    for (before, word), c in pairs.items():
        after.setdefault(before, {})[word] = c

    def alone(word):
        return (words[word] - off_words(words[word])) / n if word in words else unseen

    def chance(word, before):
        own = after.get(before)
        if not own:
            return alone(word)
        freed, size = sum(map(off_pairs, own.values())), sum(own.values())
        if not freed:
            freed, size = 1, size + 1
        if word in own:
            return (own[word] - off_pairs(own[word])) / size
        return freed / size * alone(word) / (1 - sum(map(alone, own)))

    return words, chance


def _rows():
    # Made-up texts over few words, so that all kinds of counts occur.
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " \n ", "unseen words here", "always together " * 30, texts[0], texts[0].upper(), "w1 w2 É"]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_tokens", [50, 1_000_000])
def test_scores_match_the_plain_version(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(backoff_model, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(key_totals, "GROUP_KEYS", 300 if block_tokens == 50 else 10**6)
    rows = _rows()
    words, chance = _plain(rows)
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in [*rows, rows[0]]], "doc_id long, text string, words string, score double")
    found = backoff_model.score_documents(docs.repartition(3), F.col("doc_id") % 3 == 0).collect()
    assert len(found) == len(rows) + 1
    texts = dict(rows)
    for r in found:
        tokens = _tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known) == (r.doc_id % 3 == 0, len(tokens), sum(t in words for t in tokens))
        assert r.train_tokens == words.total()
        assert r.base_score == pytest.approx(sum(math.log10((words[t] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(chance(t, b)) for b, t in zip([END, *tokens], tokens)))


def test_chances_after_each_word_sum_to_one():
    words, chance = _plain(_rows())
    for before in [*words, "never seen"]:
        assert sum(chance(w, before) for w in [*words, "any unseen word"]) == pytest.approx(1)


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, "x")], "doc_id long, text string")
    for r in backoff_model.score_documents(docs, F.lit(True)).collect():
        assert (r.score, r.base_score, r.n_known, r.train_tokens) == (0, 0, 0, 0)
    assert backoff_model.score_documents(docs.limit(0), F.lit(False)).collect() == []


def test_held_out_language_scores_above_its_shuffled_words(spark):
    # Made-up sentences with a fixed word order; shuffling keeps the words and breaks the order.
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(12)] for k in "abcd"]
    sentence = lambda: " ".join(rng.choice(k) for _ in range(6) for k in kinds)
    texts = [sentence() for _ in range(200)]
    shuffled = [" ".join(rng.sample(t.split(), 24)) for t in texts[:50]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(shuffled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in backoff_model.score_documents(docs, (F.col("doc_id") < 50) | (F.col("doc_id") >= 1000)).collect()}
    assert all(scores[i].score > scores[1000 + i].score for i in range(50))
    assert sum(scores[i].score for i in range(50)) > sum(scores[i].base_score for i in range(50))
