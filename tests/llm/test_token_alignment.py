"""Token alignment against a plain version that compares all tokens of a text."""

import hashlib
import os
import random
from collections import defaultdict

import sentencepiece
from tokenizers import Tokenizer

from accesslens.llm import key_totals, token_alignment
from accesslens.llm.tokens import token_bytes, tokenizer_json

COLUMNS = "doc_id long, text string, block long"


def _plain(texts):
    a = Tokenizer.from_str(tokenizer_json())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a_bytes, b_bytes = token_bytes(a), token_alignment.piece_bytes(b)
    found, held = [], defaultdict(set)
    for doc, text in enumerate(texts):
        one = a.encode(" " + (text or ""), add_special_tokens=False).ids
        other = b.encode(text or "")
        same = b"".join(a_bytes[i] for i in one) == b"".join(b_bytes[i] for i in other) == (" " + (text or "")).encode()
        if not text or not same:
            found.append(([], [], [], []))
            continue
        spans = []
        for ids, pieces in ((one, a_bytes), (other, b_bytes)):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at + len(pieces[i])))
                at = own[-1][2]
            spans.append(own)
        links = [(i, j) for i, x, y in spans[0] for j, v, w in spans[1] if x < w and v < y]
        groups, last = [], 0
        for end in sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, y in own if last < y <= end) for own in spans))
            last = end
        found.append((one, other, groups, links))
        for link in links:
            held[link].add(doc)
    best = defaultdict(int)
    for (i, _), docs in held.items():
        best[i] = max(best[i], len(docs))
    return [(len(one), len(other), len(groups), len(links), sum(len(held[x]) == best[x[0]] for x in links),
             sum(len(held[x]) for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for one, other, groups, links in found]


def test_alignment_matches_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(key_totals, "GROUP_KEYS", 100)
    # Made-up texts: words, marks, odd characters and strings of special tokens.
    rng = random.Random(4)
    words = ["the", "thening", "aaaa", "aaaaaaa", "été", "naïvete", "12345", "...", "\U0001f600", "文字列", "<|endoftext|>", "<s>", "\n\n", "  ", "\t", "▁x", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "a", "aaaaa " * 40, texts[0], texts[0], "▁", "only▁once", "end "]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], COLUMNS).repartition(3)
    definition, model = tokenizer_json(), token_alignment.sentencepiece_model()
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, definition, model).collect()}
    want = _plain(texts)
    assert len(found) == len(texts)
    assert [found[i] for i in range(len(texts))] == want
    assert sum(w[0] > 0 for w in want) > 30


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert token_alignment.align_tokens(docs, tokenizer_json(), token_alignment.sentencepiece_model()).collect() == []
