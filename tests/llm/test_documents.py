"""Document operators against plain versions, on small made-up rows with odd cases."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from accesslens.llm import long_texts, quality, repeated_passages, secret_scan, similar_documents, token_store
from accesslens.llm.tokens import tokenizer_json

COLUMNS = "doc_id long, text string, lang string, spans string, kept int"


def _texts():
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("the of and to in").strip() if rng.random() < 0.4 else
                               "".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(3, 9))) for _ in range(n))
    long, passage = prose(6000), prose(70)
    near = long.split()
    near[100] = "changed"
    texts = [None, "", "  \n", "one", "one two three", "One two\tthree", long, long, " ".join(near),
             prose(90) + " " + passage + " " + prose(90), prose(40) + "\n" + passage, "same words " * 80, prose(200).upper() + "!!"]
    return texts + [prose(120) for _ in range(12)]


@pytest.fixture(scope="module")
def rows():
    # The last row repeats an earlier one; spans and kept are columns that operators also use as names.
    rows = [(i * 3, t, "en" if i % 4 else None, "x", 1) for i, t in enumerate(_texts())]
    return rows + [rows[10]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert group[24] == group[21] == 18 and group[15] == 12


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a repeated row, copies without an id, and two texts under one id.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(5, a), (5, a), (None, b), (None, b), (3, c), (7, c), (7, d), (None, a), (8, None), (8, None)]
    kept = similar_documents.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert kept.columns == ["doc_id", "text"]
    assert Counter(map(tuple, kept.collect())) == Counter([(5, a), (None, b), (3, c), (7, d), (8, None), (8, None)])


def test_chain_of_similar_documents_takes_several_rounds(spark, monkeypatch):
    # Made-up texts: a window that slides over one long text, so only near neighbours are similar.
    words = [f"w{i}" for i in range(700)]
    docs = spark.createDataFrame([(i, " ".join(words[8 * i:8 * i + 200])) for i in range(60)], "doc_id long, text string")
    monkeypatch.setattr(similar_documents, "PARTNERS", 1)
    monkeypatch.setattr(similar_documents, "MORE_PARTNERS", 2)
    assert {r.component_id for r in similar_documents.similar_documents(docs).collect()} == {0}


def test_working_tables_of_similar_documents_are_deleted(spark, docs):
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    tables = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = tables()
    found = similar_documents.similar_documents(docs)
    assert [name.rsplit("-", 1)[0] for name in tables() - before] == ["similar-documents"]
    assert found.count() == docs.count()


def test_texts_stay_in_place_when_copies_are_dropped(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = similar_documents.one_of_each(docs)._jdf.queryExecution().optimizedPlan().toString()
        rows = spark.range(-70, 200).selectExpr("id AS key", "'x' AS text")
        left = similar_documents._without(rows, rows.filter("key % 3 = 0 OR key = 63 OR key = -1").select("key"))
        assert sorted(r.key for r in left.collect()) == [i for i in range(-70, 200) if i % 3 and i not in (63, -1)]
        assert "strategy=broadcast" in plan.split("Join", 2)[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_passages_match_all_runs(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) != i:
                expected.setdefault(i, set()).update(range(k, k + 50))
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    texts = {i: t for i, t, *_ in rows}
    assert set(found) == set(expected)
    for i, row in found.items():
        marked = " ".join(texts[i][s.start:s.end] for s in row.spans)
        assert marked.split() == [texts[i].split()[k] for k in sorted(expected[i])]
    cut = repeated_passages.without_repeats(docs)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert 21 not in left and left[27] == texts[27] and left[0] is None and len(left[30]) < len(texts[30])


def test_quality_counts_and_verdicts(docs, rows):
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words = (text or "").split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert found[18].kept and not found[33].kept and not found[36].kept and not found[0].kept
    assert quality.keep_good(docs).columns == docs.columns


def test_documents_without_a_common_language_are_judged_by_the_nearest(spark):
    # Made-up prose, and the same in capitals with marks.
    rng = random.Random(4)
    french, english = "la les des été où déjà même être très côté père", "the of and to in that with this house water"
    prose = lambda words, n=150: " ".join(rng.choice(words.split()) + rng.choice("abcdeilmnorst") * rng.randint(0, 1) for _ in range(n)) + "."
    rows = [(i, prose(english), "en") for i in range(300)]
    odd = [(prose(french), None), (prose(french), "fr"), (prose("집에 물을 나는 그리고 하늘 바다 사람 나무 오늘 내일 우리 모두"), None),
           (prose(english), None), (prose(french).upper(), None), (prose(english).replace(" ", "&&& "), "xx")]
    verdicts = lambda rows: {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    expected = [True, True, True, True, False, False]
    found = verdicts(rows + [(1000 + i, *x) for i, x in enumerate(odd)])
    assert [found[1000 + i] for i in range(6)] == expected and all(found[i] for i in range(300))
    # Also where a few documents are French, and where no document has a language.
    found = verdicts(rows + [(500 + i, prose(french), "fr") for i in range(12)] + [(1000 + i, *x) for i, x in enumerate(odd)])
    assert [found[1000 + i] for i in range(6)] == expected and all(found[500 + i] for i in range(12))
    found = verdicts([(i, t, None) for i, t, _ in rows] + [(1000 + i, t, None) for i, (t, _) in enumerate(odd)])
    assert [found[1000 + i] for i in range(6)] == expected


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    rows = [(1, None, 0), (2, "", 0), (3, "é AKIA" + "A1B2" * 5 + " api_key='hunter22x' token: abc", 0),
            (4, "x Zx9Kq2LmP0vT7rYw3BnC1sDf y 123e4567-e89b-12d3-a456-426614174000 some-long-readable-name", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: [tuple(x) for x in r.found] for r in secret_scan.with_secrets(docs, "found").collect()}
    assert found == {1: [], 2: [], 3: [(2, 1, 26), (27, 0, 45)], 4: [(2, 3, 26)]}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] is None and clean[3] == "é [secret] [secret]' token: abc" and clean[4].startswith("x [secret] y 123e")


def test_a_key_beside_a_known_shape_is_found(spark):
    # Made-up credentials.
    key_id, key = "AKIA" + "Q7RT" * 4, "wJa1rXUtnFEMIK7MDENGbPxRfiCYzT9q"
    rows = [(1, f"x {key_id}/{key} y"), (2, f"my_readable_service_token={key}"), (3, f"{key}/{key_id}/short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.spans] for r in secret_scan.with_secrets(docs).collect()}
    assert found == {1: [(2, 1, 22), (22, 3, 55)], 2: [(20, 0, 58)], 3: [(0, 3, 33), (33, 1, 53)]}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == {1: "x [secret][secret] y", 2: "my_readable_service_[secret]", 3: "[secret][secret]/short"}


def test_random_keys_of_narrow_alphabets_are_found(spark):
    # Made-up keys, and readable names of the same characters.
    rng = random.Random(6)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    kinds = {"lower": (lower + "0123456789", 24), "upper": (upper + "0123456789", 24), "base32": (upper + "234567", 32), "letters": (lower + upper, 32)}
    rows = [(kind, "x key-" * (i % 2) + "".join(rng.choice(chars) for _ in range(n))) for kind, (chars, n) in kinds.items() for i in range(200)]
    names = ["covid19vaccinationcentres", "numberOfItemsInTheShoppingCart", "URLsForTheUserAccounts", "getUserAccountInformationFromRequest",
             "/en/2024/01/17/article-12-title-of-page3", "internationalization2", "java/util/concurrent/ConcurrentHashMap"]
    docs = spark.createDataFrame(rows + [("name", x) for x in names], "kind string, text string")
    found = Counter(r.kind for r in secret_scan.with_secrets(docs).filter("size(spans) > 0").collect())
    assert found["name"] == 0 and all(found[kind] >= 190 for kind in kinds), found


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(library, text, end=()):
    return [*library.encode(text or "", add_special_tokens=False).ids, *end]


def test_token_file_holds_every_id(spark, docs, rows, library, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, path, tokenizer_json())
    everything = [x for _, t, *_ in sorted(rows, key=lambda r: r[0]) for x in _ids(library, t, [0])]
    found = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [x for r in found for x in np.frombuffer(r.ids, "<u4").tolist()] == everything
    places = spark.createDataFrame([(i,) for i in range(0, len(everything) + 50, 97)], "place long")
    read = {r.place: r.id for r in token_store.read_places(spark, path, places).collect()}
    assert read == {i: everything[i] for i in range(0, len(everything), 97)}


def test_codes_of_any_width():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 400, np.uint32)
    codes = token_store.Codes(token_store.pack_codes(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(ids))]


def test_joined_leaves_equal_the_whole_text(library):
    tokens, rng = long_texts.encoder(tokenizer_json()), random.Random(3)
    parts = [" ", "\n", "a", "aaaa", "é", "'s", "'", "<|endoftext|>", "12", "!?", "한국", "the", "🙂"]
    for _ in range(300):
        few = rng.sample(parts, rng.choice([2, 5, len(parts)]))
        text, size = "".join(rng.choice(few) for _ in range(rng.randint(2, 300))), rng.randint(1, 60)
        leaves = [np.array(_ids(library, text[i:i + size]), np.uint32) for i in range(0, len(text), size)]
        assert long_texts.concatenate_all(tokens, leaves).tolist() == _ids(library, text)


def test_encoded_documents(docs, rows, library):
    found = {r.doc_id: r for r in long_texts.encode_documents(docs, tokenizer_json(), digest=True).collect()}
    for i, text, *_ in rows:
        ids = _ids(library, text)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
