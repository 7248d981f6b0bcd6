"""Quality rules: reject documents whose make-up diverges from their language.

Two histograms of each document, of character classes and of common words,
are compared with the reference of its language by Jensen-Shannon distance.
The references cover all documents of the language.  A distance only
counts when the document is long enough for its histogram to mean something.
Simple counts (repeated windows, repeated lines, symbols) come with them.

Defined results: a null or empty text has no words, fails the word-count rule
and is not kept.  A document whose language is null or rare is held against
every language and judged by the nearest.  Where none fits, it may be in a
language that the corpus hardly holds: then only more capitals, marks or symbols
than in any language count against it.  Repeated rows are judged alike, each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.storage import stored
from accesslens.llm.words import Words, code_points, mix, slices, split_words
from accesslens.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the and of to in is that it for with as on are was this by not be at from "
    "der die und das von zu den mit ist des auf für im nicht ein eine als auch dem sich "
    "le la les et des en un une du que qui dans pour pas sur est il au par plus "
    "el los las y una por con no su para como más pero sus al lo del se ya"
).split()

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CLASS_CHARS = 100
MIN_COMMON_WORDS = 50
MAX_CLASS_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.45
#: Documents of ``MIN_CLASS_CHARS`` and more that a language needs for a reference of its own.
MIN_LANGUAGE_DOCS = 10
#: The driver holds no more references than this, those of the most frequent languages.
MAX_LANGUAGES = 1000

#: Lower case, upper case, blanks, sentence marks, other ASCII, other letters.  Digits
#: are left out: a phone number or an id in a short text says nothing of its prose.
N_CLASSES = 6
#: Resolution of the shares of a character class.
STEPS = 250
_CLASS = np.full(256, 4, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, -1
_CLASS[[9, 10, 11, 12, 13, 32]] = 2
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_CLASS[128:] = 5
#: Upper case, sentence marks and other ASCII, which prose in any script has few of.
_SPARSE = np.array([False, True, False, True, True, False])
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "class_distance double, word_distance double, base_failed boolean, kept boolean")


def _common_bins() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, also capitalised, and the bin of each."""
    words = sorted(set(COMMON_WORDS))
    hashes = split_words(pa.array([" ".join(words + [w.capitalize() for w in words])])).hashes
    order = np.argsort(hashes)
    return hashes[order], np.concatenate([np.arange(len(words))] * 2)[order]


_HASHES, _BINS = _common_bins()
N_COMMON = len(_HASHES) // 2 + 1


def histograms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: character classes, and common words with all others in the last bin."""
    n = len(words.bounds) - 1
    text_of_byte = np.repeat(np.arange(n), np.diff(words.offsets))
    kind = _CLASS[words.data]
    counted = ((words.data & 0xC0) != 0x80) & (kind >= 0)
    classes = np.bincount((text_of_byte * N_CLASSES + kind)[counted], minlength=n * N_CLASSES)
    at = np.minimum(np.searchsorted(_HASHES, words.hashes), len(_HASHES) - 1)
    bins = np.where(_HASHES[at] == words.hashes, _BINS[at], N_COMMON - 1)
    common = np.bincount(words.text_of_word() * N_COMMON + bins, minlength=n * N_COMMON)
    return classes.reshape(n, N_CLASSES), common.reshape(n, N_COMMON)


def _later_copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is it not the first of its kind?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated, later


def counts(words: Words) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` for each text."""
    n = len(words.bounds) - 1
    text = words.text_of_word()
    chars = code_points(words.data)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    # Words in windows of five that the text holds more than once.
    first, grams = words.grams(5)
    repeated, _ = _later_copies(grams ^ salt[text[first]])
    cover = np.zeros(len(words.hashes) + 6, np.int64)
    cover[first[repeated]] += 1
    cover[first[repeated] + 5] -= 1
    covered = np.cumsum(cover)[:len(words.hashes)] > 0
    # Lines with a word that equal an earlier line of the text, blanks included.
    starts = np.unique(np.concatenate([words.offsets[:-1], np.flatnonzero(words.data == 10) + 1]))
    starts = starts[starts < len(words.data)]
    line_of_word = np.searchsorted(starts, words.starts, "right") - 1
    lined = np.unique(line_of_word)
    ends = np.concatenate([starts[1:], [len(words.data)]])[lined] if len(lined) else lined
    lines = starts[lined]
    raw = words.data.tobytes()
    keys = [raw[a:b].rstrip(b"\n") for a, b in zip(lines.tolist(), ends.tolist())]
    text_of_line = np.searchsorted(words.offsets, lines, "right") - 1
    seen: set = set()
    duplicate = np.zeros(len(keys), bool)
    for i, key in enumerate(zip(text_of_line.tolist(), keys)):
        duplicate[i] = key in seen
        seen.add(key)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.bincount(text, chars[words.ends] - chars[words.starts], n).astype(np.int64),
        "n_symbols": np.diff(symbols[words.offsets]),
        "n_dup_lines": np.bincount(text_of_line[duplicate], minlength=n),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
    }


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) between matching rows of counts."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = q / np.maximum(q.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0))


def _summary(classes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What a group of texts adds to its reference: for each class, how many texts
    have which share of it (in steps of 1 / ``STEPS``), then the common-word counts."""
    size = classes.sum(axis=1)
    shares = classes[size >= MIN_CLASS_CHARS] * STEPS // size[size >= MIN_CLASS_CHARS, None]
    steps = np.bincount((shares + np.arange(N_CLASSES) * (STEPS + 1)).ravel(), minlength=N_CLASSES * (STEPS + 1))
    return np.concatenate([steps, common.sum(axis=0)])


def _reference(summary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The median share of each character class, and the common-word counts."""
    steps = np.cumsum(summary[:N_CLASSES * (STEPS + 1)].reshape(N_CLASSES, STEPS + 1), axis=1)
    return (steps * 2 < steps[:, -1:]).sum(axis=1) + 0.5, summary[N_CLASSES * (STEPS + 1):]


def language_references(docs: DataFrame) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """References of every language with enough documents, or of the whole corpus (key None) if none has.

    Medians keep junk documents from bending the reference they are held
    against.  Tasks sum their own documents before anything is shuffled, and
    the driver gets at most ``MAX_LANGUAGES`` languages.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            classes, common = histograms(split_words(batch.column("text")))
            codes = batch.column("lang").cast(pa.string()).dictionary_encode()
            ids = codes.indices.fill_null(len(codes.dictionary)).to_numpy(zero_copy_only=False)
            names = codes.dictionary.to_pylist() + [None]
            long = classes.sum(axis=1) >= MIN_CLASS_CHARS
            for i in np.unique(ids):
                found = _summary(classes[ids == i], common[ids == i])
                at = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([names[i]] * (len(at) + 1), pa.string()),
                    "place": pa.array(np.append(at, -1)), "n": pa.array(np.append(found[at], long[ids == i].sum()))})

    totals = stored(docs.select("lang", "text").mapInArrow(sums, "lang string, place long, n long")
                    .groupBy("lang", "place").agg(F.sum("n").alias("n")), "language-histograms")
    common = (totals.filter((F.col("place") == -1) & F.col("lang").isNotNull() & (F.col("n") >= MIN_LANGUAGE_DOCS))
              .orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).select("lang"))
    rows = totals.filter("place >= 0").join(F.broadcast(common), "lang").select("lang", "place", "n").collect()
    if not rows:
        rows = totals.filter("place >= 0").groupBy("place").agg(F.sum("n").alias("n")).select(F.lit(None), "place", "n").collect()
    found: dict[str | None, np.ndarray] = {} if rows else {None: np.zeros(N_CLASSES * (STEPS + 1) + N_COMMON, np.int64)}
    for lang, place, n in rows:
        found.setdefault(lang, np.zeros(N_CLASSES * (STEPS + 1) + N_COMMON, np.int64))[place] = n
    return {lang: _reference(x) for lang, x in found.items()}


def _excess_distance(classes: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance from ``reference`` by what the texts have more of among the sparse classes alone."""
    shares, usual = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), reference / reference.sum()
    sparse = np.maximum(shares, usual)[:, _SPARSE]
    rest = np.maximum(1 - sparse.sum(axis=1, keepdims=True), 0)
    usual = np.append(usual[_SPARSE], usual[~_SPARSE].sum())
    return js_distance(np.hstack([sparse, rest]), usual[None])


def _distances(classes: np.ndarray, common: np.ndarray, langs: list, references: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text's classes and common words that count against it; 0 where it is too short for one."""
    by_class, by_word = np.zeros(len(langs)), np.zeros(len(langs))
    long, wordy = classes.sum(axis=1) >= MIN_CLASS_CHARS, common.sum(axis=1) >= MIN_COMMON_WORDS

    def against(at: np.ndarray, reference: tuple) -> tuple[np.ndarray, np.ndarray]:
        return (np.where(long[at], js_distance(classes[at], reference[0][None]), 0.0),
                np.where(wordy[at], js_distance(common[at], reference[1][None]), 0.0))

    places: dict[str | None, list[int]] = {}
    for i, lang in enumerate(langs):
        places.setdefault(lang if lang in references else None, []).append(i)
    at = np.array(places.pop(None, []), np.int64)
    for lang, own in places.items():
        by_class[own], by_word[own] = against(own, references[lang])
    if len(at):
        best, excess = np.full(len(at), np.inf), np.full(len(at), np.inf)
        for reference in references.values():
            one, other = against(at, reference)
            misfit = np.maximum(one / MAX_CLASS_DISTANCE, other / MAX_WORD_DISTANCE)
            nearer = misfit < best
            best[nearer], by_class[at[nearer]], by_word[at[nearer]] = misfit[nearer], one[nearer], other[nearer]
            excess = np.minimum(excess, np.where(long[at], _excess_distance(classes[at], reference[0]), 0.0))
        by_class[at[best > 1]], by_word[at[best > 1]] = excess[best > 1], 0.0
    return by_class, by_word


def judge(texts: pa.Array, langs: pa.Array, references: dict) -> dict[str, np.ndarray]:
    """The columns of ``REPORT`` for a slice of texts."""
    words = split_words(texts)
    out = counts(words)
    classes, common = histograms(words)
    n = out["n_words"]
    out["class_distance"], out["word_distance"] = _distances(classes, common, langs.to_pylist(), references)
    out["base_failed"] = (n < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    out["kept"] = (~out["base_failed"] & (out["class_distance"] <= MAX_CLASS_DISTANCE)
                   & (out["word_distance"] <= MAX_WORD_DISTANCE))
    return out


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts and distances, and whether it is kept."""
    references = language_references(docs)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = judge(batch.column("text"), batch.column("lang"), references)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    return docs.mapInArrow(report, f"doc_id long, {REPORT}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they are."""
    references = language_references(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(judge(batch.column("text"), batch.column("lang"), references)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality report of the ``documents`` table."""
    return quality_report(read_table(spark, base, "documents"))
