"""Secret scans: known credential shapes, and random-looking strings by entropy.

Known shapes are found by pattern.  Any other run of key-like characters is
scanned with a sliding window whose Shannon entropy is kept up to date from
the counts of the characters that enter and leave; a run is reported when a
window reaches the limit of its character class and no allow-list pattern
covers the run.  All of it is DataFrame expressions: no shuffle, no Python.

Defined results: a null or empty text has no spans.  Spans count code points,
end exclusive.  Other columns pass through untouched, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
RUN = "[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Letters of one case mixed with digits, between separators; not one or two words with numbers around them.
MIXED_DIGITS = "|".join(
    f"(?<![A-Za-z0-9])(?!(?:[0-9]*+{x}{{3,}}+){{1,2}}+[0-9]*+(?![A-Za-z0-9]))(?!{x}++(?![0-9]))(?=[0-9]*+{x})(?:[0-9]|{x}){{20,}}+(?![A-Za-z0-9])"
    for x in ("[a-z]", "[A-Z]"))
#: Letters of both cases, between separators; not words that each start with capitals.
SHORT_WORDS = "s|An|As|At|By|Do|Id|If|In|Is|It|My|No|Of|On|Or|To|Up"
MIXED_CASES = (f"(?<![A-Za-z0-9])(?![a-z]*+(?:[A-Z]++(?:[a-z]{{2,}}+|[a-z](?<={SHORT_WORDS})))*+[A-Z]*+(?![A-Za-z0-9]))"
               "[A-Za-z]{20,}+(?![A-Za-z0-9])")
#: Entropy limits in bits per character, by the characters a run is made of.  The fewer characters an
#: alphabet has, the lower the entropy of a random key; 99% of those with 20 characters reach the mixed runs' limits.
LIMITS = (("^[0-9+/_=-]+$", 9.0), ("^[0-9A-Fa-f]+$", 3.1), (MIXED_DIGITS, 3.3), (MIXED_CASES, 3.5),
          ("^[A-Za-z+/_=-]+$", 4.05), ("", 3.8))
#: Runs that look random but are not secret: UUIDs, and words or numbers joined by separators.
ALLOWED = (
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^[/_=+-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([/_=+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[/_=+-]*$",
)
REDACTED = "[secret]"


def _places(pieces: Column, found: Column, kind: str) -> Column:
    """Start and end of each match, from the texts between matches and the matches."""
    start = lambda at, pair: at["end"] + F.length(pair["pieces"])
    span = lambda at, pair: F.struct(
        start(at, pair).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
        (start(at, pair) + F.length(pair["found"])).alias("end"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    none = F.struct(F.lit(0).alias("end"), empty.alias("spans"))
    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("pieces"), found.alias("found"))
    return F.coalesce(F.aggregate(pairs, none, lambda at, pair: F.struct(
        span(at, pair)["end"].alias("end"), F.concat(at["spans"], F.array(span(at, pair))).alias("spans")),
        lambda at: at["spans"]), empty)


def _best_entropy(run: Column) -> Column:
    """The highest entropy of any ``WINDOW`` neighbouring characters of ``run``.

    With counts c in a window of W characters it is log2(W) - sum(c log2 c) / W.
    The sum changes by one term when a character leaves and one when one enters.
    """
    chars = F.split(run, "")
    weight = lambda c: F.when(c > 0, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(0.0)
    count = lambda first, n, x: F.size(F.filter(F.slice(chars, first, n), lambda c: c == x))

    def step(at: Column, i: Column) -> Column:
        leaves = count(F.greatest(i - WINDOW, F.lit(1)), F.lit(WINDOW), F.element_at(chars, F.greatest(i - WINDOW, F.lit(1))))
        enters = count(F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i, F.lit(WINDOW)), F.element_at(chars, i))
        total = (at["total"] - F.when(i > WINDOW, weight(leaves) - weight(leaves - 1)).otherwise(0.0)
                 + weight(enters) - weight(enters - 1))
        return F.struct(total.alias("total"), F.when(i >= WINDOW, F.least(at["least"], total)).otherwise(at["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    return math.log2(WINDOW) - F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step, lambda at: at["least"]) / WINDOW


def _is_random(run: Column) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | run.rlike(pattern)
    return F.when(allowed, False).otherwise(_best_entropy(run) >= limit)


def _outside(span: Column, run: Column, known: Column) -> Column:
    """The parts of a run, with their text, that lie outside the ``known`` spans and are long enough for a window."""
    part = lambda start, end: F.struct(start.alias("start"), span["rank"].alias("rank"), end.alias("end"),
                                       F.substring(run, start - span["start"] + 1, end - start).alias("run"))
    inside = F.array_sort(F.filter(known, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"])))
    none = F.struct(span["start"].alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,run:string>>").alias("parts"))
    return F.aggregate(inside, none, lambda at, x: F.struct(
        F.greatest(at["at"], x["end"]).alias("at"),
        F.when(x["start"] - at["at"] >= WINDOW, F.concat(at["parts"], F.array(part(at["at"], x["start"])))).otherwise(at["parts"]).alias("parts")),
        lambda at: F.when(span["end"] - at["at"] >= WINDOW, F.concat(at["parts"], F.array(part(at["at"], span["end"])))).otherwise(at["parts"]))


def with_secrets(docs: DataFrame, out: str = "spans") -> DataFrame:
    """``docs`` with a column ``out``: its secrets as (start, rank, end), sorted.

    ``rank`` is the kind's place in ``KINDS``.  Where a run holds a known shape,
    only what lies outside that is judged by its entropy.
    """
    # One pattern sees every text.  A key or hex string is such a run too, and an
    # assignment has a colon or an equals sign, so the others see few texts.
    text = F.col("text")
    everything = lambda pattern, group=0: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    runs = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row", "text", everything(RUN).alias("entropy_found"))
    has_run, has_mark = F.size("entropy_found") > 0, text.contains(":") | text.contains("=")
    found = runs.select(
        "*", F.when(has_mark, everything(ASSIGN)).alias("assign_found"),
        F.when(has_run, everything(ACCESS)).alias("access_found"), F.when(has_run, everything(HEX)).alias("hex_found"))
    shapes = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": RUN}
    parts = found.select("*", *[F.when(F.size(f"{k}_found") > 0, F.split(text, p, -1)).alias(f"{k}_pieces")
                                for k, p in shapes.items()],
                         F.when(F.size("assign_found") > 0, everything(ASSIGN, 2)).alias("values"))
    places = parts.select(
        "row", "values", "entropy_found",
        *[_places(F.col(f"{k}_pieces"), F.col(f"{k}_found"), k).alias(k) for k in KINDS])
    known = F.concat(
        F.filter("assign", lambda _, i: F.length(F.get("values", i)) >= ASSIGN_VALUE_CHARS), "access", "hex")
    parts = F.flatten(F.transform("entropy", lambda x, i: _outside(x, F.get("entropy_found", i), F.col("known"))))
    random = F.transform(F.filter("parts", lambda x: _is_random(x["run"])), lambda x: x.dropFields("run"))
    return (places.select("row", "entropy", "entropy_found", known.alias("known")).select("row", "known", parts.alias("parts"))
            .select("row", F.array_sort(F.concat("known", random)).alias("found"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != out], F.col("found").alias(out)))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; overlapping spans become one."""
    found = with_secrets(docs.select(F.struct("*").alias("row"), "text"), "spans")
    text = F.col("text")
    cut = lambda at, x: F.struct(
        F.when(x["start"] < at["end"], at["text"]).otherwise(
            F.concat(at["text"], F.substring(text, at["end"] + 1, x["start"] - at["end"]), F.lit(REDACTED))).alias("text"),
        F.greatest(at["end"], x["end"]).alias("end"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    clean = F.aggregate("spans", start, cut, lambda at: F.concat(at["text"], F.substring(text, at["end"] + 1, F.length(text))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each known shape, a digest of those, and all spans."""
    docs = with_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["rank"] < KINDS.index("entropy"))
    return docs.select("doc_id", number("assign"), number("access"), number("hex"),
                       F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
