"""URL filters: rules by host and path, and boosted trees on the shape of a URL.

A rule like ``example.net/en/`` fits a host with all its subdomains and paths
that begin with the rule's; the longest rule that fits decides.  Other URLs are
judged by gradient-boosted trees over lexical features, trained from labelled
URLs.  Everything runs as DataFrame expressions and Spark's own trees.

Defined results: a null URL, or one without ``://``, has an empty host and
path, fits no rule and is judged like any other.  Without labels of both kinds
there is nothing to learn from, and what no rule fits is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees are fitted on, chosen by hash from all.
TRAINING_URLS = 20_000
TREES, DEPTH, SEED = 20, 4, 7
#: Labelled URLs that a host suffix needs for its own rate to weigh as much as the overall rate.
PRIOR = 5
FEATURES = ("url_length", "host_length", "path_length", "host_labels", "host_hyphens", "depth", "digit_ratio",
            "entropy", "parameters", "suffix_rate", "suffix_seen")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER),
                             "path": F.regexp_extract(url, _PARTS, 2)})


def fitting_rule(rules: dict[str, str], value: str) -> Column:
    """The longest rule that fits ``host`` and ``path``, or its verdict; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule if value == "rule" else rules[rule]).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    chars = F.split(text, "")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.greatest(F.length(text), F.lit(1))
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda at, c: at - share(c) * F.log2(share(c)))


def with_shape(urls: DataFrame) -> DataFrame:
    """``urls`` (with host and path) and their lexical features, and the host's ``suffix`` of three labels."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "host_labels": count(F.col("host"), "[^.]+"),
        "host_hyphens": count(F.col("host"), "-"), "depth": count(F.col("path"), "/[^/]"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "entropy": _entropy(F.col("host")),
        "parameters": count(url, "[?&][^=&#]+="), "suffix": F.substring_index("host", ".", -3)})


class UrlModel:
    """Trees and suffix statistics learned from labelled URLs."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has ``url`` and ``label``: 1 to block, 0 to allow; rows with a null label are ignored."""
        chosen = (labelled.filter("label IS NOT NULL").select("url", F.col("label").cast("double").alias("label"))
                  .orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS))
        rows = with_shape(with_parts(chosen)).cache()
        n, blocked = rows.agg(F.count("*"), F.sum("label")).first()
        self.trees = None
        if blocked and blocked < n:
            self.rate = blocked / n
            # At most a row for each training URL.
            self.suffixes = rows.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).select(
                "suffix", F.log1p("n").alias("suffix_seen"),
                ((F.col("blocked") + PRIOR * self.rate) / (F.col("n") + PRIOR)).alias("suffix_rate"))
            self.trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(self._features(rows))
        rows.unpersist()

    def _features(self, urls: DataFrame) -> DataFrame:
        known = urls.join(F.broadcast(self.suffixes), "suffix", "left").fillna({"suffix_rate": self.rate, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``page_id``, ``url``, ``host``, ``path``) with ``blocked``."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(False))
        return self.trees.transform(self._features(with_shape(urls))).select(*urls.columns, (F.col("prediction") == 1).alias("blocked"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(``page_id``, ``host``, ``path``, ``rule``, ``verdict``) for every page.

    ``rules`` maps hosts with paths to ``allow`` or ``block``.
    """
    judged = UrlModel(labelled).judge(with_parts(pages.select("page_id", "url")))
    own = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", fitting_rule(rules, "rule").alias("rule"),
                         F.coalesce(fitting_rule(rules, "verdict"), own).alias("verdict"))
