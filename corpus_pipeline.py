"""Prepare a document corpus for training: judge, deduplicate, redact, pack.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; all but the
last return the columns of ``docs``.  Between stages the documents are written
as Parquet and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.packing import pack_documents
from accesslens.llm.quality import keep_good
from accesslens.llm.repeated_passages import without_repeats
from accesslens.llm.secret_scan import redact_secrets
from accesslens.llm.similar_documents import one_of_each
from accesslens.llm.storage import stored
from accesslens.llm.tokens import tokenizer_json
from accesslens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return without_repeats(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
