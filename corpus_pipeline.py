"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), with ``docs`` as the stage before
left them, and all but the last return the columns of ``documents``.
``run`` writes every stage's result to the shared folder and reads it again,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statura.llm.exact_dedup import drop_exact_duplicates
from statura.llm.langid import keep_known_languages
from statura.llm.packing import packed_documents
from statura.llm.secret_scan import redact_secrets
from statura.llm.simhash import drop_near_duplicates
from statura.sources.tables import read_table
from statura.sources.workdir import staged


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return keep_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, max_bits=3)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
