"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.llm.decontamination import without_benchmark
from cityflow.llm.near_duplicates import without_near_duplicates
from cityflow.llm.packing import packed_pieces, read_tokenizer
from cityflow.llm.quality import quality_verdicts
from cityflow.llm.secrets import redact_secrets
from cityflow.llm.stored import stored
from cityflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    verdict = "_quality_verdict"
    return quality_verdicts(docs, verdict_column=verdict).where(f"{verdict}.kept").drop(verdict)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    return packed_pieces(docs, read_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret scan", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
