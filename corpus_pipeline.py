"""From a raw corpus to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its decisions take effect:
poor documents go, one of each group of exact and of near copies stays, secrets are masked,
and what is left is packed.  Between stages the documents are written as Parquet, so a
stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.exact import exact_duplicates
from pitwall.llm.near import near_duplicates
from pitwall.llm.packing import packed
from pitwall.llm.pieces import default_folder
from pitwall.llm.quality import judged_quality
from pitwall.llm.secrets import redacted
from pitwall.llm.shared import staged


def _without_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without those that ``decisions`` (doc_id, kept) reject.

    Rows that share a doc_id are one document and stay if one of them does.  A row without a
    doc_id cannot be named by a decision and stays.
    """
    rejected = decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return _without_rejected(docs, judged_quality(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return _without_rejected(docs, exact_duplicates(docs))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, on five-word shingles."""
    return _without_rejected(docs, near_duplicates(docs))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars brought up to date."""
    masked = redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document, with its place in a sequence of 2048 tokens."""
    return packed(docs, f"{default_folder()}/word_bpe_49k.json", with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("secrets", documents_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
