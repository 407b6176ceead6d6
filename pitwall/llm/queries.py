"""The corpus operators with production settings over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet`` and covers every row and every whole text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.codes import compressed
from pitwall.llm.exact import exact_duplicates
from pitwall.llm.language import predicted_languages
from pitwall.llm.near import near_duplicates
from pitwall.llm.packing import packed
from pitwall.llm.passages import passage_digests, without_repeated_passages
from pitwall.llm.pieces import default_folder, round_trip
from pitwall.llm.quality import judged_quality
from pitwall.llm.secrets import secret_spans
from pitwall.llm.shared import staged
from pitwall.llm.token_counts import token_counts
from pitwall.llm.warc import archived
from pitwall.llm.whitening import whitened


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the weighed rules keep it."""
    return judged_quality(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles."""
    return near_duplicates(documents(spark, folder), words_each=2)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets in every document."""
    return secret_spans(documents(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return round_trip(documents(spark, folder), f"{default_folder()}/piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return predicted_languages(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts(documents(spark, folder), f"{default_folder()}/byte_bpe_50k.json")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive and read back from it."""
    return archived(spark.read.parquet(f"{folder}/pages.parquet"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return passage_digests(without_repeated_passages(documents(spark, folder)))


def sequence_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packed(documents(spark, folder), f"{default_folder()}/word_bpe_49k.json")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector and whitening component, numbered from 1 by falling variance."""
    found = whitened(embeddings(spark, folder))
    return found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("found.whitened").alias("whitened"),
        F.col("found.explained").alias("explained"), "identity_error")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector with its error, and the error of all vectors that share its label."""
    found, books = compressed(embeddings(spark, folder).select("vec_id", "label", "embedding"))
    coded = staged(found, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("shared_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    books_sha256 = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("shared_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books_sha256).alias("codebooks_sha256"))
