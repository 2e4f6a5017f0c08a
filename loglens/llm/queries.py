"""Queries over the document tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    language,
    leaks,
    likelihood,
    line_runs,
    pieces,
    pseudonyms,
    secrets,
    shingles,
    suffixes,
    vectors,
    vocabulary,
)

#: Session setting with the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.loglens.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    trees = language.learn_trees(docs.filter(_fold(5) != 0))
    return docs.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        language.identify_language(F.col("text"), trees).alias("guess"),
    ).select("doc_id", "held_out", "guess.lang_pred", "guess.score", "guess.bits_per_byte")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of pseudonyms, from the session's settings.

    Without that setting a random key is made once per process; its pseudonyms
    are linked with each other, but not with those of other runs.
    """
    given = spark.conf.get(PSEUDONYM_KEY, None)
    return given.encode() if given else _random_key()


@functools.cache
def _random_key() -> bytes:
    return os.urandom(32)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and other random-looking strings in every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("found")).select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", "found.base_sha256", "found.spans", "found.n_entropy"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by linked pseudonyms."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymize(F.col("text"), pseudonym_key(spark)).alias("new")).select(
        "doc_id", "new.*"
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled subword pieces, and whether they decode to the same text."""
    docs = _table(spark, folder, "documents")
    known = vocabulary.read_vocabulary()
    encoded = docs.select("doc_id", "text", pieces.encode_sampled(F.col("text"), F.col("doc_id"), known).alias("pieces"))
    return encoded.select(
        "doc_id",
        "pieces",
        F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
        pieces.decode(F.col("pieces"), known).eqNullSafe(F.col("text")).alias("lossless"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of nearly equal embeddings with the same label."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    found = leaks.find_leaks(F.col("text"), _table(spark, folder, "benchmark"))
    docs = _table(spark, folder, "documents").select("doc_id", F.explode(found).alias("leak"))
    return docs.select("doc_id", F.col("leak.item").alias("item_id"), "leak.edits")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document, learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    known = vocabulary.read_vocabulary()
    scores = likelihood.score_documents(docs, docs.filter(_fold(10) != 0), known)
    return scores.select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose word shingles overlap by three quarters."""
    return shingles.near_duplicates(_table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of the rest."""
    found = suffixes.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document stand in many others, and the hash of the rest."""
    found = line_runs.drop_repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
