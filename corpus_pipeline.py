"""A text corpus made ready for training: language, duplicates, leaks, personal data, pieces.

Each stage takes (spark, docs, folder), where ``docs`` is the Parquet output of
the one before it and ``folder`` holds the other tables, and returns the
documents it keeps.  The last returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import language, leaks, pieces, pseudonyms, shingles, vocabulary
from loglens.llm.components import kept
from loglens.llm.queries import pseudonym_key

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the labelled languages, and write the language found to ``lang``.

    Texts without letters go, and so do those that no language predicts.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = language.learn_trees(docs.filter(~held_out))
    told = kept(docs.select(*COLUMNS, language.identify_language(F.col("text"), trees).alias("told")))
    limit = language.unlike_limit(told.filter(held_out))
    known = told.filter((F.col("told.lang_pred") != language.UNDETERMINED) & (F.col("told.word_bits") <= limit))
    return known.withColumn("lang", F.col("told.lang_pred")).select(*COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = shingles.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*COLUMNS)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    found = leaks.find_leaks(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.withColumn("found", found).filter(F.size("found") == 0).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms that stay linked across documents."""
    new = docs.withColumn("new", pseudonyms.pseudonymize(F.col("text"), pseudonym_key(spark)))
    return new.withColumn("text", F.col("new.text")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled piece ids of every document."""
    known = vocabulary.read_vocabulary()
    return docs.select("doc_id", pieces.encode_sampled(F.col("text"), F.col("doc_id"), known).alias("pieces"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("benchmark leaks", without_leaks),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over ``documents`` of ``folder``, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, folder))
    return docs
