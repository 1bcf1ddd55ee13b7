"""A training corpus from raw documents: filter, deduplicate and pack.

Each stage takes the session, the documents its predecessor kept and the folder of
tables. All stages but the last return the columns of ``documents``. Between stages the
rows are written as Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language, packing, quality
from eventide.llm.exact_duplicates import drop_exact_duplicates
from eventide.llm.frames import labelled_sample, shared_folder
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.queries import QUALITY_SAMPLE, THRESHOLD, vocabulary
from eventide.sources.tables import read_table

#: A document stays when its likeliest language has at least this probability.
LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the table of documents teaches.

    Texts that are NULL or have no letter go, and so do texts without a clear language.
    If no document names its language, every text with a letter stays.
    """
    model = language.fit_languages(read_table(spark, tables_dir, "documents"))
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.language(docs, model, F.col("text"))["score"] >= LANGUAGE_SCORE)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours speak for good quality."""
    raw, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(labelled_sample(raw, labels, "quality", QUALITY_SAMPLE))
    return docs.where(quality.quality(docs, model, F.col("text")) >= THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of every group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of every near-duplicate group (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's pieces go in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_language),
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    Each stage's rows stay in a new folder below the session's shared folder.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
