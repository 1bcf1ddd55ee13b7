"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet`` and
``labels.parquet``, and returns one row per document (``packed_sequences``: per piece).
Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on every machine, unless the caller names another one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import alignment, byte_pairs, language, packing, quality, toxicity
from eventide.llm.exact_duplicates import exact_duplicates
from eventide.llm.frames import labelled_sample
from eventide.llm.jaccard_join import jaccard_groups
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.shards import with_shards
from eventide.llm.token_counts import counted_documents
from eventide.sources.tables import read_table

#: A document is predicted to have label 1 from this score on.
THRESHOLD = 0.3
#: Labelled documents that the quality and toxicity models learn from.
QUALITY_SAMPLE = 4000
TOXICITY_SAMPLE = 20_000
CONTEXT_TOKENS = 512
SHARDS = 16


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", QUALITY_SAMPLE, fold(5) != 0))
    return _scored(docs, fold(5) == 0, quality.quality(docs, model, F.col("text")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE, fold(4) != 2))
    return _scored(docs, fold(4) == 2, toxicity.toxicity(docs, model, F.col("text")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on three-word shingles."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    path = vocabulary("byte_bpe_50k.json", tokenizer_dir)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", n_bytes.alias("n_bytes"), "text")
    counted = counted_documents(docs, path).select("row.*", "n_tokens")
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards with equal numbers of documents, alike in source, language and length."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return with_shards(docs, ["source", "lang", "size"], SHARDS).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    path = vocabulary("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, of which the one with the largest id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest language of each document; a quarter of the documents is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(fold(4) != 2))
    found = docs.select(
        "doc_id", (fold(4) == 2).alias("held_out"), language.language(docs, model, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def byte_pair_round_trips(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of each document's token ids and of the bytes decoded from them."""
    path = vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", byte_pairs.round_trip(F.col("text"), path).alias("trip")).select("doc_id", "trip.*")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document alike, and how usual their links are."""
    ranks, model = vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir), vocabulary("piece_bpe_32k.model", tokenizer_dir)
    return alignment.aligned_documents(read_table(spark, tables_dir, "documents"), ranks, model)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 on five-word shingles, with no link missed."""
    found = jaccard_groups(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
