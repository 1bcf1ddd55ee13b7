"""Exact duplicates by content sort.

Texts are equal when they are identical after A-Z became a-z. Sampled splitters
deal the rows into ranges of the text order, each range is sorted with spilling
to disk, and a row is compared in full with its neighbours. The splitters are
taken from the texts' heads and a checksum, which equal texts share, so they stay
small however long the texts are.

A text that many rows share would fill one range. Its rows are therefore dealt
into slices, each slice is compared like any other text, and the slices' results
are joined with totals that were aggregated before any shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.frames import checkpointed, whole_row

HEAD_CHARS = 32
#: A text is dealt into slices when more than this share of all rows may hold it. At most 1 / share texts are.
HOT_SHARE = 0.005
SLICES = 64
#: Totals of sliced texts are broadcast up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 10_000


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; NULL is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _compared(docs: DataFrame, keep: str, id_col: str, text_col: str, hot_share: float) -> DataFrame:
    """Every row as ``row``, with its ``id``, ``sha``, ``keep_id``, ``group_size`` and ``kept``."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    # Lower case in all alphabets is coarser than the normal form: equal texts get equal heads and checksums.
    lowered = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(
        whole_row(docs).alias("row"),
        F.col(id_col).alias("id"),
        F.substring(lowered, 1, HEAD_CHARS).alias("head"),
        F.xxhash64(lowered).alias("checksum"),
    )
    text = normalised(F.col("row").getField(text_col))
    best = F.min if keep == "smallest" else F.max
    counts = rows.groupBy("checksum").agg(F.count("*").alias("n"))
    hot = [r["checksum"] for r in counts.where(F.col("n") > max(1, hot_share * docs.count())).collect()]
    in_slices = F.col("checksum").isin(hot) if hot else F.lit(False)

    # The ranges' columns all take part in the comparison, so equal rows need no second shuffle to meet.
    ranges = ["head", "checksum"]
    if hot:
        slices = F.when(in_slices, F.pmod(F.xxhash64("id"), F.lit(SLICES))).otherwise(F.lit(0))
        rows, ranges = rows.withColumn("slice", slices), [*ranges, "slice"]
    ranged = rows.repartitionByRange(*ranges)
    same = Window.partitionBy(*ranges, "content")
    first = same.orderBy(F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id"))
    compared = ranged.withColumn("content", text).select(
        "row",
        "id",
        "checksum",
        F.sha2("content", 256).alias("sha"),
        F.row_number().over(first).alias("place"),
        F.first("id").over(first).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    if hot:
        totals = rows.where(in_slices).groupBy(text.alias("hot_content")).agg(
            best("id").alias("hot_id"), F.count("*").alias("hot_size")
        )
        totals = checkpointed(totals.select(F.sha2("hot_content", 256).alias("hot_sha"), "hot_id", "hot_size"))
        if totals.count() <= BROADCAST_ROWS:
            totals = F.broadcast(totals)
        compared = compared.join(totals, F.when(in_slices, F.col("sha")) == F.col("hot_sha"), "left").withColumns(
            {
                "keep_id": F.when(F.col("hot_sha").isNull(), F.col("keep_id")).otherwise(F.col("hot_id")),
                "group_size": F.coalesce("hot_size", "group_size"),
            }
        )
    kept = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return compared.select("row", "id", "sha", "keep_id", "group_size", kept.alias("kept"))


def exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """For every document, the group of equal texts it belongs to.

    Returns one row per document: ``id``, ``keep_id`` (the smallest or largest id
    of the group), ``group_size``, ``kept`` (true for exactly one row of each group)
    and ``text_sha256`` of the normalised text. NULL ids rank after all others.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    compared = _compared(docs, keep, "id", "text", hot_share)
    return compared.select("id", "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """One row of every group of equal texts, with all its columns; repeated rows leave one."""
    return _compared(docs, keep, id_col, text_col, hot_share).where("kept").select("row.*")
