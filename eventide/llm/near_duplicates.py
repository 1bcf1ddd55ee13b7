"""Near-duplicate texts: MinHash with tensored banding, confirmed on full shingle sets.

1. Every text becomes a set of word shingles (see ``shingles``). Texts with equal
   sets are one class; only classes are compared from here on.
2. Two collections of short MinHash keys are computed for each class. A table key
   is a pair of keys, one from each collection, so ``n`` keys a side give ``n * n``
   tables from ``2 * n`` short keys. Keys that no other class has can't collide and
   are dropped before pairs are formed.
3. Classes that meet in a table belong to one family. All similar pairs lie within
   families, so each family's sets are compared in full, in blocks of bounded size.
4. Confirmed links join classes to components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.components import components
from eventide.llm.frames import checkpointed, whole_row
from eventide.llm.shingles import column_sets, min_hashes, mix
from eventide.llm.signature_trees import similar_groups

WORDS = 5
SIMILARITY = 0.8
#: MinHash values in one short key, and how often a pair right at the threshold may meet in no table.
KEY_HASHES = 3
MISS_RATE = 1e-4
#: Shingles in one block of a family; a larger set is a block of its own.
BLOCK_SHINGLES = 500_000


def keys_a_side(similarity: float) -> int:
    """How many short keys each collection needs.

    A pair with this similarity agrees in one short key with probability
    ``similarity ** KEY_HASHES``. It must agree in at least one key of either side.
    """
    agree = min(similarity**KEY_HASHES, 1 - 1e-12)
    return max(1, math.ceil(math.log(MISS_RATE / 2) / math.log(1 - agree)))


def set_digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signature(text: Column, words: int, similarity: float) -> Column:
    """A struct of a text's set ``digest`` (NULL if empty), ``n_shingles`` and its short MinHash ``keys``.

    Keys of the first collection are even, those of the second are odd.
    """
    sides = 2 * keys_a_side(similarity)
    random = np.random.default_rng(17)
    multipliers = random.integers(0, 2**63, sides * KEY_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = random.integers(0, 2**63, sides, dtype=np.uint64)
    side = (np.arange(sides) % 2).astype(np.uint64)

    @F.arrow_udf("struct<digest: binary, n_shingles: bigint, keys: array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            digests, sizes, ends, keys = [], [], [0], []
            for shingles in column_sets(column, words):
                digests.append(set_digest(shingles))
                sizes.append(len(shingles))
                if len(shingles):
                    least = min_hashes(shingles, multipliers).astype(np.uint64).reshape(sides, KEY_HASHES)
                    folded = salts
                    for k in range(KEY_HASHES):
                        folded = mix(folded ^ least[:, k])
                    keys.append((folded & ~np.uint64(1)) | side)
                ends.append(ends[-1] + (sides if len(shingles) else 0))
            flat = np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                ["digest", "n_shingles", "keys"],
            )

    return sign(text)


def families(classes: DataFrame) -> DataFrame:
    """Classes that meet in a table, directly or through others: columns ``node`` and ``root``."""
    keys = classes.select("digest", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    left = keys.join(shared, "key").groupBy("digest").agg(F.collect_list("key").alias("keys"))
    tables = left.select(
        "digest",
        F.explode(
            F.expr(
                "flatten(transform(filter(keys, a -> a % 2 = 0),"
                " a -> transform(filter(keys, b -> b % 2 != 0), b -> xxhash64(a, b))))"
            )
        ).alias("table_key"),
    )
    tables = checkpointed(tables)
    first = tables.groupBy("table_key").agg(F.min("digest").alias("first"))
    return components(tables.join(first, "table_key").select(F.col("digest").alias("a"), F.col("first").alias("b")))


def family_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """Which blocks of a family each class is compared in.

    ``members`` has ``id``, ``digest``, ``n_shingles`` and ``root``. A family in set-size
    order is cut into blocks, and every two blocks whose set sizes allow a link
    make one comparison, named by ``low`` and ``high``. Most families are one block.
    """
    by_size = Window.partitionBy("root").orderBy("n_shingles", "digest").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_shingles").over(by_size), F.lit(0))
    placed = members.withColumn("block", F.floor(before / BLOCK_SHINGLES))
    blocks = placed.groupBy("root", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low = blocks.select("root", F.col("block").alias("low"), "most")
    high = blocks.select("root", F.col("block").alias("high"), "least")
    pairs = low.join(high, "root").where(
        (F.col("low") == F.col("high")) | (F.col("low") < F.col("high")) & (F.col("most") >= similarity * F.col("least"))
    )
    sides = pairs.select("root", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return placed.join(sides, ["root", "block"]).select("id", "digest", "root", "low", "high")


def similar_classes(docs: DataFrame, classes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Confirmed links (columns ``a`` and ``b``) between the set digests of ``classes``.

    ``docs`` has ``id`` and ``text``. One text of every class in a family is read
    again by its id, and goes to the family's comparisons.
    """
    exact = Fraction(str(similarity))
    rooted = families(classes).select(F.col("node").alias("digest"), "root")
    wanted = family_blocks(classes.drop("keys").join(rooted, "digest"), similarity)
    wanted = wanted.withColumnRenamed("id", "class_id")
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("class_id")))
    order = ["root", "low", "high"]
    texts = texts.select(*order, "digest", "text").repartition(*order).sortWithinPartitions(*order)

    def link(digests: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        label = similar_groups(sets, exact).tolist()
        pairs = [(digests[i], digests[first]) for i, first in enumerate(label) if i != first]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digests, sets = None, [], []
        for batch in batches:
            *key, digest, text = batch.columns
            keys = zip(*(column.to_pylist() for column in key), strict=True)
            for key, digest, shingles in zip(keys, digest.to_pylist(), column_sets(text, words), strict=True):
                if key != now:
                    yield link(digests, sets)
                    now, digests, sets = key, [], []
                if set_digest(shingles) == digest:  # else another text with the same id
                    digests.append(digest)
                    sets.append(shingles)
        yield link(digests, sets)

    return texts.mapInArrow(compare, "a binary, b binary")


def near_duplicates(
    docs: DataFrame,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document.

    Two texts are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``; links connect groups. Returns one row per
    document: ``id``, ``n_shingles``, ``digest`` (of its set), ``group_digest`` and
    ``component_id``, the smallest id of the group. A text without words has the
    digest NULL and is a group of its own. Rows that repeat an id stay separate rows,
    and a NULL id is the smallest only of a group without other ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = texts.select("id", signature(F.col("text"), words, similarity).alias("s")).select("id", "s.*")
    signed = checkpointed(signed)
    classes = signed.where(F.col("digest").isNotNull()).groupBy("digest")
    classes = checkpointed(
        classes.agg(F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles"), F.min("id").alias("id"))
    )
    linked = components(similar_classes(texts, classes, words, similarity))
    groups = classes.join(linked, F.col("digest") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "digest").alias("group_digest"), "id"
    )
    least = groups.groupBy("group_digest").agg(F.min("id").alias("component_id"))
    groups = groups.drop("id").join(least, "group_digest")
    return signed.join(groups, "digest", "left").select(
        "id",
        "n_shingles",
        "digest",
        "group_digest",
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all its columns.

    Texts without words are all kept. Of rows that repeat the kept id and text, one stays.
    """
    marked = near_duplicates(docs, words, similarity, id_col, text_col)
    firsts = marked.where(F.col("digest").isNotNull() & F.col("id").eqNullSafe(F.col("component_id")))
    keepers = firsts.groupBy("group_digest").agg(F.min("digest").alias("digest"), F.min("id").alias("kept_id"))
    keepers = keepers.select("digest", "kept_id")

    @F.arrow_udf("binary")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([set_digest(shingles) for shingles in column_sets(column, words)], pa.binary())

    worded = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(worded).select(
        whole_row(docs).alias("row"), F.col(id_col).alias("id"), digest(text_col).alias("set_digest")
    )
    same = (F.col("set_digest") == F.col("digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    repeat = F.row_number().over(Window.partitionBy("set_digest", "id").orderBy("id"))
    found = rows.join(keepers, same).withColumn("repeat", repeat).where("repeat = 1")
    return found.select("row.*").union(docs.where(~worded))
