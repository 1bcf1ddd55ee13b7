"""All pairs of texts whose word shingles are similar, found with signature trees.

No similar pair is missed:

1. Every text becomes a set of word shingles (see ``shingles``). Texts with equal sets are
   one class. Two similar sets share one of their first shingles, if all sets are put in the
   same order and enough of them are taken. Shingles that many texts hold come last in that order,
   so common passages bring few texts together.
2. Classes are the leaves of trees. A leaf has its size and a bitmap of its shingles. Classes that
   share their first common shingle and may be similar to the least of them hang below one node,
   with the OR of their bitmaps and the range of their sizes.
3. For every shingle that several nodes share, a tree over them is compared with itself (see
   ``signature_trees``). Nodes that can hold similar sets join to a family.
4. The full sets of each family are compared in the same way, now with exact overlaps.

Groups of any size are cut into blocks, each compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.frames import checkpointed, stored
from eventide.llm.near_duplicates import set_digest
from eventide.llm.shingles import column_sets
from eventide.llm.signature_trees import Nodes, groups, similar_groups

WORDS = 5
SIMILARITY = 0.8
#: Shingles are counted in so many buckets. One counts as frequent from this multiple of the mean on.
BUCKETS = 1 << 20
FREQUENT = 4
#: Words of 64 bits in the bitmap of a set with up to ``32 * BITMAP_WORDS`` shingles; larger sets have 4, 16, ... times as many.
BITMAP_WORDS = 32
#: Nodes, and shingles of full sets, in one block of a comparison.
BLOCK_NODES = 20_000
BLOCK_SHINGLES = 500_000


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each bucket of shingles, 0 if it is as full as most, and higher the fuller it is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for shingles in column_sets(batch.column(0), words):
                np.add.at(counts, (shingles % np.uint64(BUCKETS)).astype(np.int64), 1)  # distinct within a text
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    totals = checkpointed(counted.groupBy("bucket").agg(F.sum("n").alias("n")))
    mean = (totals.agg(F.sum("n")).first()[0] or 0) / BUCKETS
    levels = np.zeros(BUCKETS, np.uint8)
    # At most one bucket in FREQUENT can hold that multiple of the mean.
    for row in totals.where(F.col("n") > max(1, FREQUENT * mean)).collect():
        levels[row["bucket"]] = 1 + int(np.log2(row["n"] / mean))
    return levels


def bitmap_words(n_shingles: int) -> int:
    words = BITMAP_WORDS
    while n_shingles > 32 * words:
        words *= 4
    return words


def signature(text: Column, words: int, similarity: Fraction, levels: np.ndarray) -> Column:
    """A struct of a set's ``digest`` (NULL if empty), ``n_shingles``, ``first`` shingles and ``bits``."""

    @F.arrow_udf("struct<digest: binary, n_shingles: bigint, first: array<bigint>, bits: array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            digests, sizes, firsts, maps = [], [], [], []
            for shingles in column_sets(column, words):
                n = len(shingles)
                digests.append(set_digest(shingles))
                sizes.append(n)
                level = levels[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
                needed = n + 1 + -n * similarity.numerator // similarity.denominator if n else 0
                firsts.append(shingles[np.argsort(level, kind="stable")[:needed]].view(np.int64))
                flags = np.zeros(64 * bitmap_words(n), bool)
                flags[(shingles >> np.uint64(32)) % np.uint64(len(flags))] = True
                maps.append(np.packbits(flags).view(np.int64))
            ends = np.cumsum([0] + [len(first) for first in firsts])
            spans = np.cumsum([0] + [len(bits) for bits in maps])
            none = [np.zeros(0, np.int64)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts + none))),
                    pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.array(np.concatenate(maps + none))),
                ],
                ["digest", "n_shingles", "first", "bits"],
            )

    return sign(text)


def tree_nodes(members: DataFrame, classes: DataFrame, similarity: Fraction) -> tuple[DataFrame, DataFrame]:
    """Which ``node`` each class with a common shingle hangs below, and the nodes themselves.

    ``members`` has ``token`` and ``class``, one row for each common shingle of a class. The bitmap of a
    node with several large sets is NULL, which stands for one with all bits.
    """
    own = members.groupBy("class").agg(F.min("token").alias("token")).join(classes, "class")
    spare = F.col("n_shingles") - F.aggregate("bits", F.lit(0).cast("bigint"), lambda n, x: n + F.bit_count(x))
    own = stored(own.select("token", "class", "n_shingles", "bits", spare.alias("spare")))
    heads = own.groupBy("token").agg(F.min(F.struct("class", "n_shingles", "bits", "spare")).alias("head"))
    both = F.zip_with("bits", "head.bits", lambda a, b: F.coalesce(F.bit_count(a.bitwiseAND(b)), F.lit(0)))
    most = F.aggregate(both, F.lit(0).cast("bigint"), lambda n, x: n + x) + F.least("spare", "head.spare")
    most = F.least(most, "n_shingles", "head.n_shingles")
    share, whole = similarity.numerator, similarity.denominator
    alike = (share + whole) * most >= share * (F.col("n_shingles") + F.col("head.n_shingles"))
    # Large sets stay nodes of their own, since together they would fill any bitmap.
    alike &= F.greatest("n_shingles", "head.n_shingles") <= 32 * BITMAP_WORDS
    placed = own.join(heads, "token").withColumn("node", F.when(alike, F.col("head.class")).otherwise(F.col("class")))
    placed = stored(placed.select("class", "node", "n_shingles", "spare", "bits"))
    combined = F.array(*(F.bit_or(F.get("bits", F.lit(i))) for i in range(BITMAP_WORDS)))
    nodes = placed.groupBy("node").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("spare").alias("spare"),
        F.when(F.count("*") == 1, F.first("bits")).when(F.max(F.size("bits")) == BITMAP_WORDS, combined).alias("bits"),
    )
    return placed.select("class", "node"), nodes


def may_meet(table: pa.Table, similarity: Fraction) -> np.ndarray:
    """For each node of a table sorted by ``smallest``, the first node of its group (see ``signature_trees``).

    Bitmaps of one width are compared at a time. Wider ones are folded for sets at the edge.
    """
    smallest, largest, spare = (table[name].to_numpy() for name in ("smallest", "largest", "spare"))
    bits = [None if row is None else np.array(row, np.int64).view(np.uint64) for row in table["bits"].to_pylist()]
    label = np.arange(len(bits))
    for words in sorted({bitmap_words(n) for n in largest.tolist()}):
        # All sets that belong to this width, and larger ones that can be similar to one of them.
        low = 0 if words == BITMAP_WORDS else 8 * words
        reach = smallest * similarity.numerator <= 32 * words * similarity.denominator
        near = np.flatnonzero((largest > low) & reach)
        if len(near) < 2:
            continue
        maps, extra = np.full((len(near), words), 2**64 - 1, np.uint64), spare[near].copy()
        for row, node in enumerate(near.tolist()):
            own = bits[node]
            if own is not None and len(own) >= words:
                maps[row] = np.bitwise_or.reduce(own.reshape(-1, words), axis=0)
                # Folding hides as many elements as it takes bits.
                extra[row] += int(np.bitwise_count(own).sum()) - int(np.bitwise_count(maps[row]).sum())
        found = groups(Nodes(smallest[near], largest[near], extra, maps), similarity)
        for a, b in zip(near.tolist(), near[found].tolist(), strict=True):
            if label[a] != label[b]:
                low_label, high_label = sorted((label[a], label[b]))
                label[label == high_label] = low_label
    return label


def in_blocks(rows: DataFrame, group: str, item: str, limit: int) -> DataFrame:
    """Every row once for each comparison of its group that it takes part in, named by ``low`` and ``high``.

    A group is dealt to blocks of about ``limit`` rows, and any two blocks make one comparison. Most
    groups are one block.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / limit).alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return dealt.select(*rows.columns, low, high)


def compared(rows: DataFrame, group: str, link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The links between classes (``a`` and ``b``) that ``link`` finds in each comparison, named by ``group``, ``low`` and ``high``."""
    order = [group, "low", "high"]
    rows = rows.repartition(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip(*(batch.column(name).to_pylist() for name in order), strict=True))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if keys[start] != now and held:
                    yield from link(pa.Table.from_batches(held)).to_batches()
                    held = []
                now = keys[start]
                held.append(batch.slice(start, stop - start))
        if held:
            yield from link(pa.Table.from_batches(held)).to_batches()

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _links(names: pa.ChunkedArray, label: np.ndarray) -> pa.Table:
    joined = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": names.take(pa.array(joined)), "b": names.take(pa.array(label[joined]))})


def families(classes: DataFrame, similarity: Fraction) -> DataFrame:
    """Classes that may be similar, directly or through others: ``class`` and ``family``."""
    tokens = classes.select("class", F.explode("first").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    members = stored(tokens.join(shared, "token"))
    placed, nodes = tree_nodes(members, classes.select("class", "n_shingles", "bits"), similarity)
    placed, nodes = stored(placed), stored(nodes)

    meeting = stored(members.join(placed, "class").select("token", "node").distinct())
    # Shingles that the same nodes share need one comparison.
    who = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")]
    once = meeting.groupBy("token").agg(*who).where("n > 1").groupBy("n", "x", "y").agg(F.min("token").alias("token"))
    rows = in_blocks(meeting.join(once.select("token"), "token"), "token", "node", BLOCK_NODES)

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("smallest", "ascending"), ("node", "ascending")])
        return _links(table["node"], may_meet(table, similarity))

    joined = components(compared(rows.join(nodes, "node"), "token", link))
    found = placed.join(joined, "node", "left")
    found = stored(found.select("class", F.coalesce("root", "node").alias("family")))
    several = found.groupBy("family").agg(F.count("*").alias("n")).where("n > 1").select("family")
    return found.join(several, "family")


def similar_classes(docs: DataFrame, classes: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Links between classes of similar sets that join all of a group (columns ``a`` and ``b``).

    ``docs`` has ``id`` and ``text``. One text of every class in a family is read again by its id.

    A large family is dealt to blocks twice. Copies of one text are one group after that,
    whatever their number. Only what isn't in the family's largest group then meets all its blocks.
    """
    known = classes.select("class", "digest", "n_shingles", F.col("id").alias("class_id"))
    members = stored(known.join(families(classes, similarity), "class"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = stored(members.join(sizes, "family"))

    def link(table: pa.Table) -> pa.Table:
        digests = table["digest"].to_pylist()
        sets = [own for chunk in table["text"].chunks for own in column_sets(chunk, words)]
        # Another text with the same id has another digest.
        real = [i for i, own in enumerate(sets) if set_digest(own) == digests[i]]
        label = similar_groups([sets[i] for i in real], similarity)
        return _links(table["class"].take(pa.array(real, pa.int64())), label)

    def linked(dealt: DataFrame) -> DataFrame:
        texts = docs.join(dealt, F.col("id").eqNullSafe(F.col("class_id")))
        return checkpointed(compared(texts.select("family", "low", "high", "class", "digest", "text"), "family", link))

    deals = [F.struct(F.lit(i).cast("bigint").alias("low"), _block("blocks", i).alias("high")) for i in (0, 1)]
    deals = F.when(F.col("blocks") == 1, F.array(deals[0])).otherwise(F.array(*deals))
    links = linked(members.select("*", F.inline(deals)))
    large = members.where("blocks > 1")
    return links if large.isEmpty() else links.union(linked(_unfinished(large, links)))


def _block(blocks: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("class", F.lit(salt)), F.col(blocks))


def _unfinished(members: DataFrame, links: DataFrame) -> DataFrame:
    """The comparisons that large families still need after ``links``.

    Blocks of the largest group come after those of all others, and aren't compared with each other.
    """
    found = members.join(components(links), F.col("class") == F.col("node"), "left")
    found = found.select(*members.columns, F.coalesce("root", "class").alias("root"))
    main = found.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family")
    main = main.agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    found = stored(found.join(main, "family").withColumn("is_main", F.col("root") == F.col("main.root")))
    size = [F.ceil(F.sum(F.when(own, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES) for own in (~F.col("is_main"), F.col("is_main"))]
    found = found.join(found.groupBy("family").agg(size[0].alias("rest"), size[1].alias("most")), "family")
    block = F.when(F.col("is_main"), F.col("rest") + _block("most")).otherwise(_block("rest"))
    last = F.when(F.col("is_main"), F.col("rest")).otherwise(F.col("rest") + F.col("most")) - 1
    met = found.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return met.select("family", "class", "digest", "class_id", low, high)


def jaccard_groups(
    docs: DataFrame,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's group of texts that links of at least this Jaccard similarity connect.

    Returns one row per document: ``id``, ``n_shingles`` (the size of its set), ``digest``
    (of its set) and ``component_id``, the smallest id of its group. A NULL text or one without words has an empty
    set, the digest NULL, and is a group of its own. Rows that repeat an id stay
    rows of their own; a NULL id is the smallest only of a group without other ids.
    """
    exact = Fraction(str(similarity))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    levels = frequency_levels(texts, words)
    signed = stored(texts.select("id", signature(F.col("text"), words, exact, levels).alias("s")).select("id", "s.*"))
    one = [F.first(name).alias(name) for name in ("n_shingles", "first", "bits")]
    classes = signed.where("digest is not null").groupBy("digest").agg(*one, F.min("id").alias("id"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()))
    linked = components(similar_classes(texts, classes, words, exact))
    grouped = classes.select("class", "digest", "id").join(linked, F.col("class") == F.col("node"), "left")
    grouped = grouped.select("digest", "id", F.coalesce("root", "class").alias("root"))
    least = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = grouped.join(least, "root").select("digest", "component_id")
    return signed.select("id", "n_shingles", "digest").join(grouped, "digest", "left").select(
        "id",
        "n_shingles",
        "digest",
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
