"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

The rows of each group, in order, are the leaves of a tree of their own. Every run of
``arity`` successive nodes has one parent, until one node is left, the group's subroot.
The subroots, in the order of their groups, are the leaves of a last tree, whose top is
the root. A row is proven by the digests beside its way up, without any other row.

Every level is one self-join: a node finds the others of its run by their computed
places (for two, place XOR 1), and the first of a run emits the parent. Levels shrink by
``arity``, so all of them together cost about as much as the first. Rows are numbered by
range partitions, so a group that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.frames import stored, whole_row

ARITY = 3
#: Levels of up to so many nodes are kept and joined in one partition; larger ones are shuffled.
SMALL_LEVEL = 50_000
NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values as lowercase hex: each as its UTF-8 length, a colon and the text; NULL is a dash."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in sized)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its ``path``; it equals the true one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """The SHA-256 of all digests of a ``path``, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's ``place`` in its ``tree`` (from 0) and the tree's number of ``nodes``."""
    ranged = leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged)
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    parts = parts.select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("nodes")
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    placed = ranged.withColumn("within", within).join(parts, ["tree", "part"])
    return placed.withColumn("place", F.col("start") + F.col("within")).drop("part", "start", "within")


def in_one_task(nodes: DataFrame) -> DataFrame:
    """Nodes of a small level in one partition, so that joining them needs neither a shuffle nor a broadcast."""
    return nodes.coalesce(1).hint("merge")


def with_siblings(nodes: DataFrame, arity: int, small: bool) -> DataFrame:
    """Every node with the joined digests of its run ``before`` and ``after`` it."""
    slot = F.col("place") % arity
    found = nodes
    for step in range(1, arity):
        other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"other{step}"))
        other = in_one_task(other) if small else other
        sibling = F.col("place") - slot + (slot + step) % arity
        found = found.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left").drop("sibling")
    steps = range(1, arity)
    before = F.concat_ws("", *(F.when(slot + step >= arity, F.col(f"other{step}")) for step in steps))
    after = F.concat_ws("", *(F.when(slot + step < arity, F.col(f"other{step}")) for step in steps))
    return found.select("tree", "place", "nodes", "digest", before.alias("before"), after.alias("after"))


def grow(leaves: DataFrame, arity: int) -> tuple[list[tuple[DataFrame, bool]], DataFrame]:
    """All levels with siblings, from the leaves up, and each tree's top node with its ``height``.

    Every level comes with whether the next one is small.

    ``leaves`` has ``tree``, ``place``, ``nodes`` and ``digest``.
    """
    nodes = leaves.select("tree", "place", "nodes", "digest")
    most, total, trees = nodes.agg(F.max("nodes"), F.count("*"), F.count_if(F.col("place") == 0)).first()
    levels: list[tuple[DataFrame, bool]] = []
    tops = nodes.where("nodes = 1").withColumn("height", F.lit(0))
    while (most or 0) > 1:
        small = total <= SMALL_LEVEL
        inner = nodes.where("nodes > 1")
        level = stored(with_siblings(inner.coalesce(1) if small else inner, arity, small))
        total = total // arity + trees  # at most so many nodes come next
        levels.append((level, total <= SMALL_LEVEL))
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree",
            F.expr(f"place div {arity}").alias("place"),
            F.ceil(F.col("nodes") / arity).alias("nodes"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        tops = tops.union(nodes.where("nodes = 1").withColumn("height", F.lit(len(levels))))
        most = -(-most // arity)
    return levels, stored(tops)


def paths(levels: list[tuple[DataFrame, bool]], tops: DataFrame, arity: int) -> DataFrame:
    """The ``path`` of every leaf, handed down from the ``tops`` level by level with their other columns."""
    kept = [name for name in tops.columns if name not in ("tree", "height", "path")]
    above = None
    for height in range(len(levels), -1, -1):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("place"), "path", *kept)
        small = height > 0 and levels[height - 1][1]
        if height < len(levels):
            level = levels[height][0]
            level = level.withColumn("parent", F.expr(f"place div {arity}")).drop("nodes", "digest")
            above = above.withColumnRenamed("place", "parent")
            down = (level.coalesce(1) if small else level).join(in_one_task(above) if small else above, ["tree", "parent"])
            step = F.array(F.struct("before", "after"))
            here = here.union(down.select("tree", "place", F.concat(step, "path").alias("path"), *kept))
        # Inner levels are worked out one by one: a single plan of all their joins outgrows the driver.
        above = stored(here.coalesce(1) if small else here) if height else here
    return above


def manifest(rows: DataFrame, leaf: str, order: str, group: str, arity: int = ARITY) -> DataFrame:
    """The manifest of a table whose column ``leaf`` holds each row's digest as lowercase hex.

    Leaves ascend by the column ``order`` within each value of ``group``, groups by their
    UTF-8 bytes; NULL comes first in both. Rows that share ``order`` ascend by ``leaf``, and
    rows that repeat both take successive places. A last run may have fewer than ``arity`` nodes,
    even one. A single leaf is its own subroot, a single subroot the root. An empty table has no rows
    and no root.

    Returns every row as the struct ``row``, with its group's ``subroot``, the ``root`` and the ``path``
    from leaf to root: an array of the joined digests ``before`` and ``after`` it at each level. Pass
    only the columns that are needed afterwards, since rows move with their digests.
    """
    # NULL and "" stay apart, and NULL stays first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(whole_row(rows).alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"))
    leaves = stored(numbered(stored(leaves), ["key", "digest"]).drop("key"))
    levels, tops = grow(leaves, arity)

    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("height").alias("group_height"))
    groups = stored(numbered(groups, ["group"]))
    group_levels, root = grow(groups, arity)
    root = root.select("tree", "height", F.expr(NO_PATH).alias("path"), F.col("digest").alias("root"))
    proven = groups.join(paths(group_levels, root, arity), ["tree", "place"])
    tops = proven.select(
        F.col("group").alias("tree"), F.col("group_height").alias("height"), "path", F.col("digest").alias("subroot"), "root"
    )
    found = paths(levels, stored(tops), arity)
    return leaves.join(found, ["tree", "place"]).select("row", "subroot", "root", "path")
