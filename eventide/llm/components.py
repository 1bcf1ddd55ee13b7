"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the columns ``a`` and ``b``, of any type that can be ordered.
    The result has one row per node that a link joins to another one: ``node``
    and ``root``, the smallest node of its component.

    Every pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour. The links thereby shrink to one star per component within
    a few passes, logarithmic in the number of nodes. Smallest neighbours are
    found by aggregation before the shuffle, and only joins meet a busy node's
    links, so adaptive execution can split them.
    """
    down = checkpointed(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    state = _state(down)
    while True:
        down = checkpointed(_hang_smaller(_hang_larger(down)))
        before, state = state, _state(down)
        if state == before:
            roots = down.select("root").distinct()
            return down.union(roots.select(F.col("root").alias("node"), "root"))


def _state(down: DataFrame) -> tuple:
    """Counts and a checksum that change when the links do."""
    mixed = F.xxhash64("node", "root")
    return tuple(down.agg(F.count("*"), F.bit_xor(mixed), F.bit_xor(F.xxhash64(mixed))).first())


def _hang_larger(down: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour, or to itself if it has no smaller one."""
    both = down.union(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    larger = down.select(F.col("root").alias("node"), F.col("node").alias("larger"))
    return larger.join(least, "node").select(
        F.col("larger").alias("node"), F.least("node", "least").alias("root")
    ).distinct()


def _hang_smaller(down: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = down.groupBy("node").agg(F.min("root").alias("least"))
    smaller = down.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return smaller.where(F.col("node") != F.col("root")).union(least).distinct()
