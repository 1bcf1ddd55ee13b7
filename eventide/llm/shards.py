"""Shards that keep rows together which are alike in several columns.

Each chosen column is quantised into levels that hold about as many rows each. The
levels are a cell of a grid, and a Hilbert curve visits the cells so that successive
cells are neighbours. Rows in curve order are cut into runs of equal length, one run
a shard. A filter on any of the columns then skips most shards or row groups by their
minimum and maximum.

Nothing is sorted as a whole: cells are counted first, and a row's place is its
cell's offset plus its place in a small part of the cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventide.llm.frames import checkpointed, whole_row

BITS = 4
#: Parts of a cell, so that a cell with many rows is ordered in several tasks.
PARTS = 16


def hilbert_index(levels: list[np.ndarray], bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, given one array of levels per dimension."""
    axes = [np.array(axis, np.int64) for axis in levels]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ flip) >> bit & 1
    return index


def text_cuts(docs: DataFrame, name: str) -> list[str]:
    """The values that end the levels of a text column; whole values count.

    Distinct values are counted, and the counts are added up in order: within ranges of
    values first, then over the ranges.
    """
    values = docs.select(F.col(name).alias("value")).dropna().groupBy("value").agg(F.count("*").alias("n"))
    values = checkpointed(values.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    ranges = values.groupBy("range").agg(F.sum("n").alias("n"))
    total = ranges.agg(F.sum("n")).first()[0] or 1
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    placed = values.withColumn("within", within).join(F.broadcast(ranges), "range")
    placed = placed.select("value", "n", (F.col("start") + F.col("within")).alias("end"))
    crossed = f"least(end * {2**BITS} div {total}, {2**BITS - 1}) > (end - n) * {2**BITS} div {total}"
    return [row["value"] for row in placed.where(crossed).select("value").collect()]


def level_cuts(docs: DataFrame, by: list[str]) -> list[tuple[Column, list]]:
    """For each column, what to compare and the values that end its levels."""
    texts = {name for name in by if isinstance(docs.schema[name].dataType, T.StringType)}
    numbers = {name: F.col(name).cast("double") for name in by if name not in texts}
    found = {name: (F.col(name), text_cuts(docs, name)) for name in texts}
    if numbers:
        steps = [i / 2**BITS for i in range(1, 2**BITS)]
        cuts = docs.agg(*(F.percentile_approx(n, steps) for n in numbers.values())).first()
        found |= {name: (n, list(dict.fromkeys(own or ()))) for (name, n), own in zip(numbers.items(), cuts, strict=True)}
    return [found[name] for name in by]


def with_shards(docs: DataFrame, by: list[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """Every row as ``row``, with its ``shard`` (from 0) and its ``slot`` in the shard (gapless from 0).

    ``by`` names two or more columns of numbers, dates or texts. Shards differ by at most one in
    their number of rows. Rows with NULL in a column share its lowest level. The
    order within a cell follows a hash of the id, then the id.
    """
    levels = [
        F.coalesce(sum((column > F.lit(cut)).cast("int") for cut in cuts) + F.lit(0), F.lit(0))
        for column, cuts in level_cuts(docs, by)
    ]

    @F.arrow_udf("bigint")
    def on_curve(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([c.to_numpy(zero_copy_only=False) for c in columns], BITS))

    part = F.pmod(F.xxhash64(id_col), F.lit(PARTS))
    placed = docs.select(whole_row(docs).alias("row"), F.col(id_col).alias("id"), part.alias("part"),
                         on_curve(*levels).alias("cell"))
    counts = placed.groupBy("cell", "part").agg(F.count("*").alias("n"))
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("cell_start"))
    within = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("cell", "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("part_start"))
    starts = starts.join(F.broadcast(cells), "cell")

    # The grid bounds the offsets: one row for each part of each cell.
    total = docs.count()
    place = F.row_number().over(Window.partitionBy("cell", "part").orderBy("id")) - 1
    ranked = placed.join(F.broadcast(starts), ["cell", "part"]).select(
        "row", (F.col("cell_start") + F.col("part_start") + place).alias("place")
    )
    shard = F.expr(f"place * {int(shards)} div {max(total, 1)}")
    first_place = F.expr(f"(shard * {total} + {int(shards) - 1}) div {int(shards)}")
    return ranked.withColumn("shard", shard).select(
        "row", F.col("shard").cast("int"), (F.col("place") - first_place).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, by: list[str], shards: int, id_col: str = "doc_id") -> None:
    """Write the rows as Parquet below ``path``, one folder ``shard=N`` a shard, in slot order.

    The column ``shard`` is added, so ``docs`` must not have one.
    """
    placed = with_shards(docs, by, shards, id_col).repartitionByRange(shards, "shard")
    ordered = placed.sortWithinPartitions("shard", "slot").select("row.*", "shard")
    ordered.write.partitionBy("shard").parquet(path)
