"""Curve shards, and fingerprints as sums."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.fingerprints import added, as_text, fingerprint, likeness, removed
from eventide.llm.queries import curve_shards
from eventide.llm.shards import hilbert_index, with_shards, write_shards


def test_successive_cells_of_the_curve_are_neighbours():
    for dimensions, bits in ((2, 3), (3, 3)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        order = np.argsort(index := hilbert_index(list(cells.T), bits))
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, data_root):
    for scale in ("sf0.01", "odd"):
        rows = curve_shards(spark, f"{data_root}/{scale}").collect()
        slots = {}
        for row in rows:
            slots.setdefault(row.shard, []).append(row.slot)
        assert sorted(slots) == list(range(16))
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_narrow_the_range_of_every_column(spark, tmp_path):
    rows = spark.range(20_000).select("id", *(F.pmod(F.xxhash64("id", F.lit(s)), F.lit(1000)).alias(n) for s, n in enumerate("xy")))
    write_shards(rows, str(tmp_path / "shards"), ["x", "y"], 16, "id")
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.drop("shard").exceptAll(rows).count() == 0 and written.count() == 20_000
    for name in "xy":
        spans = written.groupBy("shard").agg((F.max(name) - F.min(name)).alias("span"))
        assert spans.agg(F.avg("span")).first()[0] < 500


def test_shards_tell_texts_with_a_common_start_apart(spark):
    source = F.concat(F.lit("https://site-"), F.pmod(F.xxhash64("id"), F.lit(4)))
    rows = spark.range(8000).select("id", source.alias("source"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("x"))
    sources = with_shards(rows, ["source", "x"], 16, "id").groupBy("shard").agg(F.countDistinct("row.source").alias("n"))
    assert sources.agg(F.avg("n")).first()[0] < 3


def test_shards_of_odd_and_empty_tables(odd_docs):
    placed = with_shards(odd_docs, ["lang", "doc_id"], 4)
    assert placed.select("row.*").exceptAll(odd_docs).count() == 0
    assert placed.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 1
    assert with_shards(odd_docs.limit(0), ["lang", "doc_id"], 4).count() == 0


def test_fingerprints_are_sums_of_passages(spark):
    one, two = "First line.\nSecond line. Third one!", "A fourth, longer line.\nSecond line."
    turned = "Third one!\nSecond line.\nFirst line."
    rows = spark.createDataFrame([(one, two, one + "\n" + two, turned)], "one string, two string, both string, turned string")
    prints = rows.select(*(fingerprint(F.col(c)).alias(c) for c in rows.columns))
    row = prints.select(
        (added(F.col("one"), F.col("two")) == F.col("both")).alias("inserted"),
        (removed(F.col("both"), F.col("two")) == F.col("one")).alias("deleted"),
        (F.col("one") == F.col("turned")).alias("order_free"),
        (as_text(F.col("one")) != as_text(F.col("two"))).alias("apart"),
    ).first()
    assert all(row)


def test_likeness_follows_the_share_of_common_passages(spark):
    lines = [f"Passage number {i}." for i in range(200)]
    texts = [("\n".join(lines[:100]), "\n".join(lines[k : k + 100])) for k in (0, 25, 50, 100)] + [("", None), ("", "x")]
    rows = spark.createDataFrame(texts, "a string, b string")
    found = [r[0] for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert found[0] == 1 and found[4] == 1 and found[5] == 0
    assert np.allclose(found[1:4], [0.75, 0.5, 0], atol=0.25)
