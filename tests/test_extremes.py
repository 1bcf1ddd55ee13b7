"""Very long keys and years beyond 9999."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.timestamps import utc_text
from eventide.operators.audit import element_kind


def test_kind_of_elements_with_very_long_keys(spark):
    key = "k\\\\" * 100_000
    elements = [f'["{key}", [1]]', f'["{key}", {{}}]', f'["{key}']
    rows = spark.createDataFrame([(e,) for e in elements], "element string")
    kinds = [r[0] for r in rows.select(element_kind(F.col("element"))).collect()]
    assert kinds == ["key and list of points", "key and point", "other JSON text"]


def test_years_beyond_9999_keep_all_digits(spark):
    micros = 253402300799 * 1_000_000 + 480 * 1_000_000
    assert spark.range(1).select(utc_text(F.lit(micros))).first()[0] == "10000-01-01T00:07:59Z"
