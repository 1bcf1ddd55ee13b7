"""Pane timing labels.

A pane is one firing of a window. Its timing code says whether it fired
before the watermark reached the window end (early), when it did (on time),
or for data that arrived after (late).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pane timing codes and their labels; any other value, or NULL, is UNKNOWN.
PANE_LABELS = {0: "EARLY", 1: "ON TIME", 2: "LATE"}
UNKNOWN_PANE = "UNKNOWN"


def pane_timing(code: Column) -> Column:
    """Map a pane timing code to ``EARLY``, ``ON TIME``, ``LATE`` or ``UNKNOWN``."""
    label = None
    for value, name in PANE_LABELS.items():
        label = (F.when if label is None else label.when)(code == value, F.lit(name))
    return label.otherwise(F.lit(UNKNOWN_PANE))
