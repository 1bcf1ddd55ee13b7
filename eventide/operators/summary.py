"""Per-window ride summary: first/last time and status, point count, duration.

The summary is built from aggregates whose state stays constant in size per
group (min, max, count and two struct extremes), so it can be computed
partially on each side of a shuffle and merged afterwards. No group is ever
materialised as a list.

Tie rule: among points at the same instant, the point with the highest
``point_idx`` supplies the status and the rendered time at both ends; a NULL
``point_idx`` ranks lowest. Remaining exact ties are broken by the rendered
text and then the status, so results never depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.panes import pane_timing
from eventide.functions.timestamps import MICROS_PER_SECOND, utc_text

# Output columns of a session or window summary, in order.
SUMMARY_COLUMNS = (
    "ride_id",
    "min_timestamp",
    "max_timestamp",
    "init_status",
    "end_status",
    "count",
    "duration",
    "window_start",
    "window_end",
    "trigger",
)

# Pane code of a window fired once when the watermark passes its end.
ON_TIME_PANE = 1


def first_point(micros: Column, order: Column, text: Column, status: Column) -> Column:
    """Sort key whose minimum is the earliest point, highest ``order`` on ties."""
    return F.struct(
        micros.alias("micros"),
        order.isNull().alias("order_missing"),
        F.bitwise_not(order).alias("order_desc"),
        text.alias("text"),
        status.alias("status"),
    )


def last_point(micros: Column, order: Column, text: Column, status: Column) -> Column:
    """Sort key whose maximum is the latest point, highest ``order`` on ties."""
    return F.struct(
        micros.alias("micros"),
        order.alias("order"),
        text.alias("text"),
        status.alias("status"),
    )


def point_aggregates(
    micros: str = "event_micros",
    order: str = "point_idx",
    text: str = "local_text",
    status: str = "ride_status",
) -> list[Column]:
    """Aggregates over points: ``first_micros``, ``last_micros``, ``n``, ``first``, ``last``."""
    m, o, t, s = F.col(micros), F.col(order), F.col(text), F.col(status)
    return [
        F.min(m).alias("first_micros"),
        F.max(m).alias("last_micros"),
        F.count(F.lit(1)).alias("n"),
        F.min(first_point(m, o, t, s)).alias("first"),
        F.max(last_point(m, o, t, s)).alias("last"),
    ]


def merge_aggregates() -> list[Column]:
    """Aggregates that merge partial ``point_aggregates`` results."""
    return [
        F.min("first_micros").alias("first_micros"),
        F.max("last_micros").alias("last_micros"),
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def summary_projection(
    key: str,
    window_start_micros: Column,
    window_end_micros: Column,
    pane_code: Column | None = None,
    key_alias: str = "ride_id",
) -> list[Column]:
    """Columns of the summary record from merged aggregates and window bounds."""
    pane = F.lit(ON_TIME_PANE) if pane_code is None else pane_code
    duration = (F.col("last_micros") - F.col("first_micros")).cast("double") / float(
        MICROS_PER_SECOND
    )
    return [
        F.col(key).cast("string").alias(key_alias),
        F.col("first.text").alias("min_timestamp"),
        F.col("last.text").alias("max_timestamp"),
        F.col("first.status").alias("init_status"),
        F.col("last.status").alias("end_status"),
        F.col("n").cast("long").alias("count"),
        duration.alias("duration"),
        utc_text(window_start_micros).alias("window_start"),
        utc_text(window_end_micros).alias("window_end"),
        pane_timing(pane).alias("trigger"),
    ]
