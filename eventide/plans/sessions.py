"""Session and window summaries over ride points, as complete batch plans.

Each function here takes a ride-point frame (see :mod:`eventide.sources.tables`)
and returns the summary record, one row per key and window:

``ride_id, min_timestamp, max_timestamp, init_status, end_status, count,
duration, window_start, window_end, trigger``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timestamps import MICROS_PER_SECOND, micros_to_timestamp
from eventide.operators.sessions import (
    DEFAULT_GAP_SECONDS,
    DEFAULT_SLICE_SECONDS,
    FIXED_WINDOW_SECONDS,
    fixed_windows,
    gap_micros,
    sessionize,
    window_counts,
)
from eventide.operators.summary import summary_projection


def timed(points: DataFrame) -> DataFrame:
    """Points with a readable time; the others cannot be placed in a window."""
    if "time_ok" in points.columns:
        return points.where(F.col("time_ok"))
    return points.where(F.col("event_micros").isNotNull())


def session_summary(
    points: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One summary row per session; the window ends ``gap`` after the last point."""
    gap = gap_micros(gap_seconds)
    sessions = sessionize(timed(points), gap_seconds=gap_seconds, slice_seconds=slice_seconds)
    return sessions.select(
        *summary_projection(
            "ride_id", F.col("first_micros"), F.col("last_micros") + F.lit(gap)
        )
    )


def session_bounds(
    points: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Sessions as ``ride_id, window_start, window_end, count`` with timestamp bounds."""
    gap = gap_micros(gap_seconds)
    sessions = sessionize(timed(points), gap_seconds=gap_seconds, slice_seconds=slice_seconds)
    return sessions.select(
        F.col("ride_id"),
        micros_to_timestamp(F.col("first_micros")).alias("window_start"),
        micros_to_timestamp(F.col("last_micros") + F.lit(gap)).alias("window_end"),
        F.col("n").cast("long").alias("count"),
    )


def fixed_window_summary(
    points: DataFrame,
    window_seconds: float = FIXED_WINDOW_SECONDS,
    window_micros_col: str = "event_micros",
) -> DataFrame:
    """One summary row per key and epoch-aligned window of ``window_micros_col``."""
    width = int(round(window_seconds * MICROS_PER_SECOND))
    windows = fixed_windows(points, window_seconds=window_seconds, window_micros_col=window_micros_col)
    return windows.select(
        *summary_projection(
            "ride_id",
            F.col("window_start_micros"),
            F.col("window_start_micros") + F.lit(width),
        )
    )


def fixed_window_counts(
    points: DataFrame, window_seconds: float = FIXED_WINDOW_SECONDS
) -> DataFrame:
    """Point counts per key and epoch-aligned event-time window, with timestamp bounds."""
    width = int(round(window_seconds * MICROS_PER_SECOND))
    counts = window_counts(timed(points), window_seconds=window_seconds)
    return counts.select(
        F.col("ride_id"),
        micros_to_timestamp(F.col("window_start_micros")).alias("window_start"),
        micros_to_timestamp(F.col("window_start_micros") + F.lit(width)).alias("window_end"),
        F.col("n").cast("long").alias("count"),
    )
