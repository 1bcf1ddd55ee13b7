"""Session summaries over the shared ``events`` table.

Each event row is adapted to a ride point (user as ride, event type as
status, time written at offset -04:00) so that user activity can be
sessionised with the same operators as ride telemetry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.sessions import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS
from eventide.plans.sessions import session_summary
from eventide.sources.tables import event_points, read_table, spread

EVENTS = "events"
SIX_HOURS_SECONDS = 6 * 3600


def event_sessions(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One summary row per user session at ``gap_seconds`` of inactivity (480 s by default)."""
    events = spread(read_table(spark, tables_dir, EVENTS).select("event_id", "ts", "user_id", "event_type"))
    return session_summary(event_points(events), gap_seconds, slice_seconds)


def event_sessions_6h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions split by six hours of inactivity, so most hold several events."""
    return event_sessions(spark, tables_dir, gap_seconds=SIX_HOURS_SECONDS,
                          slice_seconds=4 * SIX_HOURS_SECONDS)
