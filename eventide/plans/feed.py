"""Batch jobs over the typed ride feed (the ``ride_points`` table).

Every job takes the folder that holds the tables and returns a DataFrame; no
job collects data to the driver. Session and window jobs count repeated rows
as separate points, exactly as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.rescue import TimePattern
from eventide.functions.timestamps import (
    FALLBACK_MICROS,
    FALLBACK_TEXT,
    micros_to_timestamp,
    utc_date,
    utc_text,
    with_point_time,
)
from eventide.operators.audit import audit_instant, audit_window
from eventide.operators.counters import timestamp_quality
from eventide.operators.sessions import (
    DEFAULT_GAP_SECONDS,
    DEFAULT_SLICE_SECONDS,
    FIXED_WINDOW_SECONDS,
    assign_sessions,
    gap_micros,
    sessionize,
)
from eventide.plans.sessions import (
    fixed_window_counts as _fixed_window_counts,
    fixed_window_summary as _fixed_window_summary,
    session_bounds,
    session_summary,
    timed,
)
from eventide.sources.tables import feed_points, read_table, spread

RIDE_POINTS = "ride_points"


def ride_points(
    spark: SparkSession,
    tables_dir: str,
    keep: tuple[str, ...] = (),
    patterns: Sequence[TimePattern] = (),
) -> DataFrame:
    """The feed as ride points, with the columns ``keep`` (see :mod:`eventide.sources.tables`)."""
    cols = ["ride_id", "point_idx", "timestamp", "ride_status", *keep]
    table = read_table(spark, tables_dir, RIDE_POINTS).select(*dict.fromkeys(cols))
    return feed_points(spread(table), keep, patterns)


def ride_point_sessions(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    observation: Observation | None = None,
    patterns: Sequence[TimePattern] = (),
) -> DataFrame:
    """Sessions of each ride's feed points at ``gap_seconds`` of silence, summarised.

    Points whose timestamp is NULL or invalid are left out. Pass an
    ``Observation`` to receive ``correct_timestamps`` and ``wrong_timestamps``
    (the rows left out) once the result has been computed. ``patterns`` reads times that
    break the strict rule (see :mod:`eventide.functions.rescue`); they are rendered in UTC, without an offset.
    """
    points = ride_points(spark, tables_dir, patterns=patterns)
    if observation is not None:
        points = points.observe(observation, *timestamp_quality(F.col("event_micros")))
    return session_summary(points, gap_seconds, slice_seconds)


def session_counts(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Point count and bounds of every ride session at ``gap_seconds``."""
    return session_bounds(ride_points(spark, tables_dir), gap_seconds, slice_seconds)


def fixed_window_summary(
    spark: SparkSession, tables_dir: str, window_seconds: float = FIXED_WINDOW_SECONDS
) -> DataFrame:
    """Summary per ride and epoch-aligned event-time window (one minute by default)."""
    return _fixed_window_summary(timed(ride_points(spark, tables_dir)), window_seconds)


def fixed_window_counts(
    spark: SparkSession, tables_dir: str, window_seconds: float = FIXED_WINDOW_SECONDS
) -> DataFrame:
    """Point count per ride and epoch-aligned event-time window."""
    return _fixed_window_counts(ride_points(spark, tables_dir), window_seconds)


def arrival_window_summary(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: float = FIXED_WINDOW_SECONDS,
    observation: Observation | None = None,
) -> DataFrame:
    """Summary per ride and epoch-aligned window of arrival (publish) time.

    Payload times are parsed leniently: NULL or invalid text counts as the
    fallback instant 1979-02-04T00:00:00 UTC, rendered without an offset.
    Pass an ``Observation`` to receive the job-wide ``correct_timestamps``
    and ``wrong_timestamps`` counters.
    """
    points = ride_points(spark, tables_dir, keep=("publish_time",))
    if observation is not None:
        points = points.observe(observation, *timestamp_quality(F.col("event_micros")))
    lenient = points.select(
        "ride_id",
        "point_idx",
        "ride_status",
        F.coalesce(F.col("event_micros"), F.lit(FALLBACK_MICROS)).alias("event_micros"),
        F.coalesce(F.col("local_text"), F.lit(FALLBACK_TEXT)).alias("local_text"),
        F.unix_micros(F.col("publish_time")).alias("arrival_micros"),
    )
    return _fixed_window_summary(lenient, window_seconds, window_micros_col="arrival_micros")


def timestamp_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``correct_timestamps`` and ``wrong_timestamps`` over all feed rows."""
    ts = with_point_time(read_table(spark, tables_dir, RIDE_POINTS).select("timestamp"))
    return ts.agg(*timestamp_quality(F.col("event_micros")))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's timestamp parsed: instant, local and UTC renderings, lenient time."""
    rows = with_point_time(read_table(spark, tables_dir, RIDE_POINTS).select("msg_id", "timestamp"))
    return rows.select(
        "msg_id",
        "timestamp",
        "event_micros",
        "local_text",
        F.when(F.col("event_micros").isNotNull(), utc_text(F.col("event_micros"))).alias("utc_text"),
        micros_to_timestamp(F.coalesce(F.col("event_micros"), F.lit(FALLBACK_MICROS))).alias(
            "lenient_time"
        ),
    )


def audit_ride_points(
    spark: SparkSession,
    tables_dir: str,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> DataFrame:
    """Flag feed points whose timestamp is missing, unreadable or outside the bounds."""
    rows = with_point_time(
        read_table(spark, tables_dir, RIDE_POINTS).select("msg_id", "ride_id", "timestamp")
    )
    audit = audit_instant(F.col("event_micros"), min_micros, max_micros)
    return rows.select(
        "msg_id",
        "ride_id",
        "event_micros",
        audit["missing"].alias("timestamp_missing"),
        audit["suspicious"].alias("timestamp_suspicious"),
        audit["rfc3339"].alias("rfc3339"),
    )


def audit_session_windows(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> DataFrame:
    """Flag ride sessions whose window falls outside the bounds."""
    gap = gap_micros(gap_seconds)
    sessions = sessionize(
        timed(ride_points(spark, tables_dir)), gap_seconds=gap_seconds, slice_seconds=slice_seconds
    ).select(
        "ride_id",
        F.col("first_micros").alias("start_micros"),
        (F.col("last_micros") + F.lit(gap)).alias("end_micros"),
    )
    audit = audit_window(F.col("start_micros"), F.col("end_micros"), min_micros, max_micros)
    return sessions.select(
        "ride_id",
        micros_to_timestamp(F.col("start_micros")).alias("window_start"),
        micros_to_timestamp(F.col("end_micros")).alias("window_end"),
        audit["suspicious"].alias("window_suspicious"),
        audit["last_instant_time"].alias("last_instant"),
    )


def session_points(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Every feed point with a valid time, tagged with the bounds of its ride session.

    The flat form of "all points of a session": one row per point (repeats
    included) with ``window_start`` and ``window_end`` of the session it
    belongs to, so a session's points can be read back by joining or
    filtering on the bounds without ever collecting them into one list.
    """
    gap = gap_micros(gap_seconds)
    points = timed(ride_points(spark, tables_dir, keep=("msg_id",)))
    sessions = sessionize(points, gap_seconds=gap_seconds, slice_seconds=slice_seconds)
    tagged = assign_sessions(points, sessions, slice_seconds=slice_seconds)
    return tagged.select(
        "msg_id",
        "ride_id",
        "point_idx",
        "ride_status",
        micros_to_timestamp(F.col("event_micros")).alias("event_time"),
        micros_to_timestamp(F.col("session_first")).alias("window_start"),
        micros_to_timestamp(F.col("session_last") + F.lit(gap)).alias("window_end"),
    )


# Rank accuracy of the duration percentiles: rank error at most 1/accuracy of the day's sessions.
PERCENTILE_ACCURACY = 10_000


def daily_session_stats(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Session KPIs per UTC day of session start: sessions, points, rides and duration spread.

    Returns ``day, sessions, points, rides, mean_duration, p50_duration,
    p95_duration`` (durations in seconds).

    ``p50_duration`` and ``p95_duration`` come from ``percentile_approx``,
    whose state per day is bounded (rank error at most
    1 / ``PERCENTILE_ACCURACY`` of the day's sessions) however many sessions
    a day holds; the other columns are exact.
    """
    sessions = sessionize(
        timed(ride_points(spark, tables_dir)), gap_seconds=gap_seconds, slice_seconds=slice_seconds
    )
    duration = (F.col("last_micros") - F.col("first_micros")).cast("double") / 1e6
    day = utc_date(F.col("first_micros"))
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").cast("long").alias("points"),
        # Distinct rides; a NULL ride id is one key, as everywhere in the jobs.
        (F.count_distinct(F.col("ride_id")) + F.max(F.col("ride_id").isNull().cast("long"))).alias("rides"),
        F.avg(duration).alias("mean_duration"),
        F.percentile_approx(duration, 0.5, PERCENTILE_ACCURACY).alias("p50_duration"),
        F.percentile_approx(duration, 0.95, PERCENTILE_ACCURACY).alias("p95_duration"),
    )
