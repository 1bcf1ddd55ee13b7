"""Inactivity-gap sessions and fixed windows over keyed points.

A session is a maximal run of one key's points in which each point lies less
than ``gap`` after the previous one; a point ``gap`` or more after its
predecessor opens a new session. The session's window is
``[first point, last point + gap)``.

Sessions at scale
-----------------
Grouping by key alone puts all of a key's points into one task. A single busy
key (a stuck meter, a bot account) can hold a large share of all rows, so the
batch plan first splits every key's timeline into fixed time slices and
sessionises each ``(key, slice)`` group independently:

1. Points are dealt by ``(key, slice)``, so a hot key is spread over as many
   tasks as it has slices. Each slice is cut into steps as long as the gap.
   Points of one step always belong together, so a plain aggregation of
   constant size sums them up, and only the steps are joined to partial
   sessions by a session window.
2. A partial session that starts at least ``gap`` after its slice start and
   ends at least ``gap`` before its slice end cannot touch a neighbouring
   slice: it is final. Only the first and last session of a slice can
   continue across a slice edge, so at most two per slice need stitching.
3. The edge sessions of each key are merged with a second session window
   whose gap is dynamic (``last - first + gap - 1 us``), which joins two
   partial sessions exactly when the later one starts less than ``gap`` after
   the earlier one ends. Final sessions pass through the same aggregation as
   singleton groups, keyed by their own start, so they spread evenly.

The second shuffle moves partial sessions, not points, and a key sends at
most two rows per slice to the stitching task.

Spark's session windows merge windows that touch, so sessions are built with
``gap - 1 us``: points exactly ``gap`` apart then fall into separate sessions
while points ``gap - 1 us`` apart merge. Times are integer microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timestamps import MICROS_PER_SECOND, micros_to_timestamp
from eventide.operators.summary import merge_aggregates, point_aggregates

DEFAULT_GAP_SECONDS = 480
DEFAULT_SLICE_SECONDS = 3600
FIXED_WINDOW_SECONDS = 60


def gap_micros(gap_seconds: float) -> int:
    micros = int(round(gap_seconds * MICROS_PER_SECOND))
    if micros < 2:
        raise ValueError("session gap must be at least 2 microseconds")
    return micros


def session_gap(gap_seconds: float) -> str:
    """Static session-window gap that splits at exactly ``gap_seconds``."""
    return f"{gap_micros(gap_seconds) - 1} microseconds"


def _slice_start(micros: Column, slice_micros: int) -> Column:
    return micros - F.pmod(micros, F.lit(slice_micros))


def sessionize(
    points: DataFrame,
    key: str = "ride_id",
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    micros: str = "event_micros",
    order: str = "point_idx",
    text: str = "local_text",
    status: str = "ride_status",
) -> DataFrame:
    """Sessions of ``points`` per ``key`` with summary aggregates.

    Returns one row per session with ``key``, ``first_micros``,
    ``last_micros``, ``n``, ``first`` and ``last`` (see
    :func:`eventide.operators.summary.point_aggregates`). Rows with NULL
    ``micros`` must be removed by the caller; NULL keys form one key.
    """
    gap = gap_micros(gap_seconds)
    slice_micros = int(round(slice_seconds * MICROS_PER_SECOND))
    if slice_micros <= 0:
        raise ValueError("slice_seconds must be positive")

    sliced = points.select(
        F.col(key),
        F.col(micros).alias("event_micros"),
        F.col(order).alias("point_idx"),
        F.col(text).alias("local_text"),
        F.col(status).alias("ride_status"),
        _slice_start(F.col(micros), slice_micros).alias("_slice"),
    )
    # Dealt by slice once; both aggregations then work on the slices where they are.
    step = F.floor((F.col("event_micros") - F.col("_slice")) / gap)
    steps = sliced.repartition(key, "_slice").groupBy(key, "_slice", step.alias("_step")).agg(*point_aggregates())
    partial = merge_sessions(steps.drop("_step"), [key, "_slice"], gap_seconds)

    final_inside = (F.col("first_micros") - F.col("_slice") >= gap) & (
        F.col("_slice") + slice_micros - F.col("last_micros") >= gap
    )
    # Edge sessions share one stitching group per key; final sessions get a
    # group of their own (their start is unique within the key).
    stitch_group = F.when(final_inside, F.col("first_micros"))
    grouped = partial.withColumn("_group", stitch_group).drop("_slice")
    return merge_sessions(grouped, [key, "_group"], gap_seconds).drop("_group")


def merge_sessions(
    partial: DataFrame, keys: list[str], gap_seconds: float = DEFAULT_GAP_SECONDS, more: tuple[Column, ...] = ()
) -> DataFrame:
    """Join partial sessions of the same ``keys`` that lie less than the gap apart.

    ``more`` names further aggregates over the joined parts.
    """
    stitch_gap = F.make_interval(
        secs=(
            (F.col("last_micros") - F.col("first_micros") + (gap_micros(gap_seconds) - 1)).cast("decimal(20,0)")
            / F.lit(MICROS_PER_SECOND)
        ).cast("decimal(18,6)")
    )
    timed = partial.withColumn("_t", micros_to_timestamp(F.col("first_micros"))).withColumn("_gap", stitch_gap)
    merged = timed.groupBy(*keys, F.session_window("_t", F.col("_gap"))).agg(*merge_aggregates(), *more)
    return merged.drop("session_window")


def assign_sessions(
    points: DataFrame,
    sessions: DataFrame,
    key: str = "ride_id",
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    micros: str = "event_micros",
    slice_col: str | None = None,
) -> DataFrame:
    """Tag every point with ``session_first`` and ``session_last`` of its session.

    ``sessions`` holds ``key``, ``first_micros`` and ``last_micros`` as built
    by :func:`sessionize` from the same points. No range join is needed:
    within each ``(key, slice)`` group, session start markers and points are
    sorted by time and every point takes the latest marker at or before it.
    A session spanning several slices places a marker at the start of each
    slice it covers, so the work per group is bounded by the slice, however
    busy the key. The result is dealt by ``key`` and slice; ``slice_col`` names
    a column to keep the slice's start in.
    """
    slice_micros = int(round(slice_seconds * MICROS_PER_SECOND))
    first, last = F.col("first_micros"), F.col("last_micros")
    spans = sessions.select(
        F.col(key),
        first.alias("session_first"),
        last.alias("session_last"),
        F.explode(
            F.sequence(_slice_start(first, slice_micros), _slice_start(last, slice_micros), F.lit(slice_micros))
        ).alias("_slice"),
    )
    markers = spans.select(
        F.col(key),
        "_slice",
        F.greatest(F.col("session_first"), F.col("_slice")).alias("_at"),
        F.lit(0).alias("_kind"),
        "session_first",
        "session_last",
    )
    tagged = points.withColumn("_slice", _slice_start(F.col(micros), slice_micros)).withColumn(
        "_at", F.col(micros)
    ).withColumn("_kind", F.lit(1))
    merged = tagged.unionByName(markers, allowMissingColumns=True)
    order = Window.partitionBy(key, "_slice").orderBy("_at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = merged.select(
        *[F.col(c) for c in merged.columns if c not in ("session_first", "session_last")],
        F.last("session_first", ignorenulls=True).over(order).alias("session_first"),
        F.last("session_last", ignorenulls=True).over(order).alias("session_last"),
    )
    assigned = filled.where(F.col("_kind") == 1).drop("_at", "_kind")
    return assigned.withColumnRenamed("_slice", slice_col) if slice_col else assigned.drop("_slice")


def fixed_windows(
    points: DataFrame,
    key: str = "ride_id",
    window_seconds: float = FIXED_WINDOW_SECONDS,
    window_micros_col: str = "event_micros",
    micros: str = "event_micros",
    order: str = "point_idx",
    text: str = "local_text",
    status: str = "ride_status",
) -> DataFrame:
    """Epoch-aligned tumbling windows ``[k*w, (k+1)*w)`` per key with summary aggregates.

    ``window_micros_col`` chooses the clock that places a point in a window
    (event time by default, or e.g. arrival time); the statistics always use
    ``micros``. Returns ``key``, ``window_start_micros`` and the aggregates.
    The aggregation is partial on the map side and final after one shuffle.
    """
    width = int(round(window_seconds * MICROS_PER_SECOND))
    start = _slice_start(F.col(window_micros_col), width)
    return points.groupBy(F.col(key), start.alias("window_start_micros")).agg(
        *point_aggregates(micros, order, text, status)
    )


def window_counts(
    points: DataFrame,
    key: str = "ride_id",
    window_seconds: float = FIXED_WINDOW_SECONDS,
    micros: str = "event_micros",
) -> DataFrame:
    """Point counts per key and epoch-aligned window: ``key``, ``window_start_micros``, ``n``."""
    width = int(round(window_seconds * MICROS_PER_SECOND))
    start = _slice_start(F.col(micros), width)
    return points.groupBy(F.col(key), start.alias("window_start_micros")).agg(
        F.count(F.lit(1)).alias("n")
    )
