"""Ride activity over the last weeks, answered from one small stored summary per day.

A day's summary has the number of its sessions, a HyperLogLog sketch of their rides and a KLL
sketch of their durations. Sketches merge, so any range of days is answered without going back
to the points, and a ride that is active on several days counts once. Their size is fixed, however many
sessions a day has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timestamps import MICROS_PER_SECOND, utc_date
from eventide.operators.sessions import DEFAULT_GAP_SECONDS, sessionize
from eventide.plans.feed import ride_points
from eventide.plans.sessions import timed
from eventide.sources.folders import new_folder

SPANS_DAYS = (7, 28)
#: Numbers of rides have a standard error of 1.04 / sqrt(2 ** 14), under 1%.
RIDES_LOG_SIZE = 14
#: Ranks of durations are off by about 0.3% of the sessions.
DURATIONS_SIZE = 1000


def daily_activity(sessions: DataFrame) -> DataFrame:
    """One summary per UTC day on which sessions begin: ``day``, ``sessions``, ``rides`` and ``durations``."""
    ride = F.coalesce(F.concat(F.lit("="), F.col("ride_id")), F.lit("-"))  # sketches pass over NULL and ""
    seconds = (F.col("last_micros") - F.col("first_micros")) / F.lit(float(MICROS_PER_SECOND))
    return sessions.groupBy(utc_date(F.col("first_micros")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_agg(ride, RIDES_LOG_SIZE).alias("rides"),
        F.kll_sketch_agg_double(seconds, DURATIONS_SIZE).alias("durations"),
    )


def activity_over(summaries: DataFrame, spans_days: Sequence[int] = SPANS_DAYS) -> DataFrame:
    """Figures for each day of ``summaries`` and the days before it, for every length of ``spans_days``."""
    span = F.explode(F.array(*map(F.lit, spans_days))).alias("span_days")
    last = F.explode(F.sequence("from", F.date_add("from", F.col("span_days") - 1))).alias("day")
    served = summaries.withColumnRenamed("day", "from").select("*", span).select("*", last)
    merged = (
        served.join(summaries.select("day"), "day", "left_semi")
        .groupBy("day", "span_days")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("rides")).alias("rides"),
            F.kll_merge_agg_double("durations", DURATIONS_SIZE).alias("durations"),
        )
    )
    return merged.select(
        "day",
        "span_days",
        "sessions",
        "rides",
        F.kll_sketch_get_quantile_double("durations", F.lit(0.5)).alias("median_seconds"),
        F.kll_sketch_get_quantile_double("durations", F.lit(0.95)).alias("p95_seconds"),
    )


def trailing_activity(
    spark: SparkSession,
    tables_dir: str,
    summaries_path: str | None = None,
    spans_days: Sequence[int] = SPANS_DAYS,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Store a summary per day of the feed, and report the sessions, rides and durations of the last 7 and 28 days.

    A session belongs to the UTC day of its first point. The summaries go to ``summaries_path``, or to a
    new folder below the session's shared folder; :func:`activity_over` answers other ranges from them.
    """
    path = summaries_path or new_folder(spark, "daily-activity")
    sessions = sessionize(timed(ride_points(spark, tables_dir)), gap_seconds=gap_seconds)
    daily_activity(sessions).write.parquet(path)
    return activity_over(spark.read.parquet(path), spans_days)
