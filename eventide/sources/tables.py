"""Readers for the Parquet tables the jobs run on, and adapters to ride points.

Every reader selects only the columns a job needs, so Parquet column pruning
and predicate pushdown reach the scan.

A *ride point* frame, the common input of the session and window operators,
has the columns ``ride_id``, ``point_idx``, ``event_micros`` (instant in
microseconds since the epoch), ``local_text`` (the point time rendered in its
own offset) and ``ride_status``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.rescue import TimePattern, rescued_time
from eventide.functions.timestamps import (
    MICROS_PER_SECOND,
    ntz_micros,
    utc_text,
    with_point_time,
)

# Offset used to write adapted event times: four hours behind UTC.
EVENT_OFFSET_TEXT = "-04:00"
EVENT_OFFSET_SECONDS = -4 * 3600

# Typed ride feed, one row per delivered message.
RIDE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("point_idx", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("meter_reading", T.DoubleType()),
        T.StructField("meter_increment", T.DoubleType()),
        T.StructField("ride_status", T.StringType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

# Shared user-activity table.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy parsing.

    Large inputs already arrive in many partitions and pass unchanged; an
    input read as fewer partitions than the cluster has cores is split
    round-robin, which costs one small shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def feed_points(
    ride_points: DataFrame, keep: tuple[str, ...] = (), patterns: Sequence[TimePattern] = ()
) -> DataFrame:
    """Ride points from the typed feed table, invalid times included (NULL ``event_micros``).

    ``patterns`` reads times that break the strict rule.
    """
    cols = dict.fromkeys(["ride_id", "point_idx", "timestamp", "ride_status", *keep])
    points = with_point_time(ride_points.select(*cols))
    if not patterns:
        return points
    # The rescued time leaves through a one-row generator: a filter on it then stays above it.
    rescued, micros = F.col("_rescued"), F.col("event_micros")
    found = F.struct(rescued_time(F.col("timestamp"), patterns)["micros"].alias("_rescued"))
    return points.select("*", F.inline(F.array(found))).select(
        *cols,
        F.coalesce(micros, rescued).alias("event_micros"),
        F.coalesce("local_text", F.regexp_replace(utc_text(rescued), "Z$", "")).alias("local_text"),
        (micros.isNotNull() | rescued.isNotNull()).alias("time_ok"),
    )


def instant_micros(ts_col: str, dtype: T.DataType) -> F.Column:
    """Microseconds since the epoch of a timestamp column; wall clocks are read as UTC."""
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_micros(F.col(ts_col))
    return F.unix_micros(F.col(ts_col))


def event_points(events: DataFrame) -> DataFrame:
    """Adapt the ``events`` table to ride points.

    ``ride_id`` is ``user_id`` as decimal text, ``point_idx`` is ``event_id``,
    the instant is ``ts`` read as UTC and its text is written at offset
    -04:00. ``ride_status`` is ``event_type``. Rows without ``ts`` are left
    out.
    """
    micros = instant_micros("ts", events.schema["ts"].dataType)
    local = utc_text(micros + EVENT_OFFSET_SECONDS * MICROS_PER_SECOND)
    local_text = F.concat(
        F.regexp_replace(local, "Z$", ""), F.lit(EVENT_OFFSET_TEXT)
    )
    return events.where(F.col("ts").isNotNull()).select(
        F.col("user_id").cast("string").alias("ride_id"),
        F.col("event_id").alias("point_idx"),
        micros.alias("event_micros"),
        local_text.alias("local_text"),
        F.col("event_type").alias("ride_status"),
    )
