"""Jobs that land the ride feed as clean tables: each point once, and unreadable times apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.ndjson import POINT_KEYS
from eventide.functions.rescue import FEED_PATTERNS, TimePattern, rescued_time
from eventide.functions.timestamps import micros_to_timestamp, point_micros, utc_date
from eventide.sources.folders import new_folder
from eventide.sources.tables import read_table, spread


def land_points_once(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Land each point of the feed once, however often it was delivered.

    Deliveries are the same point when all nine payload columns are equal; the earliest one
    gives ``msg_id`` and ``publish_time``. The table is split by the UTC day of the event
    (``event_day``; NULL for unreadable times). Rebalancing gives a day as many
    files as its size asks for. Without ``table_path``, it goes to a new folder below the
    session's shared folder. Returns the landed rows.
    """
    path = table_path or new_folder(spark, "points-once")
    feed = read_table(spark, tables_dir, "ride_points")
    once = feed.groupBy(*POINT_KEYS).agg(
        F.min(F.struct("publish_time", "msg_id")).alias("earliest"), F.count(F.lit(1)).alias("deliveries")
    )
    micros = point_micros(F.col("timestamp"))
    points = once.select(
        "earliest.msg_id",
        *POINT_KEYS,
        "earliest.publish_time",
        micros_to_timestamp(micros).alias("event_time"),
        "deliveries",
    )
    by_day = points.withColumn("event_day", utc_date(F.unix_micros("event_time"))).hint("rebalance", "event_day")
    by_day.write.partitionBy("event_day").parquet(path)
    return spark.read.parquet(path).select(points.columns)


def rescue_timestamps(
    spark: SparkSession,
    tables_dir: str,
    patterns: Sequence[TimePattern] = FEED_PATTERNS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the feed's invalid timestamps by the caller's patterns, tried in order.

    Returns every row whose timestamp is given but breaks the strict rule, with the number of
    the first pattern that fits and the instant. Rows that none fits also go to a
    quarantine table (by default a new folder below the session's shared folder).
    """
    feed = spread(read_table(spark, tables_dir, "ride_points").select("msg_id", "timestamp"))
    invalid = feed.where(F.col("timestamp").isNotNull() & point_micros(F.col("timestamp")).isNull())
    found = invalid.withColumn("found", rescued_time(F.col("timestamp"), patterns))
    rows = found.select(
        "msg_id",
        "timestamp",
        F.col("found.number").alias("pattern"),
        micros_to_timestamp(F.col("found.micros")).alias("event_time"),
    )
    unreadable = rows.where(F.col("pattern").isNull()).select("msg_id", "timestamp")
    unreadable.write.parquet(quarantine_path or new_folder(spark, "unreadable-times"))
    return rows
