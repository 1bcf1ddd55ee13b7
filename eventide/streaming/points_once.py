"""A stream that lands each point of the ride feed once and remembers it for a limited time.

Feeds deliver points again, usually soon after. A point's first delivery lands. Later ones are
copies unless they were published more than the time limit after the last one that landed.

Every micro-batch writes the points it lands, the number of copies it drops, and its memory:
the points whose limit hasn't passed yet. The next one reads only that memory, so its size depends
on the limit and not on the age of the stream.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.ndjson import POINT_KEYS
from eventide.functions.timestamps import MICROS_PER_SECOND, micros_to_timestamp, point_micros
from eventide.sources.tables import RIDE_POINTS_SCHEMA
from eventide.streaming.jobs import StreamJob, point_files, start_query
from eventide.streaming.ledger import KIND, BatchLedger

REMEMBER_SECONDS = 3600
DELIVERY_SCHEMA = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RIDE_POINTS_SCHEMA)
ADAPTIVE = "spark.sql.adaptive.enabled"


def _same_point() -> Column:
    return F.col("new.point").eqNullSafe(F.col("old.point"))


def _landings(deliveries: DataFrame, memory: DataFrame, limit: int) -> list[DataFrame]:
    """Deliveries that land, as ``point`` and ``landed`` (publish time and message).

    Each pass lands the next delivery of every point: the earliest beyond the limit of its last
    one. Only points with still later deliveries go on to another pass, so there are at most as many
    passes as the limit fits into the micro-batch's time. A pass keeps one row a point, however often
    it was delivered.
    """
    passes, last, how = [], memory, "left"
    delivery = F.struct("publish_micros", "msg_id")
    beyond = F.col("landed.publish_micros") + limit
    while True:
        waiting = deliveries.alias("new").join(last.alias("old"), _same_point(), how)
        found = (
            waiting.where(F.col("landed").isNull() | (F.col("publish_micros") > beyond))
            .groupBy("new.point")
            .agg(F.min(delivery).alias("landed"), F.max("publish_micros").alias("latest"))
            .persist()
        )
        passes.append(found)
        last, how = found.where(F.col("latest") > beyond).select("point", "landed"), "inner"
        if last.isEmpty():
            return passes


def start_points_once_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    remember_seconds: float = REMEMBER_SECONDS,
    partitions: int | None = None,
    whole_folders: bool = False,
) -> StreamJob:
    """Land the points of ``ride_points`` files that arrive in ``source_dir`` in order of publish time.

    Deliveries are the same point when all nine payload columns are equal. Points with an
    unreadable time land too. A restart on the same folders goes on where the job stopped. A
    delivery that arrives out of order is a copy as long as its point is remembered.
    ``partitions`` sets the shuffle partitions of a micro-batch when the job first starts.
    With ``whole_folders``, a folder of files moved into ``source_dir`` is one micro-batch.
    """
    ledger = BatchLedger(table_dir)
    limit = int(round(remember_seconds * MICROS_PER_SECOND))

    def remembered(session: SparkSession, batch_id: int) -> DataFrame:
        rows = ledger.read_batch(session, "memory", batch_id - 1, DELIVERY_SCHEMA) if batch_id else None
        if rows is None:
            rows = session.createDataFrame([], DELIVERY_SCHEMA)
        # A repeated write of the batch holds the same rows again.
        return rows.groupBy(F.struct(*POINT_KEYS).alias("point")).agg(
            F.max(F.struct(F.unix_micros("publish_time").alias("publish_micros"), "msg_id")).alias("landed")
        )

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Streams turn this off for their own plan. Here it splits the rows of a point delivered very often.
        before = session.conf.get(ADAPTIVE)
        session.conf.set(ADAPTIVE, "true")
        deliveries = batch.select(
            F.struct(*POINT_KEYS).alias("point"), F.unix_micros("publish_time").alias("publish_micros"), "msg_id"
        ).persist()
        memory = remembered(session, batch_id).persist()
        passes = []
        try:
            passes = _landings(deliveries, memory, limit)
            landed = reduce(DataFrame.unionAll, [found.select("point", "landed") for found in passes])
            publish_time = micros_to_timestamp(F.col("landed.publish_micros")).alias("publish_time")
            rows = ["landed.msg_id", "point.*", publish_time]
            event_time = micros_to_timestamp(point_micros(F.col("timestamp")))
            points = landed.select(*rows).withColumn("event_time", event_time).withColumn(KIND, F.lit("points"))
            now = deliveries.agg(F.max("publish_micros").alias("now"))
            latest = memory.unionAll(landed).groupBy("point").agg(F.max("landed").alias("landed"))
            in_time = F.col("landed.publish_micros") + limit >= F.col("now")
            kept = latest.join(F.broadcast(now), F.col("now").isNull() | in_time)
            copies = deliveries.agg(F.count(F.lit(1)).alias("deliveries")).join(
                F.broadcast(landed.agg(F.count(F.lit(1)).alias("landed")))
            )
            counted = copies.select((F.col("deliveries") - F.col("landed")).alias("copies"), F.lit("copies").alias(KIND))
            written = points.unionByName(kept.select(*rows, F.lit("memory").alias(KIND)), allowMissingColumns=True)
            ledger.append(written.unionByName(counted, allowMissingColumns=True), batch_id)
        finally:
            for kept_rows in [deliveries, memory, *passes]:
                kept_rows.unpersist()
            session.conf.set(ADAPTIVE, before)

    stream = point_files(spark, source_dir, RIDE_POINTS_SCHEMA, whole_folders)
    query = start_query(
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "points"))
        .queryName(f"points-once-{uuid.uuid4().hex[:8]}"),
        spark,
        partitions,
    )
    return StreamJob(
        summary=query, side=None, output_dir=table_dir, ledger=ledger, source_dir=source_dir, flush_writer=lambda: None
    )


def read_points_once(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Every landed point: message, payload, publish time and event time."""
    return job.ledger.read(spark, "points", f"{DELIVERY_SCHEMA}, event_time timestamp").drop("batch_id")


def read_copies(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The number of copies dropped in each micro-batch: ``batch_id``, ``copies``."""
    return job.ledger.read(spark, "copies", "copies bigint").select("batch_id", "copies")
