"""A stored session table that grows by one publish day of the feed at a time.

Late points can lengthen a stored session, give it an earlier start or join several into
one. Each day's points become sessions of their own first. These are joined with the stored
sessions of the same rides on the same days, and only what changes is written.

The table is stored as its log of changes, in one folder a day. A change is kept once
for each calendar day that its session covers, so a day reads back only the sessions near its
points, however long the table's history is. A session's newest change says what it is now. A day
counts once its write has committed, so a run that stopped can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timestamps import MICROS_PER_DAY, micros_to_timestamp, utc_date
from eventide.operators.sessions import DEFAULT_GAP_SECONDS, gap_micros, merge_sessions, sessionize
from eventide.operators.summary import summary_projection
from eventide.plans.sessions import timed
from eventide.sources.folders import new_folder, written_once
from eventide.sources.tables import feed_points, read_table, spread
from eventide.streaming.ledger import KIND, BatchLedger

SESSION = ("ride_id", "first_micros", "last_micros", "n", "first", "last")
CHANGE_SCHEMA = (
    "change string, ride_id string, first_micros bigint, last_micros bigint, n bigint, "
    "first struct<micros: bigint, order_missing: boolean, order_desc: bigint, text: string, status: string>, "
    "last struct<micros: bigint, order: bigint, text: string, status: string>, on_first_day boolean"
)


def _days(first: Column, last: Column) -> Column:
    """The UTC days from one instant to another."""
    return F.sequence(utc_date(first), utc_date(last))


def _newest(changes: DataFrame) -> DataFrame:
    """What each session of ``changes`` is after its last one."""
    latest = F.max_by(F.struct("change", *SESSION), "batch_id")
    found = changes.groupBy("ride_id", "first_micros").agg(latest.alias("s")).select("s.*")
    return found.where("change != 'delete'").select(*SESSION)


def session_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The sessions stored now, as merged aggregates (see :mod:`eventide.operators.summary`)."""
    return _newest(BatchLedger(table_path).read(spark, "*", CHANGE_SCHEMA).where("on_first_day"))


def session_changes(new: DataFrame, stored: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The changes that sessions of ``new`` points make to ``stored`` sessions.

    One row per session that appears (``insert``), gains points but keeps its start
    (``update``) or now belongs to a session with another start (``delete``, as it was before).
    """
    before = F.struct(*SESSION)
    parts = new.withColumn("before", F.lit(None)).unionByName(stored.withColumn("before", before))
    # A list holds the stored sessions that one day's points join; those are apart by the gap or more.
    joined = merge_sessions(
        parts,
        ["ride_id"],
        gap_seconds,
        (F.bool_or(F.col("before").isNull()).alias("grew"), F.collect_list("before").alias("before")),
    ).where("grew")
    kept = F.exists("before", lambda old: old["first_micros"] == F.col("first_micros"))
    now = F.struct(F.when(kept, "update").otherwise("insert").alias("change"), *SESSION)
    gone = F.transform(
        F.filter("before", lambda old: old["first_micros"] != F.col("first_micros")),
        lambda old: F.struct(F.lit("delete").alias("change"), *(old[name].alias(name) for name in SESSION)),
    )
    return joined.select(F.inline(F.concat(F.array(now), gone)))


def fold_points(points: DataFrame, table_path: str, batch_id: int, gap_seconds: float = DEFAULT_GAP_SECONDS) -> None:
    """Fold ride points into the session table at ``table_path`` as its batch ``batch_id``."""
    spark, ledger, gap = points.sparkSession, BatchLedger(table_path), gap_micros(gap_seconds)
    with written_once(sessionize(timed(points), gap_seconds=gap_seconds), "new-sessions") as new:
        near = new.select(F.explode(_days(F.col("first_micros") - gap, F.col("last_micros") + gap)).alias("day"))
        days = [str(row["day"]) for row in near.distinct().collect()]  # calendar days, few for a day's points
        stored = ledger.read(spark, f"{{{','.join(days)}}}", CHANGE_SCHEMA)
        rides = new.select(F.col("ride_id").alias("ride")).distinct()
        stored = _newest(stored.join(rides, F.col("ride_id").eqNullSafe(F.col("ride")), "left_semi"))
        covered = F.explode(_days(F.col("first_micros"), F.col("last_micros")))
        changes = session_changes(new, stored, gap_seconds).withColumn(KIND, covered)
        on_first_day = F.col(KIND) == utc_date(F.col("first_micros"))
        ledger.append(changes.withColumn("on_first_day", on_first_day), batch_id)


def keep_session_table(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Fold every publish day of the feed that the session table lacks, in order, and return the log.

    After each day the table holds the sessions of all rows published so far; late points
    count like others, and rows without a readable time are left out. Days that are in the table already are not
    touched, so running the job again changes nothing. A day before the table's last one can't
    be added any more (``ValueError``). Without ``table_path``, the table
    goes to a new folder below the session's shared folder.

    The log has one row per session and day that changed it: ``batch_day``, ``change``
    (see :func:`session_changes`) and the session's summary.
    """
    path = table_path or new_folder(spark, "session-table")
    feed = read_table(spark, tables_dir, "ride_points")
    published = F.unix_micros("publish_time")
    found = feed.select(F.unix_date(utc_date(published)).alias("day")).distinct().collect()
    done = {batch for batch, _ in BatchLedger(path).committed_attempts(spark)}
    for day in sorted({row["day"] for row in found} - done):
        if done and day < max(done):
            raise ValueError(f"day {day} since 1970 lies before the last one in the session table")
        start, end = (micros_to_timestamp(F.lit(at * MICROS_PER_DAY)) for at in (day, day + 1))
        rows = feed.where((F.col("publish_time") >= start) & (F.col("publish_time") < end))
        fold_points(feed_points(spread(rows)), path, day, gap_seconds)
    return session_log(spark, path, gap_seconds)


def session_log(spark: SparkSession, table_path: str, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every change of the session table, by the day that made it."""
    changes = BatchLedger(table_path).read(spark, "*", CHANGE_SCHEMA).where("on_first_day")
    end = F.col("last_micros") + gap_micros(gap_seconds)
    summary = summary_projection("ride_id", F.col("first_micros"), end)
    day = F.date_from_unix_date(F.col("batch_id").cast("int")).alias("batch_day")
    return changes.select(day, "change", *summary).drop("trigger")
