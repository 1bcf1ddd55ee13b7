"""File-to-file batch jobs over folders of landed NDJSON ride-point files.

``ride_sessions_job``
    Reads every file under the input folder, validates every line, and
    writes one JSON summary line per ride session. By default any invalid
    line fails the run before anything is written; in checked mode invalid
    lines go to a quarantine folder with file, line number and reason.

``land_ride_lines``
    Validates the same files and lands the valid points as a typed Parquet
    table with their event time, quarantining the rest.

Both jobs produce two outputs from one validation pass: the validated lines
are persisted (and recomputed from the files if an executor is lost) while
the outputs are written, then released. Only rejected lines keep their raw
text in that cache; valid lines keep their typed fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.ndjson import POINT_KEYS
from eventide.functions.timestamps import micros_to_timestamp
from eventide.operators.lines import InvalidLinesError, fail_on_invalid, first_invalid, rejects, validate_lines, valid_points
from eventide.operators.sessions import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS
from eventide.plans.sessions import session_summary
from eventide.sources.ndjson_files import read_lines, write_json_lines

QUARANTINE_COLUMNS = ("file_name", "line_no", "value")


@dataclass(frozen=True)
class JobReport:
    """What a job wrote: row counts per output."""

    lines: int
    invalid_lines: int
    written: int


def _validated(spark: SparkSession, input_path: str) -> DataFrame:
    """Validated lines, cached for the two outputs; the raw text is kept for rejects only."""
    validated = validate_lines(read_lines(spark, input_path))
    slim = validated.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    return slim.persist(StorageLevel.MEMORY_AND_DISK)


def ride_sessions_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checked: bool = False,
    quarantine_path: str | None = None,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    compression: str | None = None,
) -> JobReport:
    """Sessionise the NDJSON files under ``input_path`` into JSON lines under ``output_path``."""
    if checked and not quarantine_path:
        raise ValueError("checked mode needs a quarantine_path")
    validated = _validated(spark, input_path)
    try:
        if not checked:
            where = first_invalid(validated)
            if where is not None:
                raise InvalidLinesError(f"invalid ride-point line at {where}; nothing written")
            points = fail_on_invalid(validated)
            invalid = 0
        else:
            quarantine = rejects(validated, QUARANTINE_COLUMNS)
            write_json_lines(quarantine, quarantine_path, compression)
            invalid = spark.read.schema(
                "file_name string, line_no bigint, value string, reason string"
            ).json(quarantine_path).count()
            points = valid_points(validated)
        sessions = session_summary(points, gap_seconds, slice_seconds)
        write_json_lines(sessions, output_path, compression)
        lines = validated.count()
    finally:
        validated.unpersist()
    written = spark.read.text(output_path).count()
    return JobReport(lines=lines, invalid_lines=invalid, written=written)


def landed_points(validated: DataFrame) -> DataFrame:
    """Typed points of the valid lines: file, line number, nine fields and event time."""
    return valid_points(validated).select(
        "file_name",
        "line_no",
        *POINT_KEYS,
        micros_to_timestamp(F.col("event_micros")).alias("event_time"),
    )


def land_ride_lines(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
) -> JobReport:
    """Land the valid points under ``input_path`` as Parquet; quarantine the rest (also Parquet)."""
    validated = _validated(spark, input_path)
    try:
        rejects(validated, QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantine_path)
        landed_points(validated).write.mode("errorifexists").parquet(table_path)
        lines = validated.count()
    finally:
        validated.unpersist()
    return JobReport(
        lines=lines,
        invalid_lines=spark.read.parquet(quarantine_path).count(),
        written=spark.read.parquet(table_path).count(),
    )
