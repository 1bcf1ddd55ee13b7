"""Audit jobs over elements tapped between the stages of a session job.

A tap records an element as it left a stage, with the event time and window
the job had assigned to it, and for grouped elements the pane timing code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.panes import pane_timing as _pane_label
from eventide.operators.audit import audit_instant, audit_report as _report, audit_window
from eventide.sources.tables import read_table

ELEMENT_TAPS = "element_taps"
GROUPED_STAGE = "grouped"


def audit_timestamps(
    spark: SparkSession,
    tables_dir: str,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> DataFrame:
    """Each tapped element's event time, rendered, with missing and out-of-range flags."""
    taps = read_table(spark, tables_dir, ELEMENT_TAPS).select("tap_id", "event_micros")
    a = audit_instant(F.col("event_micros"), min_micros, max_micros)
    return taps.select(
        "tap_id",
        "event_micros",
        a["missing"].alias("timestamp_missing"),
        a["suspicious"].alias("timestamp_suspicious"),
        a["rfc3339"].alias("rfc3339"),
        a["utc_time"].alias("utc_time"),
    )


def audit_windows(
    spark: SparkSession,
    tables_dir: str,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> DataFrame:
    """Each tapped element's window bounds and last instant, with missing and range flags."""
    taps = read_table(spark, tables_dir, ELEMENT_TAPS).select(
        "tap_id", "window_start_micros", "window_end_micros"
    )
    a = audit_window(
        F.col("window_start_micros"), F.col("window_end_micros"), min_micros, max_micros
    )
    return taps.select(
        "tap_id",
        "window_start_micros",
        "window_end_micros",
        a["missing"].alias("window_missing"),
        a["suspicious"].alias("window_suspicious"),
        a["last_instant_micros"].alias("last_instant_micros"),
        a["start_time"].alias("start_time"),
        a["end_time"].alias("end_time"),
        a["last_instant_time"].alias("last_instant_time"),
    )


def audit_report(
    spark: SparkSession,
    tables_dir: str,
    min_micros: int | None = None,
    max_micros: int | None = None,
) -> DataFrame:
    """One readable inspection report per tapped element."""
    taps = read_table(spark, tables_dir, ELEMENT_TAPS)
    return taps.select(
        "tap_id",
        _report(
            F.col("element"),
            F.col("stage"),
            F.col("event_micros"),
            F.col("window_start_micros"),
            F.col("window_end_micros"),
            min_micros,
            max_micros,
        ).alias("report"),
    )


def pane_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pane timing label of every grouped element."""
    taps = read_table(spark, tables_dir, ELEMENT_TAPS).select("tap_id", "stage", "pane_code")
    return taps.where(F.col("stage") == GROUPED_STAGE).select(
        "tap_id", "pane_code", _pane_label(F.col("pane_code")).alias("timing")
    )
