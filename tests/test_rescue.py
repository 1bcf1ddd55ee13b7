"""Times read by a caller's patterns, and sessions that count them. All rows are made up."""

from __future__ import annotations

import os

from eventide.functions.rescue import FEED_PATTERNS
from eventide.plans.feed import ride_point_sessions
from eventide.plans.landing import rescue_timestamps
from eventide.sources.tables import RIDE_POINTS_SCHEMA

EXPECTED = {
    "March 5 2023 4:17pm": (2, "2023-03-05T16:17:00Z"),
    "march 05 2023 12:00AM": (2, "2023-03-05T00:00:00Z"),
    "March 5 2023 13:17pm": (None, None),
    "Mar 5 2023 4:17pm": (None, None),
    "February 30 2023 4:17pm": (None, None),
    "2023-03-0516:17:09": (3, "2023-03-05T16:17:09Z"),
    "2023-02-3016:17:09": (None, None),
    "1678033029": (4, "2023-03-05T16:17:09Z"),
    "167803302": (None, None),
    " \t2023-03-05T11:17:09-05:00\r\n": (1, "2023-03-05T16:17:09Z"),
    "2023-02-30T12:00:00Z": (None, None),
    "": (None, None),
    "N/A": (None, None),
}


def _feed(spark, folder, texts):
    rows = [
        {"msg_id": i, "ride_id": "r", "point_idx": i, "timestamp": text, "ride_status": "enroute"}
        for i, text in enumerate(texts)
    ]
    path = os.path.join(folder, "ride_points.parquet")
    spark.createDataFrame([tuple(r.get(f.name) for f in RIDE_POINTS_SCHEMA) for r in rows], RIDE_POINTS_SCHEMA).write.parquet(path)


def test_first_fitting_pattern_gives_the_instant(spark, scratch_dir):
    _feed(spark, scratch_dir, [*EXPECTED, "2023-03-05T16:17:09Z", None])
    quarantine = os.path.join(scratch_dir, "quarantine")
    rows = rescue_timestamps(spark, scratch_dir, quarantine_path=quarantine)
    found = rows.selectExpr("timestamp", "pattern", "date_format(event_time, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS t").collect()
    assert {r["timestamp"]: (r["pattern"], r["t"]) for r in found} == EXPECTED
    unreadable = {r["timestamp"] for r in spark.read.parquet(quarantine).collect()}
    assert unreadable == {text for text, (number, _) in EXPECTED.items() if number is None}


def test_sessions_take_the_same_patterns(spark, scratch_dir):
    _feed(spark, scratch_dir, ["March 5 2023 4:17pm", "2023-03-05T16:18:00Z"])
    assert ride_point_sessions(spark, scratch_dir).first()["count"] == 1
    (row,) = ride_point_sessions(spark, scratch_dir, patterns=FEED_PATTERNS).collect()
    assert (row["count"], row["min_timestamp"]) == (2, "2023-03-05T16:17:00")
