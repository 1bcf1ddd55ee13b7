"""The stored session table against the sessions of all rows published so far."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventide.plans import feed
from eventide.plans.upkeep import keep_session_table, session_log, session_table
from eventide.sources.tables import RIDE_POINTS_SCHEMA

DAY = dt.datetime(2023, 3, 5, tzinfo=dt.timezone.utc)


def publish(spark, folder, days):
    """Write a feed from lists of (ride, minute of the first day) by publish day; made up for the tests."""
    rows = []
    for day, points in enumerate(days):
        for i, (ride, minute) in enumerate(points):
            at = DAY + dt.timedelta(minutes=minute)
            sent = DAY + dt.timedelta(days=day, hours=23)
            rows.append((i, ride, minute, None, None, at.isoformat(), 0.0, 0.0, f"m{minute}", 1, sent))
    spark.createDataFrame(rows, RIDE_POINTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/ride_points.parquet")


def log(df):
    return sorted((r.batch_day.day - 5, r.change, r.ride_id or "-", r.init_status, r.end_status, r["count"]) for r in df.collect())


def test_late_points_change_stored_sessions(spark, scratch_dir):
    days = [
        [("a", 0), ("a", 5), ("a", 20), ("b", 0), (None, 0), ("c", 1435)],
        [("a", 12), ("b", -3), (None, 100), ("c", 1442)],  # longer, an earlier start, a new one, across midnight
        [("a", 28), ("d", 0), ("a", 0)],  # the first is 8 minutes after the last point: a session of its own
    ]
    table = f"{scratch_dir}/table"
    publish(spark, scratch_dir, days[:2])
    keep_session_table(spark, scratch_dir, table)
    publish(spark, scratch_dir, days)
    found = log(keep_session_table(spark, scratch_dir, table))
    assert found == sorted([
        (0, "insert", "a", "m0", "m5", 2), (0, "insert", "a", "m20", "m20", 1), (0, "insert", "b", "m0", "m0", 1),
        (0, "insert", "-", "m0", "m0", 1), (0, "insert", "c", "m1435", "m1435", 1),
        (1, "update", "a", "m0", "m12", 3), (1, "insert", "-", "m100", "m100", 1), (1, "update", "c", "m1435", "m1442", 2),
        (1, "insert", "b", "m-3", "m0", 2), (1, "delete", "b", "m0", "m0", 1),
        (2, "update", "a", "m0", "m12", 4), (2, "insert", "a", "m28", "m28", 1), (2, "insert", "d", "m0", "m0", 1),
    ])
    assert log(keep_session_table(spark, scratch_dir, table)) == found
    assert log(session_log(spark, table)) == found

    publish(spark, scratch_dir, [[], [], [], [("a", 16)]])
    keep_session_table(spark, scratch_dir, table)
    stored = sorted((r.ride_id or "-", r["first"].status, r["last"].status, r.n) for r in session_table(spark, table).collect())
    assert stored == sorted([
        ("a", "m0", "m20", 6), ("a", "m28", "m28", 1), ("b", "m-3", "m0", 2), ("-", "m0", "m0", 1), ("-", "m100", "m100", 1),
        ("c", "m1435", "m1442", 2), ("d", "m0", "m0", 1),
    ])


def test_a_day_before_the_last_is_refused(spark, scratch_dir):
    publish(spark, scratch_dir, [[], [("a", 0)]])
    keep_session_table(spark, scratch_dir, f"{scratch_dir}/table")
    publish(spark, scratch_dir, [[("a", 0)], [("a", 0)]])
    with pytest.raises(ValueError, match="before the last"):
        keep_session_table(spark, scratch_dir, f"{scratch_dir}/table")


@pytest.mark.parametrize("scale", ["odd"])
def test_the_log_leads_to_the_sessions_of_the_whole_feed(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    changes = keep_session_table(spark, tables).collect()
    table = {}
    for row in sorted(changes, key=lambda row: row.batch_day):
        key, session = (row.ride_id, row.window_start), tuple(row)[2:]
        assert (row.change == "insert") != (key in table)
        if row.change == "delete":
            assert table.pop(key) == session
        else:
            assert row.change == "insert" or table[key][5] < row["count"]
            table[key] = session
    wanted = feed.ride_point_sessions(spark, tables).drop("trigger")
    assert sorted(map(repr, table.values())) == sorted(repr(tuple(row)) for row in wanted.collect())
    assert {row.change for row in changes} >= {"insert", "update"}

