"""Hand-computed cases: parsing, sessions, summaries, ties, offsets, panes and audits."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.panes import pane_timing
from eventide.functions.timestamps import utc_text, with_point_time
from eventide.operators.audit import audit_instant, audit_window
from eventide.operators.sessions import fixed_windows, sessionize
from eventide.operators.summary import summary_projection
from eventide.plans.sessions import session_bounds, session_summary

RIDE = "277278c9-9e5e-4aa9-b1b9-3e38e2133e5f"


def _point(ride, idx, ts, status, lat=0.0, lon=0.0, meter=0.0, inc=0.1, passengers=1):
    # Made-up ride points for the test.
    return {"ride_id": ride, "point_idx": idx, "latitude": lat, "longitude": lon, "timestamp": ts,
            "meter_reading": meter, "meter_increment": inc, "ride_status": status,
            "passenger_count": passengers}


def _lines(spark, points, spaced=False):
    sep = (", ", ": ") if not spaced else (" ,  ", " :  ")
    rows = [(json.dumps(p, separators=sep),) for p in points]
    return spark.createDataFrame(rows, "value string")


def _points_df(spark, rows):
    df = spark.createDataFrame(rows, "ride_id string, point_idx bigint, timestamp string, ride_status string")
    return with_point_time(df)


def test_point_time_parses_offset_to_epoch_micros(spark):
    row = _points_df(spark, [("1", 0, "2023-04-21T16:17:09.7316-04:00", "pickup")]).first()
    assert row.event_micros == 1682108229731600
    assert row.local_text == "2023-04-21T16:17:09.731600-04:00"


@pytest.mark.parametrize("text,micros,local", [
    ("2023-04-21T16:17:00Z", 1682093820000000, "2023-04-21T16:17:00+00:00"),
    ("2023-04-21T16:17:00", 1682093820000000, "2023-04-21T16:17:00"),
    ("2023-04-21 12:17:00-0400", 1682093820000000, "2023-04-21T12:17:00-04:00"),
    ("2023-04-21T16:17:00.123456789+05:30", 1682074020123456, "2023-04-21T16:17:00.123456+05:30"),
    ("2024-02-29T00:00:00.5Z", 1709164800500000, "2024-02-29T00:00:00.500000+00:00"),
    ("2023-02-29T00:00:00Z", None, None),
    ("2023-04-21T24:00:00Z", None, None),
    ("2023-04-21T16:17:00.Z", None, None),
    ("2023-04-21T16:17:00+0400 ", None, None),
    (" 2023-04-21T16:17:00Z", None, None),
    ("2023-04-21T16:17:00\n", None, None),
    ("1682108229", None, None),
    ("", None, None),
    (None, None, None),
])
def test_point_time_rule(spark, text, micros, local):
    row = _points_df(spark, [("1", 0, text, "x")]).first()
    assert (row.event_micros, row.local_text, row.time_ok) == (micros, local, micros is not None)


def test_utc_text_drops_zero_fraction(spark):
    row = spark.range(1).select(
        utc_text(F.lit(1682109444731600)).alias("a"), utc_text(F.lit(1682093820000000)).alias("b")
    ).first()
    assert (row.a, row.b) == ("2023-04-21T20:37:24.731600Z", "2023-04-21T16:17:00Z")


def test_sessions_keep_keys_apart(spark):
    pts = _points_df(spark, [("1", 0, "1970-01-01T00:00:00Z", "a"), ("2", 0, "1970-01-01T00:00:01Z", "a")])
    got = {(r.ride_id, r.window_start, r.window_end, r["count"]) for r in session_bounds(pts).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {
        ("1", epoch, epoch + dt.timedelta(seconds=480), 1),
        ("2", epoch + dt.timedelta(seconds=1), epoch + dt.timedelta(seconds=481), 1),
    }


def _seconds(spark, seconds, **kw):
    rows = []
    for i, s in enumerate(seconds):
        whole = int(s)
        frac = round((s - whole) * 1e6)
        rows.append(("r", i, f"1970-01-01T{whole // 3600:02d}:{whole % 3600 // 60:02d}:{whole % 60:02d}.{frac:06d}Z", "x"))
    return session_bounds(_points_df(spark, rows), **kw).orderBy("window_start").collect()


def _us(row):
    base = dt.datetime(1970, 1, 1)
    return ((row.window_start - base) // dt.timedelta(microseconds=1), (row.window_end - base) // dt.timedelta(microseconds=1), row["count"])


@pytest.mark.parametrize("slice_seconds", [3600, 300, 1])
def test_gap_boundaries(spark, slice_seconds):
    assert [_us(r) for r in _seconds(spark, [0, 479.999999], slice_seconds=slice_seconds)] == [(0, 959999999, 2)]
    assert [_us(r) for r in _seconds(spark, [0, 480], slice_seconds=slice_seconds)] == [
        (0, 480000000, 1), (480000000, 960000000, 1)]
    assert [_us(r) for r in _seconds(spark, [0, 800, 400], slice_seconds=slice_seconds)] == [(0, 1280000000, 3)]


def test_long_session_spans_many_slices(spark):
    seconds = [i * 100 for i in range(200)]
    rows = _seconds(spark, seconds, slice_seconds=600)
    assert [_us(r) for r in rows] == [(0, 19900 * 1_000_000 + 480_000_000, 200)]


def test_summary_in_fixed_window_uses_payload_times(spark):
    a = ("A", 0, "2023-04-21T16:17:09.7316-04:00", "pickup")
    b = ("A", 58, "2023-04-21T16:21:23.22081-04:00", "enroute")
    c = ("A", 278, "2023-04-21T16:37:24.7316-04:00", "dropoff")
    pts = _points_df(spark, [a, b, c]).withColumn("window_clock", F.lit(0).cast("long"))
    windows = fixed_windows(pts, window_micros_col="window_clock")
    row = windows.select(*summary_projection(
        "ride_id", F.col("window_start_micros"), F.col("window_start_micros") + F.lit(60_000_000)
    )).first()
    assert row.asDict() == {
        "ride_id": "A", "min_timestamp": "2023-04-21T16:17:09.731600-04:00",
        "max_timestamp": "2023-04-21T16:37:24.731600-04:00", "init_status": "pickup",
        "end_status": "dropoff", "count": 3, "duration": 1215.0,
        "window_start": "1970-01-01T00:00:00Z", "window_end": "1970-01-01T00:01:00Z", "trigger": "ON TIME",
    }


SAMPLE = [(0, "17:09.7316"), (1, "17:14.1021"), (2, "17:18.47261"), (3, "17:22.84311"), (31, "19:25.21721"),
          (44, "20:22.03376"), (58, "21:23.22081"), (59, "21:27.59131"), (72, "22:24.40786"), (99, "24:22.41146"),
          (209, "32:23.16685"), (223, "33:24.3539"), (237, "34:25.54095"), (264, "36:23.54455"), (278, "37:24.7316")]


def test_tie_goes_to_highest_point_index_at_both_ends(spark):
    pts = _points_df(spark, [("t", 1, "2023-04-21T16:17:00Z", "pickup"), ("t", 2, "2023-04-21T12:17:00-04:00", "dropoff"),
                             ("t", None, "2023-04-21T16:17:00Z", "nullidx")])
    row = session_summary(pts).first()
    assert (row.init_status, row.end_status) == ("dropoff", "dropoff")
    assert row.min_timestamp == row.max_timestamp == "2023-04-21T12:17:00-04:00"
    assert row.duration == 0.0


def test_duplicates_count_and_offsetless_text_round_trips(spark):
    same = ("d", 1, "2023-04-21T16:17:00", "pickup")
    row = session_summary(_points_df(spark, [same, same])).first()
    assert row["count"] == 2
    assert row.min_timestamp == "2023-04-21T16:17:00" and row.window_start == "2023-04-21T16:17:00Z"


def test_pane_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "code int")
    assert [r.t for r in df.select(pane_timing(F.col("code")).alias("t")).collect()] == [
        "EARLY", "ON TIME", "LATE", "UNKNOWN", "UNKNOWN"]


def test_audit_instant_and_window(spark):
    start = 1682109444731600
    df = spark.createDataFrame(
        [(start, start + 30_000_000), (1703980800000000, None), (1703980800000001, None), (None, None)],
        "t bigint, e bigint",
    )
    a = audit_instant(F.col("t"))
    w = audit_window(F.col("t"), F.col("e"))
    rows = df.select(a["suspicious"].alias("s"), a["rfc3339"].alias("r"), a["missing"].alias("m"),
                     w["last_instant_time"].alias("last"), w["suspicious"].alias("ws")).collect()
    assert rows[0].r == "2023-04-21T20:37:24.731600Z" and not rows[0].s and not rows[0].ws
    assert rows[0].last == dt.datetime(2023, 4, 21, 20, 37, 54, 731599)
    assert not rows[1].s and rows[1].r == "2023-12-31T00:00:00Z"
    assert rows[2].s and rows[2].r is None
    assert rows[3].s and rows[3].m


def test_sessionize_output_has_no_point_lists(spark):
    pts = _points_df(spark, [("1", 0, "1970-01-01T00:00:00Z", "a")])
    plan = sessionize(pts.where("time_ok"))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_left_out_rows_are_reported_through_an_observation(spark, data_root):
    import os

    from pyspark.sql import Observation

    from eventide.plans import feed

    tables = os.path.join(data_root, "sf0.01")
    seen = Observation("time_quality")
    feed.ride_point_sessions(spark, tables, observation=seen).write.format("noop").mode("overwrite").save()
    counters = feed.timestamp_counters(spark, tables).first().asDict()
    assert seen.get == counters
    arrival = Observation("arrival_quality")
    feed.arrival_window_summary(spark, tables, observation=arrival).write.format("noop").mode("overwrite").save()
    assert arrival.get == counters
