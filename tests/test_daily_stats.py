"""Daily session KPIs against sessions computed by the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest

from eventide.plans import feed, feed_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_stats_match_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ride_points AS SELECT * FROM read_parquet('{tables}/ride_points.parquet')")
    rows = con.execute(feed_sql.RIDE_POINT_SESSIONS_SQL).fetchall()
    by_day: dict = {}
    for ride, *_, count, duration, window_start, _end, _trigger in rows:
        day = dt.date.fromisoformat(window_start[:10])
        entry = by_day.setdefault(day, {"sessions": 0, "points": 0, "rides": set(), "durations": []})
        entry["sessions"] += 1
        entry["points"] += count
        entry["rides"].add(ride)
        entry["durations"].append(duration)
    got = {r.day: r for r in feed.daily_session_stats(spark, tables).collect()}
    assert got.keys() == by_day.keys()
    for day, e in by_day.items():
        r = got[day]
        assert (r.sessions, r.points, r.rides) == (e["sessions"], e["points"], len(e["rides"]))
        assert math.isclose(r.mean_duration, float(np.mean(e["durations"])), rel_tol=1e-9, abs_tol=1e-9)
        values = sorted(e["durations"])
        for q, value in ((0.5, r.p50_duration), (0.95, r.p95_duration)):
            rank = np.searchsorted(values, value, side="right")
            slack = max(1, math.ceil(len(values) / feed.PERCENTILE_ACCURACY))
            assert abs(rank - math.ceil(q * len(values))) <= slack + 1, (day, q)
