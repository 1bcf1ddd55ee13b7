"""Physical plans: pruned scans, no Python evaluation, shuffles keyed for skew."""

from __future__ import annotations

import os

from eventide.plans import events, feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_sessions_read_only_needed_columns(spark, data_root):
    plan = _plan(feed.ride_point_sessions(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<ride_id:string,point_idx:bigint,timestamp:string,ride_status:string>" in plan


def test_session_shuffles_are_keyed_by_ride_and_slice(spark, data_root):
    plan = _plan(events.event_sessions(spark, os.path.join(data_root, "sf0.01")))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "_slice" in exchanges[-1] and "_group" in exchanges[0]


def test_points_are_summed_up_before_session_windows_join_them(spark, data_root):
    plan = _plan(feed.ride_point_sessions(spark, os.path.join(data_root, "sf0.01"))).split("\n")
    first_window = max(at for at, line in enumerate(plan) if "Sessions" in line)
    keys = [line.split("functions=")[0] for line in plan[first_window:] if "Aggregate(key=" in line]
    assert any("session_window" not in key for key in keys)


def test_fixed_windows_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(feed.fixed_window_counts(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_count" in plan
