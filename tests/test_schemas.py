"""Output columns and types of every batch job."""

from __future__ import annotations

import os

import pytest

from eventide.plans import  taps

SUMMARY = ("ride_id string, min_timestamp string, max_timestamp string, init_status string, end_status string, "
           "count bigint, duration double, window_start string, window_end string, trigger string")


def test_audit_report_holds_every_finding(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    reports = {r.tap_id: r.report for r in taps.audit_report(spark, tables).collect()}
    times = {r.tap_id: r for r in taps.audit_timestamps(spark, tables).collect()}
    windows = {r.tap_id: r for r in taps.audit_windows(spark, tables).collect()}
    raw = {r.tap_id: r for r in spark.read.parquet(os.path.join(tables, "element_taps.parquet")).collect()}
    assert reports.keys() == raw.keys()
    for tap_id, text in reports.items():
        assert raw[tap_id].element in text and f"stage: {raw[tap_id].stage}" in text
        t, w = times[tap_id], windows[tap_id]
        if t.event_micros is None:
            assert "no timestamp found" in text
        else:
            assert f"timestamp micros: {t.event_micros}" in text
            assert ("timestamp suspicious: yes" in text) == t.timestamp_suspicious
            if t.rfc3339:
                assert t.rfc3339 in text
        if w.window_missing:
            assert "no window found" in text
        for name in ("window_start_micros", "window_end_micros", "last_instant_micros"):
            value = getattr(w, name)
            if value is not None:
                assert str(value) in text
        assert ("window suspicious: yes" in text) == w.window_suspicious
