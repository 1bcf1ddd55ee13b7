"""Rendered times never depend on the session time zone."""

from __future__ import annotations

import os

from eventide.config import RECOMMENDED_CONF, configure
from eventide.plans import events, feed


def _texts(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_text_outputs_are_the_same_in_any_session_zone(spark, data_root):
    tables = os.path.join(data_root, "odd")
    jobs = (feed.ride_point_sessions, feed.normalize_timestamps, events.event_sessions)
    cols = {feed.normalize_timestamps: ["msg_id", "event_micros", "local_text", "utc_text"]}
    before = {job: _texts(job(spark, tables).select(*cols.get(job, ["*"]))) for job in jobs}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for job in jobs:
            assert _texts(job(spark, tables).select(*cols.get(job, ["*"]))) == before[job], job.__name__
    finally:
        configure(spark)


def test_configure_applies_the_profile(spark):
    configure(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
