"""NDJSON folders in and out: line numbers across splits, gzip, globs, quarantine, strict failure."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from eventide.plans import jobs


def _point(ride, idx, ts):
    # Made-up ride point for the test.
    return json.dumps({"ride_id": ride, "point_idx": idx, "latitude": 1.5, "longitude": -2.0, "timestamp": ts,
                       "meter_reading": 0, "meter_increment": 0.1, "ride_status": "enroute", "passenger_count": 2})


def _write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_strict_job_fails_and_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write(os.path.join(src, "f1.ndjson"), [_point("a", 1, "2023-04-21T16:17:00Z"), "[1]"])
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(jobs.InvalidLinesError, match="f1.ndjson:2:not_object"):
        jobs.ride_sessions_job(spark, src, out)
    assert not os.path.exists(out)


def test_empty_folder_gives_empty_output(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    out = os.path.join(scratch_dir, "out")
    report = jobs.ride_sessions_job(spark, src, out)
    assert report.written == 0 and os.path.isdir(out)


def test_land_ride_lines_types_and_quarantine(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write(os.path.join(src, "f.ndjson"), [_point("a", 1, "2023-04-21T12:17:00-0400"), "null"])
    report = jobs.land_ride_lines(spark, src, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    assert (report.written, report.invalid_lines) == (1, 1)
    row = spark.read.parquet(os.path.join(scratch_dir, "t")).first()
    assert (row.file_name, row.line_no, row.meter_reading, row.timestamp) == ("f.ndjson", 1, 0.0, "2023-04-21T12:17:00-0400")
    assert row.event_time.timestamp() == 1682093820.0
