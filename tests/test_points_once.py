"""Redelivered points in a stream, against a replay of one delivery after another."""

from __future__ import annotations

import datetime as dt
import os
import random

from eventide.sources.tables import RIDE_POINTS_SCHEMA
from eventide.streaming.points_once import read_copies, read_points_once, start_points_once_stream

NOON = dt.datetime(2023, 3, 5, 12)


def _deliveries():
    # Made-up points: most come several times, some with missing values or an unreadable time.
    draw = random.Random(3)
    rows = []
    for i in range(400):
        kind = min(draw.randrange(30), 12)
        payload = (
            None if kind == 3 else f"ride {kind}", None if kind == 4 else 1, float("nan") if kind == 5 else 1.5, 2.5,
            "soon" if kind == 6 else "2023-03-05T11:00:00Z", None, 0.1, "enroute", 1,
        )
        rows.append((i, *payload, NOON + dt.timedelta(seconds=60 * draw.randrange(600))))
    rows += rows[:20]
    return sorted(rows, key=lambda row: (row[-1], row[0]))


def _expected(rows, limit):
    last, landed = {}, []
    for row in rows:
        point = repr(row[1:-1])
        if point not in last or row[-1] - last[point] > dt.timedelta(seconds=limit):
            last[point] = row[-1]
            landed.append(row[0])
    return sorted(landed)


def _run(spark, folder, rows, cuts, limit):
    """Deliver ``rows`` cut at ``cuts``, with a restart of the job before every file."""
    source = os.path.join(folder, "landing")
    os.makedirs(source)
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        job = start_points_once_stream(spark, source, f"{folder}/table", f"{folder}/checkpoint", limit, partitions=2)
        try:
            spark.createDataFrame(rows[start:end], RIDE_POINTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            job.process_all_available()
        finally:
            job.stop()
    return job


def test_each_point_lands_once_within_the_limit(spark, scratch_dir):
    rows = _deliveries()
    for name, cuts, limit in [("whole", [], 7200), ("cut", [33, 34, 250], 7200), ("long", [200], 10**6)]:
        job = _run(spark, os.path.join(scratch_dir, name), rows, cuts, limit)
        landed = read_points_once(spark, job).collect()
        expected = _expected(rows, limit)
        assert sorted(row.msg_id for row in landed) == expected
        assert sum(row.copies for row in read_copies(spark, job).collect()) == len(rows) - len(expected)
        assert all((row.event_time is None) == (row.timestamp == "soon") for row in landed)
    assert len(expected) == 13


def test_a_folder_of_files_is_one_micro_batch(spark, scratch_dir):
    source, rows = os.path.join(scratch_dir, "landing"), _deliveries()
    os.makedirs(source)
    job = start_points_once_stream(
        spark, source, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", 7200, partitions=2, whole_folders=True
    )
    try:
        for number, part in enumerate([rows[:200], rows[200:]]):
            spark.createDataFrame(part, RIDE_POINTS_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/{number}")
            os.replace(f"{scratch_dir}/{number}", f"{source}/{number}")
            job.process_all_available()
    finally:
        job.stop()
    assert sorted(row.msg_id for row in read_points_once(spark, job).collect()) == _expected(rows, 7200)
    assert read_copies(spark, job).count() == 2
