"""Sliced sessionisation against a brute-force gap rule on random keyed times."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.sessions import sessionize

GAP_S = 480
GAP = GAP_S * 1_000_000


def brute_force(rows):
    by_key = {}
    for key, t in rows:
        by_key.setdefault(key, []).append(t)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last >= GAP:
                out.append((key, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((key, start, last, n))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or "", r[1]))


def run(spark, rows, slice_seconds):
    df = spark.createDataFrame(
        [(k, i, t, f"t{i}", "s") for i, (k, t) in enumerate(rows)],
        "ride_id string, point_idx bigint, event_micros bigint, local_text string, ride_status string",
    )
    got = sessionize(df, slice_seconds=slice_seconds).select("ride_id", "first_micros", "last_micros", "n").collect()
    return sorted((tuple(r) for r in got), key=lambda r: (r[0] is None, r[0] or "", r[1]))


# Times are made up for the test: clustered so that gaps near 480 s, exact
# gaps, duplicates and slice edges all occur.
times = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(
            st.integers(0, 20_000).map(lambda s: s * 1_000_000),
            st.integers(0, 20_000_000_000),
            st.sampled_from([0, GAP, GAP - 1, 2 * GAP, 3_600_000_000, 3_600_000_000 - GAP, 3_600_000_000 + GAP]),
        ),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(rows=times, slice_seconds=st.sampled_from([1, 60, 479, 480, 481, 3600, 100_000]))
def test_sliced_sessions_equal_brute_force(spark, rows, slice_seconds):
    assert run(spark, rows, slice_seconds) == brute_force(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_busy_key_over_many_slices(spark, seed):
    rng = random.Random(seed)
    rows, t = [], 0
    for _ in range(3000):
        t += rng.choice([1_000_000, 30_000_000, 479_999_999, 480_000_000, 900_000_000])
        rows.append(("hot", t))
    rows += [("cold", rng.randrange(0, t)) for _ in range(200)]
    assert run(spark, rows, 600) == brute_force(rows)
