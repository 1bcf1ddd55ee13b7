"""Reference SQL (DuckDB dialect) for the audit jobs in :mod:`eventide.plans.taps`.

Each constant is a complete query over a view named ``element_taps`` with the
default audit range, 2023-01-01T00:00:00Z to 2023-12-31T00:00:00Z.
"""

from __future__ import annotations

from eventide.plans.feed_sql import _utc

_MIN = 1672531200000000
_MAX = 1703980800000000

AUDIT_TIMESTAMPS_SQL = f"""
SELECT tap_id, event_micros, event_micros IS NULL AS timestamp_missing,
  coalesce(event_micros < {_MIN} OR event_micros > {_MAX}, true) AS timestamp_suspicious,
  CASE WHEN event_micros BETWEEN {_MIN} AND {_MAX} THEN {_utc('event_micros')} END AS rfc3339,
  CASE WHEN event_micros BETWEEN {_MIN} AND {_MAX} THEN make_timestamp(event_micros) END AS utc_time
FROM element_taps
"""


def _inside(expr: str) -> str:
    return f"CASE WHEN {expr} > {_MIN} AND {expr} < {_MAX} THEN make_timestamp({expr}) END"


AUDIT_WINDOWS_SQL = f"""
SELECT tap_id, window_start_micros, window_end_micros,
  (window_start_micros IS NULL OR window_end_micros IS NULL) AS window_missing,
  coalesce(window_start_micros < {_MIN} OR window_end_micros > {_MAX}, true) AS window_suspicious,
  CASE WHEN window_start_micros IS NOT NULL THEN window_end_micros - 1 END AS last_instant_micros,
  {_inside('window_start_micros')} AS start_time,
  {_inside('window_end_micros')} AS end_time,
  CASE WHEN window_start_micros IS NOT NULL THEN {_inside('window_end_micros - 1')} END AS last_instant_time
FROM element_taps
"""

PANE_TIMING_SQL = """
SELECT tap_id, pane_code,
  CASE pane_code WHEN 0 THEN 'EARLY' WHEN 1 THEN 'ON TIME' WHEN 2 THEN 'LATE' ELSE 'UNKNOWN' END AS timing
FROM element_taps WHERE stage = 'grouped'
"""
