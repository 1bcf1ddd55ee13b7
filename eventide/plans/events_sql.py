"""Reference SQL (DuckDB dialect) for the event-session jobs in :mod:`eventide.plans.events`.

Each constant is a complete query over a view named ``events``: every row
with a ``ts`` becomes a point of user ``user_id``, written at offset -04:00,
and the points are sessionised with the gap of the job.
"""

from __future__ import annotations

from eventide.plans.feed_sql import _SUMMARY_STATS, _utc, session_sql

_EVENT_SOURCE = f"""WITH timed AS (
  SELECT CAST(user_id AS VARCHAR) AS ride_id, event_id AS point_idx, event_type AS ride_status,
    epoch_us(ts) AS _us,
    regexp_replace(strftime(make_timestamp(epoch_us(ts) - 14400000000), '%Y-%m-%dT%H:%M:%S.%f'),
                   '[.]000000$', '') || '-04:00' AS _local
  FROM events WHERE ts IS NOT NULL
)"""


def _event_sessions(gap_micros: int) -> str:
    return session_sql(
        _EVENT_SOURCE,
        gap_micros,
        f"SELECT ride_id, {_SUMMARY_STATS},\n"
        f"  {_utc('min(_us)')} AS window_start, {_utc(f'max(_us) + {gap_micros}')} AS window_end,\n"
        "  'ON TIME' AS trigger",
    )


EVENT_SESSIONS_SQL = _event_sessions(480_000_000)
EVENT_SESSIONS_6H_SQL = _event_sessions(21_600_000_000)
