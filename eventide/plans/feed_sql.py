"""Reference SQL (DuckDB dialect) for the ride-feed jobs in :mod:`eventide.plans.feed`.

Each constant is a complete query over a view named ``ride_points`` and
states, independently of the Spark plan, what the job returns. The tests run
both and compare the rows. The timestamp rule is restated here in SQL: the
shape is matched by a regular expression, the date must cast, and the
instant is assembled from its parts in integer microseconds.
"""

from __future__ import annotations

# Point time parsed from text: `_us` (instant, microseconds) and `_local`
# (wall clock at its own offset), both NULL for invalid text.
_PARSE = r"""
shaped AS (
  SELECT *, coalesce(regexp_matches("timestamp",
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$'),
      false) AS _ok
  FROM src
), parts AS (
  SELECT *,
    CASE WHEN _ok THEN try_cast(substr("timestamp", 1, 10) AS DATE) END AS _d,
    CASE WHEN _ok THEN CAST(substr("timestamp", 12, 2) AS BIGINT) END AS _hh,
    CASE WHEN _ok THEN CAST(substr("timestamp", 15, 2) AS BIGINT) END AS _mi,
    CASE WHEN _ok THEN CAST(substr("timestamp", 18, 2) AS BIGINT) END AS _ss,
    CASE WHEN _ok THEN substr(rpad(regexp_extract("timestamp", '^.{19}[.]([0-9]+)', 1), 9, '0'), 1, 6) END AS _frac,
    CASE WHEN _ok THEN regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) END AS _off,
    CASE WHEN _ok THEN replace(regexp_extract("timestamp", '([+-][0-9]{2}:?[0-9]{2})$', 1), ':', '') END AS _offd
  FROM shaped
), parsed AS (
  SELECT *,
    CASE WHEN _ok AND _d IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
          AND (_offd = '' OR (CAST(substr(_offd, 2, 2) AS INT) <= 23
                              AND CAST(substr(_offd, 4, 2) AS INT) <= 59))
      THEN date_diff('day', DATE '1970-01-01', _d) * 86400000000
         + (_hh * 3600 + _mi * 60 + _ss
            - CASE WHEN _offd = '' THEN 0
                   ELSE (CASE WHEN substr(_offd, 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(_offd, 2, 2) AS BIGINT) * 3600 + CAST(substr(_offd, 4, 2) AS BIGINT) * 60)
              END) * 1000000
         + CAST(_frac AS BIGINT)
    END AS _us
  FROM parts
), timed AS (
  SELECT *,
    CASE WHEN _us IS NOT NULL THEN
      substr("timestamp", 1, 10) || 'T' || substr("timestamp", 12, 8)
      || CASE WHEN _frac = '000000' THEN '' ELSE '.' || _frac END
      || CASE WHEN _off = '' THEN '' WHEN _off = 'Z' THEN '+00:00'
              ELSE substr(_off, 1, 1) || substr(_offd, 2, 2) || ':' || substr(_offd, 4, 2) END
    END AS _local
  FROM parsed
)"""


def _utc(expr: str) -> str:
    return (
        f"(regexp_replace(strftime(make_timestamp({expr}), '%Y-%m-%dT%H:%M:%S.%f'),"
        f" '[.]000000$', '') || 'Z')"
    )


# Status and text of the earliest and latest point; ties go to the highest
# point_idx (NULL lowest), then to the text and the status.
_FIRST_ORDER = "_us ASC, point_idx DESC NULLS LAST, _local ASC, ride_status ASC NULLS FIRST"
_LAST_ORDER = "_us DESC, point_idx DESC NULLS LAST, _local DESC, ride_status DESC NULLS LAST"

_SUMMARY_STATS = f"""
  first(_local ORDER BY {_FIRST_ORDER}) AS min_timestamp,
  first(_local ORDER BY {_LAST_ORDER}) AS max_timestamp,
  first(ride_status ORDER BY {_FIRST_ORDER}) AS init_status,
  first(ride_status ORDER BY {_LAST_ORDER}) AS end_status,
  count(*) AS count,
  (max(_us) - min(_us)) / 1e6 AS duration"""


def session_sql(source: str, gap_micros: int, select: str) -> str:
    """Sessions over ``points(ride_id, point_idx, ride_status, _us, _local)`` built by ``source``."""
    return f"""
{source},
points AS (SELECT ride_id, point_idx, ride_status, _us, _local FROM timed WHERE _us IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN _us - lag(_us) OVER (PARTITION BY ride_id ORDER BY _us) < {gap_micros}
                 THEN 0 ELSE 1 END AS _opens
  FROM points
),
numbered AS (
  SELECT *, sum(_opens) OVER (PARTITION BY ride_id ORDER BY _us
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _sid
  FROM flagged
)
{select}
FROM numbered GROUP BY ride_id, _sid
"""


FEED_SOURCE = "WITH src AS (SELECT * FROM ride_points),\n" + _PARSE

RIDE_POINT_SESSIONS_SQL = session_sql(
    FEED_SOURCE,
    480_000_000,
    f"SELECT ride_id, {_SUMMARY_STATS},\n"
    f"  {_utc('min(_us)')} AS window_start, {_utc('max(_us) + 480000000')} AS window_end,\n"
    "  'ON TIME' AS trigger",
)

SESSION_COUNTS_SQL = session_sql(
    FEED_SOURCE,
    480_000_000,
    "SELECT ride_id, make_timestamp(min(_us)) AS window_start,\n"
    "  make_timestamp(max(_us) + 480000000) AS window_end, count(*) AS count",
)

AUDIT_SESSION_WINDOWS_SQL = session_sql(
    FEED_SOURCE,
    480_000_000,
    "SELECT ride_id, make_timestamp(min(_us)) AS window_start,\n"
    "  make_timestamp(max(_us) + 480000000) AS window_end,\n"
    "  (min(_us) < 1672531200000000 OR max(_us) + 480000000 > 1703980800000000) AS window_suspicious,\n"
    "  CASE WHEN max(_us) + 479999999 > 1672531200000000 AND max(_us) + 479999999 < 1703980800000000\n"
    "       THEN make_timestamp(max(_us) + 479999999) END AS last_instant",
)

FIXED_WINDOW_SUMMARY_SQL = f"""
{FEED_SOURCE},
points AS (SELECT *, _us - (_us % 60000000 + 60000000) % 60000000 AS _w FROM timed WHERE _us IS NOT NULL)
SELECT ride_id, {_SUMMARY_STATS},
  {_utc('_w')} AS window_start, {_utc('_w + 60000000')} AS window_end, 'ON TIME' AS trigger
FROM points GROUP BY ride_id, _w
"""

FIXED_WINDOW_COUNTS_SQL = f"""
{FEED_SOURCE},
points AS (SELECT *, _us - (_us % 60000000 + 60000000) % 60000000 AS _w FROM timed WHERE _us IS NOT NULL)
SELECT ride_id, make_timestamp(_w) AS window_start, make_timestamp(_w + 60000000) AS window_end,
  count(*) AS count
FROM points GROUP BY ride_id, _w
"""

ARRIVAL_WINDOW_SUMMARY_SQL = f"""
{FEED_SOURCE},
lenient AS (
  SELECT ride_id, point_idx, ride_status,
    coalesce(_us, 286934400000000) AS _us, coalesce(_local, '1979-02-04T00:00:00') AS _local,
    epoch_us(publish_time) - (epoch_us(publish_time) % 60000000 + 60000000) % 60000000 AS _w
  FROM timed
)
SELECT ride_id, {_SUMMARY_STATS},
  {_utc('_w')} AS window_start, {_utc('_w + 60000000')} AS window_end, 'ON TIME' AS trigger
FROM lenient GROUP BY ride_id, _w
"""

TIMESTAMP_COUNTERS_SQL = f"""
{FEED_SOURCE}
SELECT count(_us) AS correct_timestamps, count(*) - count(_us) AS wrong_timestamps FROM timed
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
{FEED_SOURCE}
SELECT msg_id, "timestamp", _us AS event_micros, _local AS local_text,
  CASE WHEN _us IS NOT NULL THEN {_utc('_us')} END AS utc_text,
  make_timestamp(coalesce(_us, 286934400000000)) AS lenient_time
FROM timed
"""

AUDIT_RIDE_POINTS_SQL = f"""
{FEED_SOURCE}
SELECT msg_id, ride_id, _us AS event_micros, _us IS NULL AS timestamp_missing,
  coalesce(_us < 1672531200000000 OR _us > 1703980800000000, true) AS timestamp_suspicious,
  CASE WHEN _us BETWEEN 1672531200000000 AND 1703980800000000 THEN {_utc('_us')} END AS rfc3339
FROM timed
"""

SESSION_POINTS_SQL = f"""
{FEED_SOURCE},
points AS (SELECT msg_id, ride_id, point_idx, ride_status, _us FROM timed WHERE _us IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN _us - lag(_us) OVER (PARTITION BY ride_id ORDER BY _us) < 480000000
                 THEN 0 ELSE 1 END AS _opens
  FROM points
),
numbered AS (
  SELECT *, sum(_opens) OVER (PARTITION BY ride_id ORDER BY _us
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _sid
  FROM flagged
)
SELECT msg_id, ride_id, point_idx, ride_status, make_timestamp(_us) AS event_time,
  make_timestamp(min(_us) OVER (PARTITION BY ride_id, _sid)) AS window_start,
  make_timestamp(max(_us) OVER (PARTITION BY ride_id, _sid) + 480000000) AS window_end
FROM numbered
"""
