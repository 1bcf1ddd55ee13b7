"""Reference SQL (DuckDB dialect) for :mod:`eventide.plans.trips` and the landed points.

Each constant is a complete query over a view named ``ride_points``. Unlike the Spark plans,
it handles each ride's or session's points as one ordered list.
"""

from __future__ import annotations

from eventide.plans.feed_sql import FEED_SOURCE
from eventide.plans.trips import CANDIDATE_GAPS

_PAYLOAD = (
    'ride_id, point_idx, latitude, longitude, "timestamp", meter_reading, meter_increment, '
    "ride_status, passenger_count"
)

LAND_POINTS_ONCE_SQL = f"""
{FEED_SOURCE}
SELECT first(msg_id ORDER BY publish_time, msg_id) AS msg_id, {_PAYLOAD},
  min(publish_time) AS publish_time, make_timestamp(min(_us)) AS event_time, count(*) AS deliveries
FROM timed GROUP BY {_PAYLOAD}
"""

_SESSIONS = f"""
{FEED_SOURCE},
flagged AS (
  SELECT *, CASE WHEN _us - lag(_us) OVER (PARTITION BY ride_id ORDER BY _us) < 480000000 THEN 0 ELSE 1 END AS _opens
  FROM timed WHERE _us IS NOT NULL
),
numbered AS (
  SELECT *, sum(_opens) OVER (PARTITION BY ride_id ORDER BY _us
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _sid
  FROM flagged
)"""

SESSION_TRIPS_SQL = f"""
{_SESSIONS},
bounds AS (
  SELECT ride_id, _sid, min(_us) AS _from, max(_us) AS _to,
    max(meter_reading) FILTER (isfinite(meter_reading)) - min(meter_reading) FILTER (isfinite(meter_reading)) AS fare
  FROM numbered GROUP BY ride_id, _sid
),
located AS (
  SELECT *, row_number() OVER way AS _nth, row_number() OVER back AS _nth_last,
    lag(latitude) OVER way AS _lat, lag(longitude) OVER way AS _lon
  FROM numbered
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  WINDOW way AS (PARTITION BY ride_id, _sid ORDER BY _us, point_idx NULLS FIRST, latitude, longitude),
    back AS (PARTITION BY ride_id, _sid ORDER BY _us DESC, point_idx DESC NULLS LAST, latitude DESC, longitude DESC)
),
trips AS (
  SELECT ride_id, _sid,
    max(latitude) FILTER (_nth = 1) AS start_latitude, max(longitude) FILTER (_nth = 1) AS start_longitude,
    max(latitude) FILTER (_nth_last = 1) AS end_latitude, max(longitude) FILTER (_nth_last = 1) AS end_longitude,
    coalesce(sum(2 * 6371 * asin(sqrt(least(1.0, sin(radians(latitude - _lat) / 2) ** 2
      + cos(radians(latitude)) * cos(radians(_lat)) * sin(radians(longitude - _lon) / 2) ** 2)))
      ) FILTER (_lat IS NOT NULL), 0) AS distance_km
  FROM located GROUP BY ride_id, _sid
)
SELECT b.ride_id, make_timestamp(_from) AS window_start, make_timestamp(_to + 480000000) AS window_end,
  start_latitude, start_longitude, end_latitude, end_longitude, distance_km, fare,
  CASE WHEN _to > _from THEN distance_km / ((_to - _from) / 3.6e9) END AS speed_kmh
FROM bounds b LEFT JOIN trips t ON b._sid = t._sid AND b.ride_id IS NOT DISTINCT FROM t.ride_id
"""

BROKEN_TRIPS_SQL = f"""
{_SESSIONS},
bounds AS (SELECT ride_id, _sid, min(_us) AS _from FROM numbered GROUP BY ride_id, _sid),
steps AS (
  SELECT DISTINCT ride_id, _sid, _us, point_idx, ride_status,
    list_position(['pickup', 'enroute', 'dropoff'], ride_status) AS _kind
  FROM numbered WHERE ride_status IN ('pickup', 'enroute', 'dropoff')
),
pairs AS (
  SELECT ride_id, _sid, _us, ride_status AS _to, lag(ride_status) OVER way AS _before, row_number() OVER way AS _nth
  FROM steps WINDOW way AS (PARTITION BY ride_id, _sid ORDER BY _us, point_idx NULLS FIRST, _kind)
  UNION ALL
  SELECT ride_id, _sid, max(_us), NULL, arg_max(ride_status, (_us, coalesce(point_idx, -9e18::BIGINT), _kind)), count(*) + 1
  FROM steps GROUP BY ride_id, _sid
),
breaks AS (
  SELECT ride_id, _sid, arg_min({{'us': _us, 'from': _before, 'to': _to}}, _nth) AS _first
  FROM pairs
  WHERE CASE WHEN _before IS NULL OR _before = 'dropoff' THEN _to <> 'pickup' ELSE _to IS NULL OR _to = 'pickup' END
  GROUP BY ride_id, _sid
)
SELECT b.ride_id, make_timestamp(_from) AS window_start,
  _first IS NULL AND EXISTS (
    SELECT 1 FROM steps s WHERE s._sid = b._sid AND s.ride_id IS NOT DISTINCT FROM b.ride_id) AS complete,
  _first."from" AS from_status, _first."to" AS to_status, make_timestamp(_first.us) AS break_time
FROM bounds b LEFT JOIN breaks k ON b._sid = k._sid AND b.ride_id IS NOT DISTINCT FROM k.ride_id
"""

ACTIVE_RIDES_SQL = f"""
{_SESSIONS},
bounds AS (
  SELECT (min(_us) - (min(_us) % 60000000 + 60000000) % 60000000) AS _from,
    (max(_us) - (max(_us) % 60000000 + 60000000) % 60000000) AS _to
  FROM numbered GROUP BY ride_id, _sid
),
minutes AS (SELECT _from, _to, unnest(generate_series(_from, _to, 60000000)) AS _minute FROM bounds)
SELECT make_timestamp(_minute) AS minute, count(*) AS active,
  count(*) FILTER (_from = _minute) AS started, count(*) FILTER (_to = _minute) AS ended
FROM minutes GROUP BY _minute
"""

SESSION_GAP_STUDY_SQL = f"""
{FEED_SOURCE},
pairs AS (
  SELECT _us - lag(_us) OVER way AS _silence, row_number() OVER way = 1 AS _opens,
    coalesce(lag(ride_status) OVER way = 'dropoff', false) AS _dropoff, coalesce(ride_status = 'pickup', false) AS _pickup
  FROM timed WHERE _us IS NOT NULL
  WINDOW way AS (PARTITION BY ride_id ORDER BY _us, point_idx NULLS FIRST, ride_status NULLS FIRST)
)
SELECT gap_seconds, count(*) FILTER (_opens OR _silence >= gap_seconds * 1000000) AS sessions,
  count(*) FILTER (_silence >= gap_seconds * 1000000 AND NOT _dropoff AND NOT _pickup) AS cut_trips,
  count(*) FILTER (_silence < gap_seconds * 1000000 AND _dropoff AND _pickup) AS joined_trips
FROM pairs, (SELECT unnest({list(CANDIDATE_GAPS)}::BIGINT[]) AS gap_seconds) GROUP BY gap_seconds
"""

RIDE_ENCOUNTERS_SQL = f"""
{FEED_SOURCE},
located AS (
  SELECT DISTINCT ride_id, _us, latitude, longitude FROM timed
  WHERE _us IS NOT NULL AND ride_id IS NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
pairs AS (
  SELECT a.ride_id AS ride_a, b.ride_id AS ride_b, a._us AS _one, b._us AS _other,
    2 * 6371000 * asin(sqrt(least(1.0, sin(radians(b.latitude - a.latitude) / 2) ** 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS _m
  FROM located a JOIN located b ON b._us BETWEEN a._us - 60000000 AND a._us + 60000000 AND a.ride_id < b.ride_id
)
SELECT ride_a, ride_b, make_timestamp(min(least(_one, _other))) AS first_time,
  make_timestamp(max(greatest(_one, _other))) AS last_time, min(_m) AS closest_m
FROM pairs WHERE _m <= 100 GROUP BY ride_a, ride_b
"""
