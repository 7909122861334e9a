"""Reference SQL for the journey queries (DuckDB, tables as views)."""

from __future__ import annotations

from contrail.functions import patterns
from contrail.plans.sql_formats import re2

_P = "'" + re2(patterns.SCHEDULE).replace("'", "''") + "'"

# Accepted schedule lines as typed legs.
LEGS_CTE = f"""
WITH parts AS (
  SELECT msg_id,
         regexp_extract(value, {_P}, ['y', 'm', 'd', 'dow', 'carrier', 'origin', 'dest',
                                      'dep_text', 'dep_delay_text', 'arr_text',
                                      'arr_delay_text', 'cancelled', 'diverted']) AS g
  FROM schedule_feed
  WHERE value IS NOT NULL AND NOT contains(value, 'UniqueCarrier')
    AND regexp_matches(value, {_P})
), raw AS (
  SELECT msg_id, TRY_CAST(g.y AS INTEGER) AS y, TRY_CAST(g.m AS INTEGER) AS m,
         TRY_CAST(g.d AS INTEGER) AS d, g.carrier AS carrier, g.origin AS origin,
         g.dest AS dest, g.dep_text AS dep_text, g.dep_delay_text AS dep_delay_text,
         g.arr_text AS arr_text, g.arr_delay_text AS arr_delay_text
  FROM parts
), typed AS (
  SELECT msg_id, carrier, origin, dest,
         CAST(TRY_STRPTIME(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') AS DATE) AS flight_date,
         CASE WHEN length(dep_text) = 4 AND CAST(substr(dep_text, 1, 2) AS INTEGER) <= 23
                   AND CAST(substr(dep_text, 3, 2) AS INTEGER) <= 59
              THEN CAST(substr(dep_text, 1, 2) AS INTEGER) * 60 + CAST(substr(dep_text, 3, 2) AS INTEGER)
         END AS dep_minute,
         CASE WHEN length(arr_text) = 4 AND CAST(substr(arr_text, 1, 2) AS INTEGER) <= 23
                   AND CAST(substr(arr_text, 3, 2) AS INTEGER) <= 59
              THEN CAST(substr(arr_text, 1, 2) AS INTEGER) * 60 + CAST(substr(arr_text, 3, 2) AS INTEGER)
         END AS arr_minute,
         length(arr_text) AS arr_len,
         TRY_CAST(trunc(TRY_CAST(dep_delay_text AS DOUBLE)) AS INTEGER) AS dep_delay,
         TRY_CAST(trunc(TRY_CAST(arr_delay_text AS DOUBLE)) AS INTEGER) AS arr_delay
  FROM raw
), legs AS (
  SELECT msg_id, flight_date, carrier, origin, dest, dep_minute, dep_delay, arr_minute, arr_delay
  FROM typed
  WHERE flight_date IS NOT NULL AND dep_minute IS NOT NULL
    AND (arr_len <> 4 OR arr_minute IS NOT NULL)
)
"""

INGEST_SCHEDULE = LEGS_CTE + "SELECT * FROM legs"


def _connections(gap: int, leg2_from: int) -> str:
    return f"""
, conn AS (
  SELECT a.msg_id AS msg_id1, b.msg_id AS msg_id2, a.origin, a.dest AS hub, b.dest,
         a.carrier AS carrier1, b.carrier AS carrier2, a.flight_date AS date1,
         b.flight_date AS date2, a.dep_minute AS dep_minute1, b.dep_minute AS dep_minute2,
         a.arr_delay AS arr_delay1, b.arr_delay AS arr_delay2, a.dep_delay AS dep_delay1
  FROM legs a JOIN legs b
    ON a.dest = b.origin AND b.flight_date = a.flight_date + INTERVAL ({gap}) DAY
   AND a.dep_minute < 720 AND b.dep_minute >= {leg2_from}
)
"""


_DOC = _connections(2, 721)
_CODED = _connections(-2, 780)

CONNECTING_FLIGHTS = LEGS_CTE + _DOC + "SELECT * FROM conn"
CONNECTING_FLIGHTS_AS_CODED = LEGS_CTE + _CODED + "SELECT * FROM conn"


def _scored(conn: str, leg1: str) -> str:
    return LEGS_CTE + conn + f"""
, scored AS (
  SELECT origin || '-' || dest AS route, hub, carrier1, carrier2,
         CAST(date1 AS DATE) AS date1, CAST(date2 AS DATE) AS date2,
         {leg1} + arr_delay2 AS delay
  FROM conn
)
"""


SCORED_CTE = _scored(_DOC, "arr_delay1")
SCORED_AS_CODED_CTE = _scored(_CODED, "dep_delay1")

SCORED_JOURNEYS = SCORED_CTE + "SELECT * FROM scored"

RANKED_JOURNEYS = SCORED_CTE + """
SELECT route, row_number() OVER (PARTITION BY route ORDER BY delay, date1, hub, carrier1, carrier2)
       AS rank, hub, carrier1, carrier2, date1, date2, delay
FROM scored
"""

_ROUTE_SCHEDULE = """
SELECT route, delay, hub, carrier1, carrier2, date1, date2 FROM (
  SELECT *, row_number() OVER (PARTITION BY route, delay ORDER BY date1, hub, carrier1, carrier2) AS rn
  FROM scored) WHERE rn = 1
"""

ROUTE_SCHEDULE = SCORED_CTE + _ROUTE_SCHEDULE
ROUTE_SCHEDULE_AS_CODED = SCORED_AS_CODED_CTE + _ROUTE_SCHEDULE

BEST_JOURNEY_PER_ROUTE = SCORED_CTE + """
SELECT route, hub, carrier1, carrier2, date1, date2, delay FROM (
  SELECT *, row_number() OVER (PARTITION BY route ORDER BY delay, date1, hub, carrier1, carrier2) AS rn
  FROM scored) WHERE rn = 1
"""

ROUTE_SCHEDULE_JOB = SCORED_CTE + """
SELECT route, CAST(delay AS FLOAT) AS delay, carrier1, carrier2,
       strftime(date1, '%Y-%m-%d') AS date1, strftime(date2, '%Y-%m-%d') AS date2
FROM (""" + _ROUTE_SCHEDULE + ")"

HUB_CONNECTION_CAPACITY = LEGS_CTE + """
, starts AS (SELECT dest AS hub, flight_date + INTERVAL 2 DAY AS day, count(*) AS first_legs
             FROM legs WHERE dep_minute < 720 GROUP BY ALL),
  ends AS (SELECT origin AS hub, flight_date AS day, count(*) AS second_legs
           FROM legs WHERE dep_minute >= 721 GROUP BY ALL)
SELECT coalesce(s.hub, e.hub) AS hub, CAST(coalesce(s.day, e.day) AS DATE) AS day,
       coalesce(first_legs, 0) AS first_legs, coalesce(second_legs, 0) AS second_legs,
       coalesce(first_legs, 0) * coalesce(second_legs, 0) AS pairs
FROM starts s FULL OUTER JOIN ends e ON s.hub = e.hub AND CAST(s.day AS DATE) = e.day
"""

# Per trip and start date the least delayed flight of each leg.
TRIP_PLANNER = LEGS_CTE + _DOC + """
SELECT origin, hub, dest, CAST(date1 AS DATE) AS date1, CAST(date2 AS DATE) AS date2,
       carrier1, dep_minute1, carrier2, dep_minute2,
       CAST(arr_delay1 AS BIGINT) + arr_delay2 AS delay
FROM conn
QUALIFY row_number() OVER (PARTITION BY origin, hub, dest, date1
  ORDER BY arr_delay1, dep_minute1, carrier1, arr_delay2, dep_minute2, carrier2) = 1
"""

# Connections of 30 to 239 minutes per hub and planned transfer time, and those missed.
MISSED_CONNECTIONS = LEGS_CTE + """
, timed AS (SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS midnight FROM legs)
, pairs AS (
  SELECT a.dest AS hub, a.arr_delay, b.dep_delay, b.midnight + b.dep_minute - a.midnight - a.arr_minute
         - CASE WHEN a.arr_minute < a.dep_minute THEN 1440 ELSE 0 END AS gap
  FROM timed a JOIN timed b ON a.dest = b.origin AND b.flight_date - a.flight_date BETWEEN 0 AND 2
  WHERE a.arr_minute IS NOT NULL AND gap >= 30 AND gap < 240
)
SELECT hub, CAST(gap - gap % 15 AS INTEGER) AS gap_from, count(*) AS n,
       count(*) FILTER (WHERE gap - arr_delay + dep_delay < 30) AS n_missed,
       n_missed / n AS missed_share
FROM pairs GROUP BY ALL
"""

# Earliest arrivals per day and pair of airports, and the fewest flights that reach them.
EARLIEST_ARRIVALS = LEGS_CTE.replace("WITH parts", "WITH RECURSIVE parts", 1) + """
, flights AS (
  SELECT DISTINCT flight_date, origin, dest, dep_minute,
         arr_minute + CASE WHEN arr_minute < dep_minute THEN 1440 ELSE 0 END AS arrival
  FROM legs WHERE arr_minute IS NOT NULL
), trips AS (
  SELECT flight_date, origin, dest, arrival, 1 AS legs FROM flights
  UNION
  SELECT t.flight_date, t.origin, f.dest, f.arrival, t.legs + 1
  FROM trips t JOIN flights f ON f.flight_date = t.flight_date AND f.origin = t.dest
                              AND f.dep_minute >= t.arrival + 30
)
SELECT flight_date, origin, dest, CAST(min(arrival) AS INTEGER) AS arrival,
       CAST(arg_min(legs, (arrival, legs)) AS INTEGER) AS legs
FROM trips WHERE origin <> dest GROUP BY ALL
"""
