"""Reference SQL for the streaming queries (DuckDB, tables as views): the final
result of each stream equals a query over the whole table."""

from __future__ import annotations

from contrail.plans import flights_sql, journeys_sql, serving_sql, weblogs_sql, words_sql

TEXT_LINE_SOURCE = "SELECT line_id, received_at, value FROM text_lines"

STREAM_RUNNING_COUNTS = flights_sql.DEPARTURES_BY_AIRPORT
STREAM_TOP_K = flights_sql.TOP_ORIGIN_AIRPORTS
STREAM_RUNNING_MEAN = flights_sql.CARRIER_ARRIVAL_DELAY
STREAM_LEADERBOARD = flights_sql.TOP_CARRIERS_BY_ORIGIN
STREAM_SIZE_STATS = weblogs_sql.CONTENT_SIZE_STATS
STREAM_FREQUENT_IPS = weblogs_sql.FREQUENT_IPS
STREAM_SEEDED_WORD_COUNTS = words_sql.SEEDED_WORD_COUNT_JOB
ORIGIN_CARRIER_BOARD_JOB = serving_sql.PUBLISH_ORIGIN_AIRLINE
ORIGIN_DESTINATION_BOARD_JOB = serving_sql.PUBLISH_ORIGIN_DESTINATION
ROUTE_CARRIER_BOARD_JOB = serving_sql.PUBLISH_TOP_CARRIERS_ROUTE
ACCESS_LOG_REPORT_JOB = weblogs_sql.CONTENT_SIZE_STATS
STREAM_JOURNEYS = journeys_sql.SCORED_JOURNEYS

# Accepted on-time lines with their capture time, per 10-second capture interval.
_ONTIME_TIMED = flights_sql.ONTIME_CTE.replace("SELECT msg_id,", "SELECT msg_id, ingested_at,", 1)

STREAM_LEADERBOARD_AS_CODED = _ONTIME_TIMED + """
, entries AS (
  SELECT origin, carrier, time_bucket(INTERVAL '10 seconds', ingested_at) AS batch_start,
         count(*) AS n, sum(dep_delay) / count(*) AS avg_delay
  FROM ontime GROUP BY origin, carrier, batch_start
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay, batch_start, carrier)
                 AS INTEGER) AS rank
  FROM entries)
SELECT origin, rank, carrier, batch_start, n, avg_delay FROM ranked WHERE rank <= 10
"""

_LEGS_TIMED = (journeys_sql.LEGS_CTE
               .replace("  SELECT msg_id,\n         regexp_extract",
                        "  SELECT msg_id, ingested_at,\n         regexp_extract", 1)
               .replace("  SELECT msg_id, TRY_CAST(g.y", "  SELECT msg_id, ingested_at, TRY_CAST(g.y", 1)
               .replace("  SELECT msg_id, carrier, origin, dest,\n",
                        "  SELECT msg_id, ingested_at, carrier, origin, dest,\n", 1)
               .replace("  SELECT msg_id, flight_date, carrier",
                        "  SELECT msg_id, time_bucket(INTERVAL '10 seconds', ingested_at) AS batch_start,"
                        " flight_date, carrier", 1))

STREAM_JOURNEYS_AS_CODED = _LEGS_TIMED + """
SELECT a.batch_start, a.origin || '-' || b.dest AS route, a.dest AS hub, a.carrier AS carrier1,
       b.carrier AS carrier2, a.flight_date AS date1, b.flight_date AS date2,
       a.dep_delay + b.arr_delay AS delay
FROM legs a JOIN legs b
  ON a.dest = b.origin AND b.flight_date = a.flight_date + INTERVAL (-2) DAY
 AND a.batch_start = b.batch_start AND a.dep_minute < 720 AND b.dep_minute >= 780
"""
