"""Reference SQL for the flight queries, written for DuckDB over the feed tables
registered as views under their own names. The tests run each statement and
compare its rows with the Spark query of the same name. The line formats are the
library's own, rewritten for RE2 by :func:`contrail.plans.sql_formats.re2`.
"""

from __future__ import annotations

from contrail.functions import patterns
from contrail.plans.sql_formats import re2
from contrail.plans.sql_formats import sql_str as _sql_str

_PAIR = _sql_str(re2(patterns.AIRPORT_PAIR))
_ONTIME = _sql_str(re2(patterns.ONTIME))
_ONTIME_STRICT = _sql_str(re2(patterns.ONTIME_STRICT_CARRIER))

# Accepted route lines.
PAIRS_CTE = f"""
WITH pairs AS (
  SELECT msg_id,
         regexp_extract(value, {_PAIR}, 1) AS origin,
         regexp_extract(value, {_PAIR}, 2) AS dest
  FROM airport_pair_feed
  WHERE value IS NOT NULL AND regexp_matches(value, {_PAIR})
)
"""


def _ontime_cte(pattern: str) -> str:
    return f"""
WITH ontime AS (
  SELECT msg_id,
         TRY_CAST(regexp_extract(value, {pattern}, 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(value, {pattern}, 2) AS INTEGER) AS month,
         TRY_CAST(regexp_extract(value, {pattern}, 3) AS INTEGER) AS day_of_month,
         CAST(TRY_STRPTIME(regexp_extract(value, {pattern}, 4), '%Y-%m-%d') AS DATE) AS flight_date,
         regexp_extract(value, {pattern}, 5) AS carrier,
         regexp_extract(value, {pattern}, 6) AS origin,
         regexp_extract(value, {pattern}, 7) AS dest,
         TRY_CAST(regexp_extract(value, {pattern}, 8) AS DOUBLE) AS dep_delay,
         TRY_CAST(regexp_extract(value, {pattern}, 9) AS DOUBLE) AS arr_delay
  FROM flight_feed
  WHERE value IS NOT NULL AND NOT contains(value, 'UniqueCarrier')
    AND regexp_matches(value, {pattern})
)
"""


# Accepted on-time lines (carriers may hold spaces), headers dropped.
ONTIME_CTE = _ontime_cte(_ONTIME)
# Accepted on-time lines with whitespace-free carriers.
ONTIME_STRICT_CTE = _ontime_cte(_ONTIME_STRICT)

INGEST_AIRPORT_PAIRS = PAIRS_CTE + "SELECT msg_id, origin, dest FROM pairs"

INGEST_ONTIME = ONTIME_CTE + "SELECT * FROM ontime"

INGEST_ONTIME_STRICT_CARRIER = ONTIME_STRICT_CTE + "SELECT msg_id, carrier, arr_delay FROM ontime"

DROP_HEADER_LINES = """
SELECT msg_id, value FROM flight_feed
WHERE value IS NOT NULL AND NOT contains(value, 'UniqueCarrier')
"""

QUARANTINE_MALFORMED = f"""
SELECT msg_id, value, CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM flight_feed
WHERE value IS NULL
   OR (NOT contains(value, 'UniqueCarrier') AND NOT regexp_matches(value, {_ONTIME}))
"""

DEDUPE_FEED_RECORDS = """
SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, ingested_at, msg_key, value
FROM flight_feed
"""

DECODE_FEED_RECORDS = """
SELECT topic, kafka_partition, kafka_offset, ingested_at, value AS line
FROM flight_feed WHERE value IS NOT NULL
"""

DEPARTURES_BY_AIRPORT = PAIRS_CTE + "SELECT origin, count(*) AS n FROM pairs GROUP BY origin"

ARRIVALS_BY_AIRPORT = PAIRS_CTE + "SELECT dest, count(*) AS n FROM pairs GROUP BY dest"


def _stats(keys: str, measure: str) -> str:
    return ONTIME_CTE + f"""
SELECT {keys}, count(*) AS n, sum({measure}) AS sum_delay, sum({measure}) / count(*) AS avg_delay
FROM ontime GROUP BY {keys}
"""


CARRIER_ARRIVAL_DELAY = _stats("carrier", "arr_delay")
ORIGIN_CARRIER_DELAY = _stats("origin, carrier", "dep_delay")
ORIGIN_DEST_DELAY = _stats("origin, dest", "dep_delay")
ROUTE_CARRIER_DELAY = _stats("origin, dest, carrier", "arr_delay")

TOP_ORIGIN_AIRPORTS = PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS rank,
       origin, count(*) AS n
FROM pairs GROUP BY origin ORDER BY rank LIMIT 10
"""

TOP_DEST_AIRPORTS = PAIRS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dest) AS INTEGER) AS rank,
       dest, count(*) AS n
FROM pairs GROUP BY dest ORDER BY rank LIMIT 10
"""


def _top_carriers(cte: str) -> str:
    return cte + """
, stats AS (
  SELECT carrier, count(*) AS n, sum(arr_delay) AS sum_delay,
         sum(arr_delay) / count(*) AS avg_delay
  FROM ontime GROUP BY carrier
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay, carrier) AS INTEGER) AS rank,
       carrier, n, sum_delay, avg_delay
FROM stats ORDER BY rank LIMIT 10
"""


TOP_ONTIME_CARRIERS = _top_carriers(ONTIME_CTE)
ONTIME_CARRIERS_JOB = _top_carriers(ONTIME_STRICT_CTE)


def _board(group: str, member: str, measure: str) -> str:
    return ONTIME_CTE + f"""
, stats AS (
  SELECT {group}, {member}, count(*) AS n, sum({measure}) / count(*) AS avg_delay
  FROM ontime GROUP BY {group}, {member}
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY avg_delay, {member})
                 AS INTEGER) AS rank
  FROM stats
)
SELECT {group}, rank, {member}, n, avg_delay FROM ranked WHERE rank <= 10
"""


TOP_CARRIERS_BY_ORIGIN = _board("origin", "carrier", "dep_delay")
TOP_DESTINATIONS_BY_ORIGIN = _board("origin", "dest", "dep_delay")
TOP_CARRIERS_BY_ROUTE = _board("origin, dest", "carrier", "arr_delay")

BUSIEST_AIRPORTS_JOB = PAIRS_CTE + """
, dep AS (SELECT origin AS airport, count(*) AS n FROM pairs GROUP BY origin),
  arr AS (SELECT dest AS airport, count(*) AS n FROM pairs GROUP BY dest),
  ranked AS (
    SELECT 'departures' AS direction,
           CAST(row_number() OVER (ORDER BY n DESC, airport) AS INTEGER) AS rank, airport, n
    FROM dep
    UNION ALL
    SELECT 'arrivals', CAST(row_number() OVER (ORDER BY n DESC, airport) AS INTEGER), airport, n
    FROM arr)
SELECT direction, rank, airport, n FROM ranked WHERE rank <= 10
"""

ALL_FLIGHT_BOARDS_JOB = ONTIME_CTE + """
, a AS (SELECT origin, carrier, count(*) AS n, sum(dep_delay) / count(*) AS avg_delay,
               row_number() OVER (PARTITION BY origin
                                  ORDER BY sum(dep_delay) / count(*), carrier) AS rank
        FROM ontime GROUP BY origin, carrier),
  b AS (SELECT origin, dest, count(*) AS n, sum(dep_delay) / count(*) AS avg_delay,
               row_number() OVER (PARTITION BY origin
                                  ORDER BY sum(dep_delay) / count(*), dest) AS rank
        FROM ontime GROUP BY origin, dest),
  c AS (SELECT origin, dest, carrier, count(*) AS n, sum(arr_delay) / count(*) AS avg_delay,
               row_number() OVER (PARTITION BY origin, dest
                                  ORDER BY sum(arr_delay) / count(*), carrier) AS rank
        FROM ontime GROUP BY origin, dest, carrier)
SELECT 'origin_airline' AS board, origin AS group_key, carrier AS member,
       CAST(rank AS INTEGER) AS rank, n, avg_delay FROM a WHERE rank <= 10
UNION ALL
SELECT 'origin_destination', origin, dest, CAST(rank AS INTEGER), n, avg_delay
FROM b WHERE rank <= 10
UNION ALL
SELECT 'top_carriers_route', origin || ':' || dest, carrier, CAST(rank AS INTEGER), n, avg_delay
FROM c WHERE rank <= 10
"""


def _validation_sql() -> str:
    from contrail.plans.journeys_sql import LEGS_CTE
    from contrail.plans.weblogs_sql import REQUESTS_CTE
    legs = LEGS_CTE.replace("WITH parts AS", "WITH sched_parts AS").replace(
        "FROM parts", "FROM sched_parts")
    reqs = REQUESTS_CTE.replace("WITH parsed AS", ", parsed AS")
    return legs + reqs + f"""
, ontime_ok AS (
  SELECT msg_id FROM flight_feed
  WHERE value IS NOT NULL AND NOT contains(value, 'UniqueCarrier')
    AND regexp_matches(value, {_ONTIME})
), pairs_ok AS (
  SELECT msg_id FROM airport_pair_feed WHERE value IS NOT NULL AND regexp_matches(value, {_PAIR})
)
SELECT 'flight_feed' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE contains(value, 'UniqueCarrier')) AS headers,
       (SELECT count(*) FROM ontime_ok) AS accepted,
       count(*) - count(*) FILTER (WHERE contains(value, 'UniqueCarrier'))
         - (SELECT count(*) FROM ontime_ok) AS rejected,
       count(*) - count(DISTINCT msg_id) AS repeated
FROM flight_feed
UNION ALL
SELECT 'schedule_feed', count(*), count(*) FILTER (WHERE contains(value, 'UniqueCarrier')),
       (SELECT count(*) FROM legs),
       count(*) - count(*) FILTER (WHERE contains(value, 'UniqueCarrier')) - (SELECT count(*) FROM legs),
       count(*) - count(DISTINCT msg_id)
FROM schedule_feed
UNION ALL
SELECT 'airport_pair_feed', count(*), 0, (SELECT count(*) FROM pairs_ok),
       count(*) - (SELECT count(*) FROM pairs_ok), count(*) - count(DISTINCT msg_id)
FROM airport_pair_feed
UNION ALL
SELECT 'access_log_lines', count(*), 0, (SELECT count(*) FROM requests),
       count(*) - (SELECT count(*) FROM requests), count(*) - count(DISTINCT line_id)
FROM access_log_lines
"""


# Headers, accepted, rejected and repeated captures per raw feed.
VALIDATION_SUMMARY = _validation_sql()

# Flights and mean arrival delay per carrier and week (Monday) of flight date.
CARRIER_WEEKLY_DELAY_TREND = ONTIME_CTE + """
SELECT carrier, CAST(date_trunc('week', flight_date) AS DATE) AS week_start, count(*) AS n,
       sum(arr_delay) / count(*) AS avg_delay
FROM ontime GROUP BY carrier, week_start
"""

# The busiest airports and the most punctual carriers in one table.
LIVE_RANKINGS = f"""
SELECT direction AS ranking, rank, airport AS member, n, CAST(NULL AS DOUBLE) AS avg_delay
FROM ({BUSIEST_AIRPORTS_JOB})
UNION ALL
SELECT 'ontime_carriers', rank, carrier, n, avg_delay FROM ({ONTIME_CARRIERS_JOB})
"""

# Day by day, the carriers whose place on an origin's board of all earlier records differs
# from the day before.
BOARD_CHANGES = ONTIME_CTE + """
, captured AS (SELECT DISTINCT msg_id, CAST(ingested_at AS DATE) AS day FROM flight_feed)
, rows AS (SELECT day, origin, carrier, CAST(dep_delay AS DECIMAL(28,10)) AS delay
           FROM ontime JOIN captured USING (msg_id))
, days AS (SELECT day, row_number() OVER (ORDER BY day) AS number
           FROM (SELECT DISTINCT day FROM captured))
, means AS (SELECT number, origin, carrier, CAST(sum(delay) AS DOUBLE) / count(*) AS avg_delay
            FROM days JOIN rows ON rows.day <= days.day GROUP BY number, origin, carrier)
, board AS (SELECT *, CAST(row_number() OVER (PARTITION BY number, origin
                                              ORDER BY avg_delay, carrier) AS INTEGER) AS rank
            FROM means QUALIFY rank <= 10)
, before AS (SELECT number + 1 AS number, origin, carrier, rank, avg_delay FROM board
             WHERE number < (SELECT max(number) FROM days))
SELECT day AS capture_day, origin, carrier,
       CASE WHEN b.rank IS NULL THEN 'entered' WHEN a.rank IS NULL THEN 'left' ELSE 'moved' END
         AS change,
       b.rank AS old_rank, a.rank AS new_rank, b.avg_delay AS old_avg_delay,
       a.avg_delay AS new_avg_delay
FROM before b FULL JOIN board a USING (number, origin, carrier) JOIN days USING (number)
WHERE b.rank IS DISTINCT FROM a.rank
"""
