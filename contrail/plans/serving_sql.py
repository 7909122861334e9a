"""Reference SQL for the serving tables (DuckDB, tables as views)."""

from __future__ import annotations

from contrail.plans.flights_sql import ONTIME_CTE
from contrail.plans.journeys_sql import ROUTE_SCHEDULE_JOB


def _board_rows(group: str, member: str, measure: str, select: str) -> str:
    return ONTIME_CTE + f"""
, stats AS (
  SELECT {group}, {member}, sum({measure}) / count(*) AS avg_delay
  FROM ontime GROUP BY {group}, {member}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY avg_delay, {member}) AS rank
  FROM stats
), board AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT {select} FROM board
"""


PUBLISH_ORIGIN_AIRLINE = _board_rows(
    "origin", "carrier", "dep_delay", "origin, carrier, CAST(avg_delay AS FLOAT) AS avg_delay")
PUBLISH_ORIGIN_DESTINATION = _board_rows(
    "origin", "dest", "dep_delay",
    "origin, dest AS destination, CAST(avg_delay AS FLOAT) AS avg_delay")
PUBLISH_TOP_CARRIERS_ROUTE = _board_rows(
    "origin, dest", "carrier", "arr_delay",
    "origin || ':' || dest AS route, carrier, CAST(avg_delay AS FLOAT) AS avg_delay")
PUBLISH_ROUTE_SCHEDULE = ROUTE_SCHEDULE_JOB

# The new board as published rows, for merging into board_snapshot.
_NEW_ROWS = PUBLISH_ORIGIN_AIRLINE.replace(
    "SELECT origin, carrier, CAST(avg_delay AS FLOAT) AS avg_delay FROM board",
    ", new_rows AS (SELECT origin, carrier, CAST(avg_delay AS FLOAT) AS avg_delay FROM board)")

UPSERT_RESULTS = _NEW_ROWS + """
SELECT DISTINCT origin, carrier, avg_delay FROM (
  SELECT origin, carrier, avg_delay FROM board_snapshot
  UNION ALL SELECT origin, carrier, avg_delay FROM new_rows)
"""

REPLACE_BOARD_PER_ORIGIN = _NEW_ROWS + """
SELECT origin, carrier, avg_delay FROM board_snapshot
WHERE origin IS NULL OR origin NOT IN (SELECT origin FROM new_rows)
UNION ALL
SELECT DISTINCT origin, carrier, avg_delay FROM new_rows
"""

LOOKUP_LEADERBOARD = """
SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay, carrier) AS INTEGER)
       AS position, carrier, avg_delay
FROM board_snapshot
"""
