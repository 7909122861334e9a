"""Reference SQL for the access log queries (DuckDB, tables as views)."""

from __future__ import annotations

from contrail.functions import patterns
from contrail.plans.sql_formats import re2

_P = "'" + re2(patterns.ACCESS_LOG).replace("'", "''") + "'"

# Accepted request lines: the format matches and the size fits in 64 bits.
REQUESTS_CTE = f"""
WITH parsed AS (
  SELECT line_id,
         regexp_extract(value, {_P}, 1) AS ip_address,
         regexp_extract(value, {_P}, 2) AS client_identd,
         regexp_extract(value, {_P}, 3) AS user_id,
         regexp_extract(value, {_P}, 4) AS date_time,
         regexp_extract(value, {_P}, 5) AS method,
         regexp_extract(value, {_P}, 6) AS endpoint,
         regexp_extract(value, {_P}, 7) AS protocol,
         TRY_CAST(regexp_extract(value, {_P}, 8) AS INTEGER) AS response_code,
         TRY_CAST(regexp_extract(value, {_P}, 9) AS BIGINT) AS content_size
  FROM access_log_lines
  WHERE value IS NOT NULL AND regexp_matches(value, {_P})
), requests AS (SELECT * FROM parsed WHERE content_size IS NOT NULL)
"""

INGEST_ACCESS_LOG = REQUESTS_CTE + "SELECT * FROM requests"

CONTENT_SIZE_STATS = REQUESTS_CTE + """
SELECT count(*) AS n, CAST(sum(content_size) AS BIGINT) AS sum_size,
       min(content_size) AS min_size, max(content_size) AS max_size,
       CAST(floor(sum(content_size) / count(*)) AS BIGINT) AS avg_size
FROM requests HAVING count(*) > 0
"""

RESPONSE_CODE_COUNTS = REQUESTS_CTE + """
SELECT response_code, count(*) AS n FROM requests GROUP BY response_code
"""

REQUESTS_BY_IP = REQUESTS_CTE + "SELECT ip_address, count(*) AS n FROM requests GROUP BY ip_address"

ENDPOINT_COUNTS = REQUESTS_CTE + "SELECT endpoint, count(*) AS n FROM requests GROUP BY endpoint"

FREQUENT_IPS = REQUESTS_CTE + """
SELECT ip_address FROM requests GROUP BY ip_address HAVING count(*) > 10
"""


def _top_endpoints(direction: str) -> str:
    return REQUESTS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) {direction}, endpoint) AS INTEGER) AS rank,
       endpoint, count(*) AS n
FROM requests GROUP BY endpoint ORDER BY rank LIMIT 10
"""


TOP_ENDPOINTS = _top_endpoints("DESC")
TOP_ENDPOINTS_AS_CODED = _top_endpoints("ASC")

# Requests whose time exists.
_TIMED_CTE = REQUESTS_CTE + """
, servers AS (SELECT DISTINCT line_id, server FROM access_log_lines)
, timed AS (SELECT *, TRY_STRPTIME(date_time, '%d/%b/%Y:%H:%M:%S %z') AS sent_at
            FROM requests JOIN servers USING (line_id) WHERE sent_at IS NOT NULL)
"""

# Traffic per server and hour of request.
HOURLY_TRAFFIC = _TIMED_CTE + """
SELECT server, date_trunc('hour', sent_at) AS hour, count(*) AS n,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS n_errors,
       CAST(sum(content_size) AS DECIMAL(38,0)) AS bytes, count(DISTINCT ip_address) AS n_clients
FROM timed GROUP BY ALL
"""

# Visits per client, ended by a pause of more than 30 minutes.
CLIENT_SESSIONS = _TIMED_CTE + """
, marked AS (SELECT *, coalesce(sent_at - lag(sent_at) OVER client > INTERVAL 30 MINUTE, true) AS begins
             FROM timed WINDOW client AS (PARTITION BY ip_address ORDER BY sent_at))
, numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (
                 PARTITION BY ip_address ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS visit
               FROM marked)
SELECT ip_address, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS n,
       count(DISTINCT endpoint) AS n_endpoints, CAST(sum(content_size) AS DECIMAL(38,0)) AS bytes
FROM numbered GROUP BY ip_address, visit
"""

# Clients with failed requests and the most of them within 10 minutes.
FAILING_CLIENTS = _TIMED_CTE + """
, failures AS (
  SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY sent_at
                           RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW) AS burst
  FROM timed WHERE response_code BETWEEN 400 AND 499)
SELECT ip_address, count(*) AS n, max(burst) AS peak, arg_min(sent_at, (-burst, sent_at)) AS peak_at,
       count(DISTINCT endpoint) AS n_endpoints
FROM failures GROUP BY ip_address
"""
