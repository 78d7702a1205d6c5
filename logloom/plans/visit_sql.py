"""Result SQL (DuckDB dialect) for the visit jobs: every client's lines in one window."""

from logloom.plans.access_log_sql import ACCESS_LOG_FIELDS

# Requests with the time before and after, and the number of their visit.
VISITS = ACCESS_LOG_FIELDS + """,
events AS (
  SELECT *, lag(epoch_ms) OVER o AS before_ms, lead(epoch_ms) OVER o AS next_ms, lead(url) OVER o AS next_url
  FROM parsed WHERE date <> ''
  WINDOW o AS (PARTITION BY ip ORDER BY epoch_ms, file, byte_offset)),
numbered AS (
  SELECT *, sum(CASE WHEN epoch_ms - before_ms <= 1800000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY epoch_ms, file, byte_offset ROWS UNBOUNDED PRECEDING) AS visit
  FROM events),
visits AS (
  SELECT ip, min(epoch_ms) AS start_ms, max(epoch_ms) AS end_ms, count(*) AS requests,
         CAST(sum(upflow) AS BIGINT) AS bytes,
         first(url ORDER BY epoch_ms, file, byte_offset) AS entry_url,
         last(url ORDER BY epoch_ms, file, byte_offset) AS exit_url,
         first(date ORDER BY epoch_ms) AS date
  FROM numbered GROUP BY ip, visit)
"""

VISIT_SESSIONS = VISITS + "SELECT ip, start_ms, end_ms, requests, bytes, entry_url, exit_url FROM visits"

VISIT_NEXT_PAGES = VISITS + """
SELECT url, next_url, count(*) AS steps FROM events WHERE next_ms - epoch_ms <= 1800000 GROUP BY url, next_url"""

VISIT_REPORT_BY_DAY = VISITS + """,
days AS (
  SELECT date, count(*) AS requests, CAST(sum(upflow) AS BIGINT) AS bytes, count(DISTINCT ip) AS visitors
  FROM events GROUP BY date),
news AS (SELECT date, count(*) AS n FROM (SELECT min(date) AS date FROM events GROUP BY ip) GROUP BY date),
begun AS (
  SELECT date, count(*) AS visits, count(*) FILTER (WHERE requests = 1) AS bounces,
         CAST(sum(end_ms - start_ms) / 1000 AS BIGINT) AS seconds
  FROM visits GROUP BY date)
SELECT date, requests, bytes, visitors, coalesce(n, 0) AS new_visitors, coalesce(visits, 0) AS visits,
       coalesce(bounces, 0) AS bounces, coalesce(seconds, 0) AS visit_seconds
FROM days LEFT JOIN news USING (date) LEFT JOIN begun USING (date)"""
