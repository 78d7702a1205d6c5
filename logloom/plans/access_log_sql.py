"""Result SQL (DuckDB dialect) for the access-log jobs, over a view named ``access_log``
(and ``upflow`` where stated). Each constant states what its job returns, independently of
the Spark code: tokens come from ``string_split`` and the stamp's calendar check is spelled
out with ``last_day``.
"""

# Tokens, parsed fields, the folder day and the stamp of every access-log line.
ACCESS_LOG_FIELDS = r"""
WITH tok AS (
  SELECT file, byte_offset, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM access_log),
f AS (
  SELECT file, byte_offset, line, t, len(t) AS n, t[1] AS ip, t[7] AS url, t[10] AS bytes_text, t[9] AS status,
         CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS upflow,
         CASE WHEN starts_with(t[4], '[') THEN substr(t[4], 2) ELSE t[4] END AS stamp,
         regexp_extract(file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1) AS day
  FROM tok),
s AS (
  SELECT *, string_split_regex(stamp, '[/:]') AS sp,
         coalesce(regexp_full_match(stamp,
           '[0-9]{1,2}/[A-Za-z]{3,4}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}'), false) AS shaped
  FROM f),
c AS (
  SELECT *,
         CASE WHEN shaped THEN CAST(sp[3] AS INT) END AS yy,
         CASE WHEN shaped THEN CASE upper(sp[2])
           WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
           WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
           WHEN 'SEP' THEN 9 WHEN 'SEPT' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11
           WHEN 'DEC' THEN 12 END END AS mo,
         CASE WHEN shaped THEN CAST(sp[1] AS INT) END AS dd,
         CASE WHEN shaped THEN CAST(sp[4] AS INT) END AS hh,
         CASE WHEN shaped THEN CAST(sp[5] AS INT) END AS mi,
         CASE WHEN shaped THEN CAST(sp[6] AS INT) END AS ss
  FROM s),
v AS (
  SELECT *, coalesce(mo IS NOT NULL AND dd >= 1 AND dd <= day(last_day(make_date(yy, mo, 1)))
                     AND hh < 24 AND mi < 60 AND ss < 60, false) AS readable
  FROM c),
lines AS (
  SELECT file, byte_offset, line, n, ip, url, bytes_text, status, upflow, day,
         CASE WHEN readable THEN strftime(make_date(yy, mo, dd), '%Y/%m/%d') ELSE '' END AS date,
         CASE WHEN readable THEN epoch_ms(make_timestamp(yy, mo, dd, hh, mi, ss)) ELSE 0 END AS epoch_ms,
         CASE WHEN n < 10 THEN 'too_few_tokens' WHEN upflow IS NULL THEN 'bad_bytes' END AS reason
  FROM v),
parsed AS (SELECT * FROM lines WHERE reason IS NULL)
"""

# Per-IP totals of the parsed lines filed in weblogs/2021/11/22/.
DAY_TOTALS = ACCESS_LOG_FIELDS + r""",
day_totals AS (
  SELECT ip, CAST(sum(upflow) AS BIGINT) AS sum FROM parsed
  WHERE regexp_full_match(file, 'weblogs/2021/11/22/[^/]*') GROUP BY ip)
"""

TRAFFIC_BY_IP = DAY_TOTALS + "SELECT ip, sum FROM day_totals ORDER BY sum DESC, ip"

TRAFFIC_TOP_IPS = DAY_TOTALS + """
SELECT CAST(row_number() OVER (ORDER BY sum DESC, ip) AS INT) AS rank, ip, sum
FROM day_totals ORDER BY sum DESC, ip LIMIT 10"""

TRAFFIC_REPORT_LINES = DAY_TOTALS + "SELECT ip || ': ' || CAST(sum AS VARCHAR) AS value FROM day_totals"

UPFLOW_APPEND_TWICE = DAY_TOTALS + """
SELECT ip, sum FROM upflow
UNION ALL SELECT ip, sum FROM day_totals
UNION ALL SELECT ip, sum FROM day_totals"""

UPFLOW_EXPORT_ONCE = DAY_TOTALS + """
SELECT ip, sum FROM upflow UNION ALL SELECT ip, sum FROM day_totals"""

UPFLOW_MERGED = DAY_TOTALS + """
SELECT ip, CAST(sum(sum) AS BIGINT) AS sum FROM (
  SELECT ip, sum FROM upflow UNION ALL SELECT ip, sum FROM day_totals) GROUP BY ip"""

TRAFFIC_DAY_RANGE = ACCESS_LOG_FIELDS + """
SELECT day, ip, CAST(sum(upflow) AS BIGINT) AS sum FROM parsed
WHERE day BETWEEN '2021/11/16' AND '2021/11/22' AND starts_with(file, 'weblogs/')
GROUP BY day, ip"""

ACCESS_LOG_PARSE = ACCESS_LOG_FIELDS + "SELECT file, byte_offset, ip, date, url, upflow FROM parsed"

ACCESS_LOG_REJECTS = ACCESS_LOG_FIELDS + "SELECT file, byte_offset, line, reason FROM lines WHERE reason IS NOT NULL"

ACCESS_LOG_DAY_LINES = """
SELECT file, byte_offset, line AS value FROM access_log
WHERE regexp_full_match(file, 'weblogs/2021/11/22/[^/]*')"""

ACCESS_LOG_DROP_SHORT = ACCESS_LOG_FIELDS + "SELECT file, byte_offset, line FROM lines WHERE n >= 11"

ACCESS_LOG_DATES = ACCESS_LOG_FIELDS + "SELECT file, byte_offset, date FROM lines"

ACCESS_LOG_EPOCH_MILLIS = ACCESS_LOG_FIELDS + "SELECT file, byte_offset, CAST(epoch_ms AS BIGINT) AS epoch_ms FROM lines"

LOG_CLEAN = ACCESS_LOG_FIELDS + """
SELECT concat_ws(',', ip, date, url, bytes_text) AS value FROM lines WHERE n >= 11"""

LOG_CLEAN_QUOTED = ACCESS_LOG_FIELDS + """
SELECT ip, date, url, bytes_text AS bytes FROM lines WHERE n >= 11"""

ACCESS_LOG_QUALITY_BY_DAY = ACCESS_LOG_FIELDS + """
SELECT day,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS parsed,
       count(*) FILTER (WHERE reason = 'too_few_tokens') AS too_few_tokens,
       count(*) FILTER (WHERE reason = 'bad_bytes') AS bad_bytes,
       count(*) FILTER (WHERE reason IS NULL AND date = '') AS bad_date,
       count(*) FILTER (WHERE reason IS NULL AND date <> '' AND date < day) AS late
FROM lines GROUP BY day"""

TRAFFIC_BY_DAY_IP = ACCESS_LOG_FIELDS + """
SELECT day, ip, CAST(sum(upflow) AS BIGINT) AS sum, count(*) AS lines FROM parsed GROUP BY day, ip"""

TRAFFIC_BY_STAMP_DAY = ACCESS_LOG_FIELDS + """
SELECT date, ip, CAST(sum(upflow) AS BIGINT) AS sum, count(*) AS lines FROM parsed GROUP BY date, ip"""

TRAFFIC_BY_HOUR = ACCESS_LOG_FIELDS + """
SELECT CAST(floor(epoch_ms / 3600000) * 3600000 AS BIGINT) AS hour_ms, count(*) AS requests,
       CAST(sum(upflow) AS BIGINT) AS bytes
FROM parsed GROUP BY 1"""

URL_HITS = ACCESS_LOG_FIELDS + "SELECT url, count(*) AS count FROM parsed GROUP BY url"

DISTINCT_IPS_BY_DAY = ACCESS_LOG_FIELDS + """
SELECT day, count(DISTINCT ip) AS ips, count(*) AS lines FROM parsed GROUP BY day"""

ACCESS_LOG_STATUS_BY_DAY = ACCESS_LOG_FIELDS + """
SELECT day, status, count(*) AS requests, CAST(sum(upflow) AS BIGINT) AS bytes FROM parsed GROUP BY day, status"""

ACCESS_LOG_ARCHIVE = ACCESS_LOG_FIELDS + """
SELECT file, min(byte_offset) AS byte_offset, any_value(ip) AS ip, any_value(date) AS date, any_value(url) AS url,
       any_value(upflow) AS upflow
FROM parsed WHERE day <> '' GROUP BY file, line"""

ACCESS_LOG_FORGET_CLIENTS = ACCESS_LOG_FIELDS + """
SELECT file, min(byte_offset) AS byte_offset, any_value(ip) AS ip, any_value(date) AS date, any_value(url) AS url,
       any_value(upflow) AS upflow
FROM parsed WHERE day <> '' AND ip NOT IN ('192.168.77.10', '172.20.1.1') GROUP BY file, line"""

UPFLOW_AUDIT = ACCESS_LOG_FIELDS + """,
stored AS (SELECT ip, CAST(sum(sum) AS BIGINT) AS stored FROM upflow GROUP BY ip),
logged AS (SELECT ip, CAST(sum(upflow) AS BIGINT) AS logged FROM parsed GROUP BY ip)
SELECT ip, stored, logged, coalesce(stored, 0) - coalesce(logged, 0) AS difference
FROM stored FULL JOIN logged USING (ip) WHERE stored IS DISTINCT FROM logged"""

TRAFFIC_SPIKES = ACCESS_LOG_FIELDS + """,
totals AS (
  SELECT day, strptime(day, '%Y/%m/%d')::DATE AS d, ip, CAST(sum(upflow) AS BIGINT) AS sum
  FROM parsed WHERE day <> '' GROUP BY day, ip)
SELECT t.day, t.ip, t.sum, CAST(sum(b.sum) AS BIGINT) AS week_before
FROM totals t JOIN totals b ON b.ip = t.ip AND b.d BETWEEN t.d - 7 AND t.d - 1
GROUP BY t.day, t.ip, t.sum
HAVING count(*) = 7 AND t.sum * 7 > 3 * sum(b.sum)"""

# Exact values that the approximate jobs are checked against.
EXACT_IP_TOTALS = ACCESS_LOG_FIELDS + """
SELECT ip, CAST(sum(upflow) AS BIGINT) AS total FROM parsed GROUP BY ip"""

EXACT_BYTES_BY_DAY = ACCESS_LOG_FIELDS + "SELECT day, upflow FROM parsed"
