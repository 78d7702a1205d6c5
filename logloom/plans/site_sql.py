"""Result SQL (DuckDB dialect) for the site jobs."""

from logloom.plans.access_log_sql import ACCESS_LOG_FIELDS

BROKEN_LINKS = ACCESS_LOG_FIELDS + r"""
SELECT url, regexp_replace(regexp_replace(t[11], '^"', ''), '"$', '') AS referer,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM f WHERE n >= 11 AND status = '404' GROUP BY ALL"""

REQUEST_PEAKS_BY_IP = ACCESS_LOG_FIELDS + """,
windows AS (
  SELECT ip, epoch_ms, count(*) OVER (PARTITION BY ip ORDER BY epoch_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS requests
  FROM parsed WHERE date <> '')
SELECT ip, max(requests) AS requests, first(epoch_ms ORDER BY requests DESC, epoch_ms) AS start_ms FROM windows GROUP BY ip"""

PAGE_FUNNEL = ACCESS_LOG_FIELDS + """,
r AS (SELECT ip, url, epoch_ms, row_number() OVER (PARTITION BY ip ORDER BY epoch_ms, file, byte_offset) AS i
      FROM parsed WHERE date <> ''),
one AS (SELECT * FROM r WHERE url = '/'),
two AS (SELECT r.ip, r.i, one.epoch_ms AS since FROM one JOIN r USING (ip)
        WHERE r.url = '/cart' AND r.i > one.i AND r.epoch_ms - one.epoch_ms <= 604800000),
three AS (SELECT r.ip FROM (SELECT ip, since, min(i) AS i FROM two GROUP BY ip, since) AS two JOIN r USING (ip)
          WHERE r.url = '/checkout' AND r.i > two.i AND r.epoch_ms - since <= 604800000)
SELECT 1 AS step, '/' AS url, count(DISTINCT ip) AS clients FROM one
UNION ALL SELECT 2, '/cart', count(DISTINCT ip) FROM two
UNION ALL SELECT 3, '/checkout', count(DISTINCT ip) FROM three"""

LINKED_CLIENTS = ACCESS_LOG_FIELDS.replace("WITH", "WITH RECURSIVE", 1) + """,
named AS (SELECT DISTINCT p.ip, f.t[3] AS person FROM parsed AS p JOIN f USING (file, byte_offset, line)
          WHERE p.date <> '' AND f.t[3] NOT IN ('-', '')),
near AS (SELECT DISTINCT a.ip, b.ip AS other FROM named AS a JOIN named AS b USING (person)),
reach AS (SELECT ip, other FROM near UNION SELECT reach.ip, near.other FROM reach JOIN near ON near.ip = reach.other),
grouped AS (SELECT ip, min(other) AS group_ip, count(*) AS ips FROM reach GROUP BY ip),
people AS (SELECT group_ip, count(DISTINCT person) AS users FROM grouped JOIN named USING (ip) GROUP BY group_ip)
SELECT ip, group_ip, ips, users FROM grouped JOIN people USING (group_ip)"""

# Every interval of every month is listed, quiet ones with 0.
BANDWIDTH_BILLING_BY_MONTH = ACCESS_LOG_FIELDS + """,
busy AS (
  SELECT regexp_replace(regexp_extract(file, '[^/]*$'), '[.]log$', '') AS server, epoch_ms // 300000 AS slot, sum(upflow) AS bytes
  FROM parsed WHERE date <> '' GROUP BY ALL),
months AS (SELECT DISTINCT server, date_trunc('month', make_timestamp(slot * 300000000)) AS since FROM busy),
slots AS (
  SELECT server, since, unnest(range(epoch_ms(since) // 300000, epoch_ms(since + INTERVAL 1 MONTH) // 300000)) AS slot FROM months),
filled AS (
  SELECT server, since, coalesce(bytes, 0) AS bytes, row_number() OVER (PARTITION BY server, since ORDER BY coalesce(bytes, 0)) AS place,
         count(*) OVER (PARTITION BY server, since) AS n
  FROM slots LEFT JOIN busy USING (server, slot))
SELECT server, strftime(since, '%Y/%m') AS month, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(max(bytes) AS BIGINT) AS peak,
       CAST(max(bytes) FILTER (WHERE place = (95 * n + 99) // 100) AS BIGINT) AS billed
FROM filled GROUP BY server, since"""
