"""DuckDB SQL stating independently what they return, for the access-log queries.

Written independently of the Spark parser, straight from the log grammar,
over the raw table ``access_records``; tests run it in DuckDB and compare
the results with the Spark queries.
"""

# Every raw record with its parsed fields and first failing check.
PARSED_RECORDS_SQL = r"""
WITH m AS (
  SELECT record_id, line, arrival_time,
         coalesce(regexp_matches(line,
           '^(\S+) - - \[([^\]]+)\] time:([0-9.]+) s "([A-Z]+) (\S+) ([^"]+)" ([0-9]{3}) ([0-9]+) "[^"]*" "([^"]+)"'),
           false) AS matched,
         regexp_extract(line,
           '^(\S+) - - \[([^\]]+)\] time:([0-9.]+) s "([A-Z]+) (\S+) ([^"]+)" ([0-9]{3}) ([0-9]+) "[^"]*" "([^"]+)"',
           ['ip', 'time_text', 'seconds', 'method', 'target', 'protocol', 'status', 'bytes', 'agent']) AS f
  FROM access_records
), t AS (
  SELECT record_id, line, matched,
         date_trunc('second', arrival_time AT TIME ZONE 'UTC') AS ingestion_time,
         f.ip AS ip, f.method AS method, f.protocol AS protocol, f.agent AS user_agent,
         f.seconds AS seconds, f.bytes AS bytes, f.status AS status,
         split_part(f.target, '?', 1) AS url,
         CASE WHEN strpos(f.target, '?') > 0 THEN substr(f.target, strpos(f.target, '?') + 1) ELSE '-' END AS param,
         CASE WHEN regexp_full_match(f.time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                   AND substr(f.time_text, 23, 2) <= '23' AND substr(f.time_text, 25, 2) <= '59'
              THEN try_strptime(substr(f.time_text, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS wall,
         CASE WHEN substr(f.time_text, 22, 1) = '-' THEN -1 ELSE 1 END
           * (TRY_CAST(substr(f.time_text, 23, 2) AS INTEGER) * 60 + TRY_CAST(substr(f.time_text, 25, 2) AS INTEGER))
           AS offset_minutes,
         TRY_CAST(f.seconds AS FLOAT) AS response_time,
         TRY_CAST(f.status AS INTEGER) AS response_code,
         TRY_CAST(f.bytes AS INTEGER) AS response_byte
  FROM m
)
SELECT *,
       CASE WHEN NOT matched THEN 'no_match'
            WHEN wall IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(seconds, '[0-9]+[.]?[0-9]*|[.][0-9]+') OR response_time IS NULL
                 OR response_byte IS NULL THEN 'bad_number'
            WHEN strlen(ip) > 50 OR strlen(method) > 10 OR strlen(url) > 255 OR strlen(protocol) > 10
                 OR strlen(user_agent) > 255 THEN 'too_long'
       END AS reject_reason
FROM t
"""

# The log table: accepted records, wall-clock time.
PARSE_ACCESS_LOGS_SQL = f"""
SELECT record_id, wall AS time, ip, method, response_time, url, param, protocol,
       response_code, response_byte, user_agent, ingestion_time
FROM ({PARSED_RECORDS_SQL}) p WHERE reject_reason IS NULL
"""

# The log table with the zone offset applied to time.
PARSE_ACCESS_LOGS_UTC_SQL = f"""
SELECT record_id, wall - offset_minutes * INTERVAL 1 MINUTE AS time, ip, method, response_time, url,
       param, protocol, response_code, response_byte, user_agent, ingestion_time
FROM ({PARSED_RECORDS_SQL}) p WHERE reject_reason IS NULL
"""

# Rejected records with the first failing check.
LOG_REJECTS_SQL = f"""
SELECT record_id, line, reject_reason FROM ({PARSED_RECORDS_SQL}) p WHERE reject_reason IS NOT NULL
"""

STORED_ROW_COUNT_SQL = f"SELECT count(*) AS stored_rows FROM ({PARSE_ACCESS_LOGS_SQL}) l"

_RT = "CAST(CAST(response_time AS VARCHAR) AS DOUBLE)"

# Per-minute traffic with slow-request bands.
WEB_LOG_STATS_1M_SQL = f"""
SELECT date_trunc('minute', time) AS timestamp, count(*) AS request_count,
       avg({_RT}) AS avg_response_time, min({_RT}) AS min_response_time, max({_RT}) AS max_response_time,
       count(*) FILTER (WHERE {_RT} >= 1 AND {_RT} < 5) AS band_1_5s,
       count(*) FILTER (WHERE {_RT} >= 5 AND {_RT} <= 10) AS band_5_10s,
       count(*) FILTER (WHERE {_RT} > 10) AS band_10s_plus
FROM ({PARSE_ACCESS_LOGS_SQL}) l GROUP BY 1
"""

# Per-minute traffic per URL path.
INTERFACE_STATS_1M_SQL = f"""
SELECT date_trunc('minute', time) AS timestamp, url AS interface, count(*) AS request_count,
       avg({_RT}) AS avg_response_time, min({_RT}) AS min_response_time, max({_RT}) AS max_response_time
FROM ({PARSE_ACCESS_LOGS_SQL}) l GROUP BY 1, 2
"""

# Per-minute traffic per client address.
IP_STATS_1M_SQL = f"""
SELECT date_trunc('minute', time) AS timestamp, ip AS ip_address, count(*) AS request_count,
       avg({_RT}) AS avg_response_time, min({_RT}) AS min_response_time, max({_RT}) AS max_response_time
FROM ({PARSE_ACCESS_LOGS_SQL}) l GROUP BY 1, 2
"""

# The three rollups in one long table.
ROLLUP_TABLES_REFRESH_SQL = f"""
SELECT 'web' AS rollup, timestamp, NULL::VARCHAR AS group_value, request_count, avg_response_time,
       min_response_time, max_response_time FROM ({WEB_LOG_STATS_1M_SQL}) w
UNION ALL
SELECT 'interface', timestamp, interface, request_count, avg_response_time, min_response_time,
       max_response_time FROM ({INTERFACE_STATS_1M_SQL}) i
UNION ALL
SELECT 'ip', timestamp, ip_address, request_count, avg_response_time, min_response_time,
       max_response_time FROM ({IP_STATS_1M_SQL}) p
"""

# The earliest-ingested slice: skip 2, keep 1,000,000.
INGESTION_SLICE_SQL = f"""
SELECT record_id, time, ingestion_time, date_diff('second', time, ingestion_time) AS latency_seconds
FROM ({PARSE_ACCESS_LOGS_SQL}) l
WHERE time IS NOT NULL AND ingestion_time IS NOT NULL
ORDER BY ingestion_time, time, record_id
LIMIT 1000000 OFFSET 2
"""

# Latency summary over the slice with exact interpolated percentiles.
INGESTION_LATENCY_SQL = f"""
SELECT min(latency_seconds) AS min_latency_seconds, max(latency_seconds) AS max_latency_seconds,
       avg(latency_seconds) AS avg_latency_seconds,
       quantile_cont(latency_seconds, 0.5) AS p50_latency_seconds,
       quantile_cont(latency_seconds, 0.95) AS p95_latency_seconds,
       quantile_cont(latency_seconds, 0.99) AS p99_latency_seconds
FROM ({INGESTION_SLICE_SQL}) s
"""

# The string map of every raw record; empty unless the line matches and its date is real.
PARSE_LOG_SQL_FUNCTION_SQL = f"""
SELECT record_id,
       CASE WHEN matched AND wall IS NOT NULL THEN
         map(['ip', 'time', 'method', 'url', 'param', 'protocol', 'responseTime', 'responseCode',
              'responseByte', 'user-agent'],
             [ip, strftime(wall, '%Y-%m-%d %H:%M:%S'), method, url, param, protocol, seconds,
              status, bytes, user_agent])
       ELSE MAP {{}}::MAP(VARCHAR, VARCHAR) END AS parsed
FROM ({PARSED_RECORDS_SQL}) p
"""

# The API route of each log row; ids are any one part of the path.
_ROUTED = f"""
SELECT *, {_RT} AS rt, CASE
         WHEN url IN ('/api/users', '/api/users/_login', '/api/users/_current', '/api/contacts') THEN url
         WHEN url[:14] = '/api/contacts/' THEN CASE
           WHEN len(parts) = 4 AND parts[4] <> '' THEN '/api/contacts/:contactId'
           WHEN len(parts) = 5 AND parts[4] <> '' AND parts[5] = 'addresses' THEN '/api/contacts/:contactId/addresses'
           WHEN len(parts) = 6 AND parts[4] <> '' AND parts[5] = 'addresses' AND parts[6] <> ''
             THEN '/api/contacts/:contactId/addresses/:addressId'
           ELSE 'other' END
         ELSE 'other' END AS route
FROM (SELECT *, string_split(url, '/') AS parts FROM ({PARSE_ACCESS_LOGS_SQL}) l) p
"""

ROUTE_DAILY_REPORT_SQL = f"""
SELECT CAST(time AS DATE) AS day, method, route, count(*) AS request_count,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS server_errors,
       quantile_cont(rt, 0.5) AS p50_response_time, quantile_cont(rt, 0.95) AS p95_response_time,
       quantile_cont(rt, 0.99) AS p99_response_time, CAST(sum(response_byte) AS BIGINT) AS response_bytes
FROM ({_ROUTED}) r GROUP BY 1, 2, 3
"""

# Every minute of every route against the hour before it, in whole numbers.
TRAFFIC_ANOMALIES_SQL = f"""
WITH r AS MATERIALIZED (SELECT date_trunc('minute', time) AS minute, route FROM ({_ROUTED}) x),
span AS (SELECT min(minute) AS a, max(minute) AS b FROM r),
grid AS (SELECT route, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute, a FROM (SELECT DISTINCT route FROM r) d, span),
counts AS (SELECT route, minute, count(*) AS n FROM r GROUP BY 1, 2),
filled AS (SELECT g.route, g.minute, g.a, CAST(coalesce(n, 0) AS HUGEINT) AS c FROM grid g LEFT JOIN counts USING (route, minute)),
sums AS (SELECT *, CAST(sum(c) OVER w AS HUGEINT) AS s, CAST(sum(c * c) OVER w AS HUGEINT) AS q FROM filled
         WINDOW w AS (PARTITION BY route ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute AS timestamp, route, CAST(c AS BIGINT) AS request_count, s / 60.0 AS expected_count,
       CASE WHEN 60 * q > s * s THEN (60 * c - s) / sqrt(CAST(60 * q - s * s AS DOUBLE)) END AS score
FROM sums WHERE minute >= a + INTERVAL 60 MINUTE AND (60 * c - s) * (60 * c - s) > 9 * (60 * q - s * s)
"""

# Visits by the gaps between a client's requests.
CLIENT_VISITS_SQL = f"""
WITH l AS MATERIALIZED ({PARSE_ACCESS_LOGS_SQL}),
g AS (SELECT *, CASE WHEN time - lag(time) OVER c <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM l
      WINDOW c AS (PARTITION BY ip, user_agent ORDER BY time, record_id)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY ip, user_agent ORDER BY time, record_id ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, user_agent, min(time) AS start_time, max(time) AS end_time, count(*) AS request_count,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 599) AS error_count, count(DISTINCT url) AS distinct_urls,
       CAST(sum(response_byte) AS BIGINT) AS response_bytes,
       first(url ORDER BY time, record_id) AS entry_url, last(url ORDER BY time, record_id) AS exit_url
FROM v GROUP BY ip, user_agent, visit
"""
