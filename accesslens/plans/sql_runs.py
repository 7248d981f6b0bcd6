"""DuckDB SQL stating independently what they return, for the benchmark-run queries."""

from accesslens.plans.sql_snapshots import PARSE_CONSUMER_LISTINGS_SQL

# Pipeline component rules as rows: architecture, component, name substring.
COMPONENT_RULES_SQL = """
SELECT * FROM (VALUES
  ('reference', 'ingestion', 'flume'), ('reference', 'ingestion', 'nginx'),
  ('reference', 'messaging', 'kafka'), ('reference', 'processing', 'flink'),
  ('reference', 'storage', 'doris'), ('reference', 'storage', 'redis'),
  ('custom', 'ingestion', 'filebeat'), ('custom', 'ingestion', 'nginx'),
  ('custom', 'messaging', 'kafka'), ('custom', 'processing', 'flink'),
  ('custom', 'storage', 'clickhouse')
) AS r(arch, component, sub)
"""

CLEAN_CONTAINER_STATS_SQL = r"""
SELECT run_id, architecture, timestamp, to_timestamp(timestamp) AT TIME ZONE 'UTC' AS datetime, name,
       TRY_CAST(regexp_replace(cpu_perc, '%$', '') AS DOUBLE) AS cpu_percent,
       TRY_CAST(regexp_replace(mem_perc, '%$', '') AS DOUBLE) AS mem_percent,
       TRY_CAST(nullif(regexp_extract(mem_usage, '([0-9.]+)', 1), '') AS DOUBLE) AS mem_usage_mb,
       CAST(trunc(TRY_CAST(nullif(regexp_extract(mem_usage, '([0-9.]+)\s*([A-Za-z]*)', 1), '') AS DECIMAL(24, 8))
            * CASE regexp_extract(mem_usage, '([0-9.]+)\s*([A-Za-z]*)', 2)
                WHEN 'B' THEN 1 WHEN 'kB' THEN 1000 WHEN 'KiB' THEN 1024 WHEN 'MB' THEN 1000000
                WHEN 'MiB' THEN 1048576 WHEN 'GB' THEN 1000000000 WHEN 'GiB' THEN 1073741824 END) AS BIGINT)
         AS mem_usage_bytes
FROM container_stats
"""

# Container samples with a row number, one row per matching component.
_TAGGED = f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM ({CLEAN_CONTAINER_STATS_SQL}) c),
rules AS ({COMPONENT_RULES_SQL}),
comps AS (SELECT DISTINCT arch, component FROM rules)
SELECT s.*, comps.component FROM s JOIN comps ON s.architecture = comps.arch
WHERE EXISTS (SELECT 1 FROM rules r WHERE r.arch = comps.arch AND r.component = comps.component
              AND strpos(lower(s.name), r.sub) > 0)
"""

CLASSIFY_COMPONENTS_SQL = f"SELECT run_id, architecture, timestamp, name, component FROM ({_TAGGED}) t"

COMPONENT_USAGE_SQL = f"""
SELECT architecture, component, avg(cpu_percent) AS avg_cpu_percent, avg(mem_percent) AS avg_mem_percent
FROM ({_TAGGED}) t GROUP BY 1, 2
"""


def _compare(table: str, column: str) -> str:
    return f"""
SELECT '{column}' AS measure, b AS baseline_mean, c AS candidate_mean,
       CASE WHEN b > 0 THEN (c - b) / b * 100 END AS change_percent,
       CASE WHEN b > 0 AND c IS NOT NULL THEN CASE WHEN (c - b) / b * 100 < 0 THEN 'faster' ELSE 'slower' END END
         AS verdict
FROM (SELECT avg({column}) FILTER (WHERE architecture = 'reference')::DOUBLE AS b,
             avg({column}) FILTER (WHERE architecture = 'custom')::DOUBLE AS c FROM {table}) m
"""


COMPARE_QUERY_TIME_SQL = _compare("db_samples", "avg_query_time_ms")
COMPARE_DASHBOARD_LOAD_SQL = _compare("dashboard_timings", "load_time_ms")

DASHBOARD_LOAD_TIMES_SQL = """
SELECT architecture, dashboard_id, avg(load_time_ms) AS avg_load_time_ms, count(*) AS samples
FROM dashboard_timings GROUP BY 1, 2
"""

ACHIEVED_RATE_SQL = """
WITH runs AS (SELECT run_id, architecture, min(timestamp) AS t0, max(timestamp) AS t1, count(*) AS n
              FROM load_results GROUP BY 1, 2),
marks AS (SELECT l.run_id, l.architecture, l.requests_sent + 1 AS requests, l.timestamp - r.t0 AS elapsed_seconds,
                 false AS is_final
          FROM load_results l JOIN runs r USING (run_id, architecture)
          WHERE (l.requests_sent + 1) % 1000 = 0 AND l.requests_sent + 1 <= r.n),
fin AS (SELECT run_id, architecture, n AS requests, t1 - t0 AS elapsed_seconds, true AS is_final FROM runs),
allrows AS (SELECT * FROM marks UNION ALL SELECT * FROM fin)
SELECT run_id, architecture, requests, elapsed_seconds,
       CASE WHEN elapsed_seconds <> 0 THEN ((requests * 100) // elapsed_seconds) / 100.0 END AS rate, is_final
FROM allrows
"""

WRITE_THROUGHPUT_SQL = """
WITH runs AS (SELECT run_id FROM db_samples GROUP BY 1 HAVING count(written_rows) > 0),
w AS (SELECT run_id, architecture, timestamp, written_rows,
             lag(timestamp) OVER (PARTITION BY run_id ORDER BY timestamp, written_rows NULLS FIRST) AS pt,
             lag(written_rows) OVER (PARTITION BY run_id ORDER BY timestamp, written_rows NULLS FIRST) AS pw
      FROM db_samples WHERE run_id IN (SELECT run_id FROM runs))
SELECT run_id, architecture, timestamp,
       CASE WHEN pw IS NULL OR written_rows IS NULL OR timestamp = pt THEN 0.0
            ELSE (written_rows - pw)::DOUBLE / (timestamp - pt) END AS write_rate
FROM w WHERE pt IS NOT NULL
"""

LATEST_RUNS_SQL = "SELECT architecture, max(run_id) AS run_id FROM container_stats GROUP BY 1"

OVERLAY_RUNS_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
tagged AS ({_TAGGED}),
storage AS (SELECT t.* FROM tagged t JOIN latest USING (architecture, run_id) WHERE component = 'storage'),
t0 AS (SELECT architecture, run_id, min(timestamp) AS t0
       FROM container_stats JOIN latest USING (architecture, run_id) GROUP BY 1, 2),
rows AS (
  SELECT architecture, run_id, 'storage_cpu_percent' AS measure, name AS series, timestamp, cpu_percent AS value
  FROM storage
  UNION ALL
  SELECT architecture, run_id, 'storage_mem_percent', name, timestamp, mem_percent FROM storage
  UNION ALL
  SELECT architecture, run_id, 'qps', NULL, timestamp, qps FROM db_samples JOIN latest USING (architecture, run_id)
  UNION ALL
  SELECT architecture, run_id, 'db_memory_usage', NULL, timestamp, memory_usage::DOUBLE
  FROM db_samples JOIN latest USING (architecture, run_id)
  UNION ALL
  SELECT architecture, run_id, 'dashboard_load_ms', dashboard_id, timestamp, load_time_ms::DOUBLE
  FROM dashboard_timings JOIN latest USING (architecture, run_id)),
kept AS (SELECT * FROM rows WHERE value IS NOT NULL),
both_sides AS (SELECT measure FROM kept GROUP BY 1 HAVING count(DISTINCT architecture) >= 2)
SELECT k.architecture, k.run_id, k.measure, k.series, k.timestamp - t0.t0 AS elapsed_seconds, k.value
FROM kept k JOIN both_sides USING (measure) JOIN t0 USING (architecture, run_id)
"""

BENCHMARK_COMPARISON_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
tagged AS (SELECT t.* FROM ({_TAGGED}) t JOIN latest USING (architecture, run_id)),
per AS (SELECT component,
               avg(cpu_percent) FILTER (WHERE architecture = 'reference') AS b_cpu,
               avg(cpu_percent) FILTER (WHERE architecture = 'custom') AS c_cpu,
               avg(mem_percent) FILTER (WHERE architecture = 'reference') AS b_mem,
               avg(mem_percent) FILTER (WHERE architecture = 'custom') AS c_mem
        FROM tagged GROUP BY 1),
means AS (
  SELECT 'cpu_' || component AS measure, b_cpu AS b, c_cpu AS c FROM per
  UNION ALL SELECT 'mem_' || component, b_mem, c_mem FROM per
  UNION ALL SELECT 'avg_query_time_ms',
         avg(avg_query_time_ms) FILTER (WHERE architecture = 'reference'),
         avg(avg_query_time_ms) FILTER (WHERE architecture = 'custom')
         FROM db_samples JOIN latest USING (architecture, run_id)
  UNION ALL SELECT 'load_time_ms',
         avg(load_time_ms) FILTER (WHERE architecture = 'reference'),
         avg(load_time_ms) FILTER (WHERE architecture = 'custom')
         FROM dashboard_timings JOIN latest USING (architecture, run_id))
SELECT measure, b::DOUBLE AS baseline_mean, c::DOUBLE AS candidate_mean,
       CASE WHEN b > 0 THEN (c - b) / b * 100 END AS change_percent,
       CASE WHEN b > 0 AND c IS NOT NULL THEN CASE WHEN (c - b) / b * 100 < 0 THEN 'faster' ELSE 'slower' END END
         AS verdict
FROM means
"""

# Every measure of every run beside its value in the previous run of the architecture that has it.
BENCHMARK_HISTORY_SQL = f"""
WITH measures AS (
  SELECT architecture, run_id, 'achieved_rate' AS measure, rate AS value FROM ({ACHIEVED_RATE_SQL}) a WHERE is_final
  UNION ALL SELECT architecture, run_id, 'failed_percent', 100.0 * count(*) FILTER (WHERE http_status = '000') / count(*)
            FROM load_results GROUP BY 1, 2
  UNION ALL SELECT architecture, run_id, 'response_time_ms', avg(response_time_ms) FROM load_results GROUP BY 1, 2
  UNION ALL SELECT architecture, run_id, 'avg_query_time_ms', avg(avg_query_time_ms) FROM db_samples GROUP BY 1, 2
  UNION ALL SELECT architecture, run_id, 'load_time_ms', avg(load_time_ms) FROM dashboard_timings GROUP BY 1, 2
  UNION ALL SELECT architecture, run_id, 'cpu_' || component, avg(cpu_percent) FROM ({_TAGGED}) t GROUP BY 1, 2, 3
  UNION ALL SELECT architecture, run_id, 'mem_' || component, avg(mem_percent) FROM ({_TAGGED}) t GROUP BY 1, 2, 3
  UNION ALL SELECT s.architecture, s.run_id, 'max_consumer_lag', max(lag)
            FROM ({PARSE_CONSUMER_LISTINGS_SQL}) l JOIN collector_snapshots s USING (snapshot_id) GROUP BY 1, 2),
known AS (SELECT architecture, run_id, measure, CAST(value AS DOUBLE) AS value FROM measures WHERE value IS NOT NULL)
SELECT k.*, p.run_id AS previous_run_id, p.value AS previous_value,
       CASE WHEN p.value > 0 THEN (k.value - p.value) / p.value * 100 END AS change_percent
FROM known k LEFT JOIN known p ON p.architecture = k.architecture AND p.measure = k.measure AND p.run_id = (
  SELECT max(o.run_id) FROM known o WHERE o.architecture = k.architecture AND o.measure = k.measure AND o.run_id < k.run_id)
"""
