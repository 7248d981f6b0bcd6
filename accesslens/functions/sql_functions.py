"""SQL functions registered in a session.

``parse_log(line)`` makes the access-log grammar callable by name from SQL
over tables and streams.  It is a SQL function, not a Python UDF, so
Catalyst inlines it and no row ever leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from accesslens.functions.access_log import LINE_PATTERN, MONTHS, TIME_SHAPE


def _parse_log_body() -> str:
    """SQL text of ``parse_log``: one regex pass splits a matching line into
    its groups, bound once to a lambda variable ``g``."""
    pat = f"r'{LINE_PATTERN}'"
    shape = f"r'{TIME_SHAPE}'"
    groups = "\\u0000".join(f"${i}" for i in range(1, 10))
    packed = f"split(regexp_replace(line, r'{LINE_PATTERN}[\\s\\S]*', '{groups}'), '\\u0000', -1)"
    exact = "array(" + ", ".join(f"regexp_extract(line, {pat}, {i})" for i in range(1, 10)) + ")"
    parts = f"CASE WHEN size({packed}) = 9 THEN {packed} ELSE {exact} END"
    months = "map(" + ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(MONTHS)) + ")"

    def num(pos: int, length: int) -> str:
        return f"CAST(substring(g[1], {pos}, {length}) AS INT)"

    clock = (f"try_make_timestamp({num(8, 4)}, {months}[lower(substring(g[1], 4, 3))], {num(1, 2)}, "
             f"{num(13, 2)}, {num(16, 2)}, {num(19, 2)}, 'UTC')")
    shown = (f"format_string('%04d-%02d-%02d %s', {num(8, 4)}, {months}[lower(substring(g[1], 4, 3))], "
             f"{num(1, 2)}, substring(g[1], 13, 8))")
    url = "CASE WHEN instr(g[4], '?') > 0 THEN substring_index(g[4], '?', 1) ELSE g[4] END"
    param = "CASE WHEN instr(g[4], '?') > 0 THEN substr(g[4], instr(g[4], '?') + 1) ELSE '-' END"
    entries = [
        ("ip", "g[0]"),
        ("time", shown),
        ("method", "g[3]"),
        ("url", url),
        ("param", param),
        ("protocol", "g[5]"),
        ("responseTime", "g[2]"),
        ("responseCode", "g[6]"),
        ("responseByte", "g[7]"),
        ("user-agent", "g[8]"),
    ]
    body = ", ".join(f"'{k}', {v}" for k, v in entries)
    per_line = (f"CASE WHEN g[1] RLIKE {shape} AND {num(19, 2)} < 60 AND {num(23, 2)} <= 23 "
                f"AND {num(25, 2)} <= 59 AND {clock} IS NOT NULL "
                f"THEN map({body}) ELSE CAST(map() AS MAP<STRING, STRING>) END")
    return (f"CASE WHEN coalesce(line RLIKE {pat}, false) "
            f"THEN element_at(transform(array({parts}), g -> {per_line}), 1) "
            f"ELSE CAST(map() AS MAP<STRING, STRING>) END")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``parse_log(line STRING) -> MAP<STRING, STRING>`` in the session.

    A line that matches the log grammar and carries a real date maps to ten
    keys: ip, time (``yyyy-MM-dd HH:mm:ss``, the written clock), method,
    url, param, protocol, responseTime, responseCode, responseByte and
    user-agent, all as matched text.  Any other line, NULL included, maps
    to an empty map.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_log(line STRING) "
        "RETURNS MAP<STRING, STRING> RETURN " + _parse_log_body()
    )
