"""Parse raw access-log records into the typed log table and its rejects.

Input records carry ``record_id``, ``line`` and ``arrival_time`` (when the
record reached the queue).  Parsing is a narrow, shuffle-free projection,
so it runs the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import access_log as al

# Columns of the log table, in order.
LOG_COLUMNS = ("record_id", "time", "ip", "method", "response_time", "url", "param",
               "protocol", "response_code", "response_byte", "user_agent", "ingestion_time")

REJECT_COLUMNS = ("record_id", "line", "reject_reason")


def parse_records(records: DataFrame, tz: str = "wall", legacy_user_agent: bool = False) -> DataFrame:
    """Every record with its parsed fields and ``reject_reason`` (NULL when accepted).

    ``tz="wall"`` keeps the written clock and drops the zone offset, as the
    log table stores it; ``tz="utc"`` applies the offset.
    ``ingestion_time`` is the arrival time cut to the second.  With
    ``legacy_user_agent`` the agent is stored as NULL, as a pipeline that
    looked the agent up under the wrong key would store it.

    The steps are flat projections so that each regular expression runs
    once per line: one match-and-rewrite pass yields all nine groups.
    """
    if tz not in ("wall", "utc"):
        raise ValueError("tz must be 'wall' or 'utc'")
    keep = ["record_id", "line", "ingestion_time"]
    g = _materialize(records.select(
        "record_id", "line",
        F.date_trunc("second", F.col("arrival_time")).alias("ingestion_time"),
        al.capture_groups(F.col("line")).alias("_g")))
    g = g.select(*keep, al.exact_groups(F.col("line"), F.col("_g")).alias("_g"))
    raw = g.select(*keep, F.col("_g").isNotNull().alias("_matched"),
                   *[F.col("_g").getItem(i).alias(n) for i, n in enumerate(al.GROUPS)])
    url, param = al.split_target(F.col("target"))
    to_time = al.wall_clock_time if tz == "wall" else al.utc_time
    typed = raw.select(
        *keep, "_matched", "seconds",
        to_time(F.col("time_text")).alias("time"),
        "ip", "method",
        F.col("seconds").try_cast("float").alias("response_time"),
        url.alias("url"), param.alias("param"), "protocol",
        F.col("status").cast("int").alias("response_code"),
        F.col("bytes").try_cast("int").alias("response_byte"),
        F.col("agent").alias("user_agent"),
    )
    reason = al.reject_reason(
        F.col("_matched"), F.col("time"), F.col("seconds"), F.col("response_time"),
        F.col("response_byte"),
        al.over_limits(F.col("ip"), F.col("method"), F.col("url"), F.col("protocol"),
                       F.col("user_agent")))
    out = _materialize(typed.withColumn("reject_reason", reason).drop("_matched", "seconds"))
    if legacy_user_agent:
        out = out.withColumn("user_agent", F.lit(None).cast("string"))
    return out


def _materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s expressions once per row before later filters.

    Catalyst pushes a filter below projections by copying the projected
    expressions into it; over the regex-heavy parse that repeats every
    regular expression dozens of times.  A one-element ``inline`` is a
    generator, which predicates on its output cannot cross.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The log-table rows of :func:`parse_records` output."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*LOG_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of :func:`parse_records` output."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_access_logs(records: DataFrame, tz: str = "wall", legacy_user_agent: bool = False) -> DataFrame:
    """One typed log row per accepted record; repeated lines stay separate rows."""
    return accepted_rows(parse_records(records, tz, legacy_user_agent))


def log_rejects(records: DataFrame) -> DataFrame:
    """Every record parsing does not accept, with its line and first failing check."""
    return rejected_rows(parse_records(records))


def check_log_contract(records: DataFrame, tz: str = "wall") -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted log rows, rejected rows with reason)."""
    parsed = parse_records(records, tz)
    return accepted_rows(parsed), rejected_rows(parsed)


# Keys of the ``parse_log`` map for each log-table column.
MAP_KEYS = {
    "ip": "ip", "time": "time", "method": "method", "url": "url", "param": "param", "protocol": "protocol",
    "response_time": "responseTime", "response_code": "responseCode", "response_byte": "responseByte",
    "user_agent": "user-agent",
}


def project_log_fields(parsed: DataFrame, col: str = "parsed", legacy_user_agent: bool = False) -> DataFrame:
    """The ten log columns, as text, from a ``parse_log`` map column.

    ``legacy_user_agent`` reads the agent under ``userAgent``, a key the
    map never has, which is how a pipeline that misnamed it stored NULL.
    """
    m = F.col(col)
    keys = dict(MAP_KEYS, user_agent="userAgent") if legacy_user_agent else MAP_KEYS
    keep = [c for c in parsed.columns if c != col]
    return parsed.select(*keep, *[m.getItem(key).alias(name) for name, key in keys.items()])


def coerce_log_types(df: DataFrame) -> DataFrame:
    """Type the projected text columns: time as a timestamp, response time as
    FLOAT, code and bytes as INT; NULL or '' numbers become 0.

    This is the lenient coercion of the map route; :func:`parse_records`
    rejects such lines instead.
    """
    def number(name: str, kind: str):
        c = F.col(name)
        return F.when(c.isNull() | (c == ""), F.lit(0).cast(kind)).otherwise(c.try_cast(kind)).alias(name)

    time = F.try_to_timestamp(F.concat(F.col("time"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return df.select(*[time.alias(c) if c == "time" else number(c, "float") if c == "response_time"
                       else number(c, "int") if c in ("response_code", "response_byte") else F.col(c)
                       for c in df.columns])
