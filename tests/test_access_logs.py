"""Parsing raw access-log lines into the log table and its rejects.

All log lines below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from accesslens.functions.sql_functions import register_sql_functions
from accesslens.operators.access_logs import LOG_COLUMNS, log_rejects, parse_access_logs, parse_records

ARRIVAL = dt.datetime(2025, 6, 18, 19, 20, 0, 500000)

LINES = [
    '10.0.0.1 - - [18/Jun/2025:19:16:30 +0000] time:0.004 s "POST /api/contacts HTTP/1.1" 200 187 "-" "hey/0.0.1"',
    '10.0.0.2 - - [18/Jun/2025:19:16:45 +0000] time:1.000 s "GET /api/contacts?name=a?b&page=2 HTTP/1.1" 200 0 "" "curl/8"',
    '10.0.0.1 - - [18/Jun/2025:19:16:59 +0000] time:5.000 s "GET /api/contacts? HTTP/1.1" 401 27 "-" "curl/8" extra',
    '::1 - - [18/Jun/2025:19:17:00 +0700] time:10.000 s "DELETE /api/users HTTP/2.0" 500 36 "-" "-"',
    '10.0.0.3 - - [18/Jun/2025:19:17:01 +0000] time:- s "GET /50x.html HTTP/1.1" 200 497 "-" "curl/8"',
    '10.0.0.3 - bob [18/Jun/2025:19:17:02 +0000] time:0.002 s "GET / HTTP/1.1" 404 24 "-" "curl/8"',
    '10.0.0.3 - - [18/Jun/2025:19:17:03 +0000] time:0.002, 0.003 s "GET / HTTP/1.1" 502 24 "-" "curl/8"',
    '10.0.0.3 - - [18/Jun/2025:19:17:04 +0000] time:0.002 s "GET / HTTP/1.1" 200 24 "-" ""',
    '10.0.0.4 - - [18/Jun/2025:19:17:05 +0000] "GET /home HTTP/1.1" 200 512 87 "http://referrer.com" "Mozilla/5.0"',
    '10.0.0.3 - - [31/Feb/2025:19:17:06 +0000] time:0.002 s "GET / HTTP/1.1" 200 24 "-" "curl/8"',
    '10.0.0.3 - - [18/Jun/2025:19:17:07 +0000] time:1.2.3 s "GET / HTTP/1.1" 200 24 "-" "curl/8"',
    '10.0.0.3 - - [18/Jun/2025:19:17:08 +0000] time:0.002 s "GET / HTTP/1.1" 200 3000000000 "-" "curl/8"',
    None,
    "",
    '10.0.0.5 - - [18/Jun/2025:19:17:09 +0000] time:0.001 s "GET /' + "p" * 255
    + ' HTTP/1.1" 200 1 "-" "curl/8"',
    ' 10.0.0.1 - - [18/Jun/2025:19:16:30 +0000] time:0.004 s "POST /api/contacts HTTP/1.1" 200 187 "-" "hey/0.0.1"',
]
# The first line again, as a separate request.
LINES.append(LINES[0])

EXPECTED_REASONS = {
    5: "no_match", 6: "no_match", 7: "no_match", 8: "no_match", 9: "no_match",
    10: "bad_time", 11: "bad_number", 12: "bad_number", 13: "no_match", 14: "no_match",
    15: "too_long", 16: "no_match",
}


def records(spark, lines=LINES):
    rows = [(i + 1, 0, ARRIVAL, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "record_id BIGINT, kafka_partition INT, arrival_time TIMESTAMP, line STRING")


def test_accepted_rows_and_fields(spark):
    logs = {r["record_id"]: r for r in parse_access_logs(records(spark)).collect()}
    assert sorted(logs) == [1, 2, 3, 4, 17]
    first = logs[1]
    assert first["url"] == "/api/contacts" and first["param"] == "-"
    assert first["user_agent"] == "hey/0.0.1"
    assert first["time"] == dt.datetime(2025, 6, 18, 19, 16, 30)
    assert first["ingestion_time"] == dt.datetime(2025, 6, 18, 19, 20, 0)
    assert abs(first["response_time"] - 0.004) < 1e-7
    assert logs[2]["param"] == "name=a?b&page=2" and logs[2]["response_byte"] == 0
    assert logs[3]["param"] == "" and logs[3]["response_code"] == 401
    assert logs[4]["time"] == dt.datetime(2025, 6, 18, 19, 17, 0)
    assert logs[4]["ip"] == "::1" and logs[4]["user_agent"] == "-"
    assert {**logs[17].asDict(), "record_id": 1} == logs[1].asDict()


def test_columns_and_types(spark):
    df = parse_access_logs(records(spark))
    assert tuple(df.columns) == LOG_COLUMNS
    types = dict(df.dtypes)
    assert types["time"] == "timestamp" and types["response_time"] == "float"
    assert types["response_code"] == "int" and types["response_byte"] == "int"


def test_utc_applies_offset(spark):
    logs = {r["record_id"]: r for r in parse_access_logs(records(spark), tz="utc").collect()}
    assert logs[4]["time"] == dt.datetime(2025, 6, 18, 12, 17, 0)
    assert logs[1]["time"] == dt.datetime(2025, 6, 18, 19, 16, 30)


def test_reject_reasons(spark):
    got = {r["record_id"]: r["reject_reason"] for r in log_rejects(records(spark)).collect()}
    assert got == EXPECTED_REASONS


def test_rejected_line_is_kept_raw(spark):
    got = {r["record_id"]: r["line"] for r in log_rejects(records(spark)).collect()}
    assert got[13] is None and got[14] == "" and got[5] == LINES[4]


def test_accepted_and_rejected_partition_the_input(spark):
    parsed = parse_records(records(spark))
    ok = {r[0] for r in parsed.filter(F.col("reject_reason").isNull()).select("record_id").collect()}
    bad = {r[0] for r in parsed.filter(F.col("reject_reason").isNotNull()).select("record_id").collect()}
    assert not ok & bad and ok | bad == set(range(1, len(LINES) + 1))


def test_legacy_agent_is_null(spark):
    rows = parse_access_logs(records(spark), legacy_user_agent=True).collect()
    assert rows and all(r["user_agent"] is None for r in rows)


def test_sql_function_matches_dataframe_parse(spark):
    register_sql_functions(spark)
    df = records(spark)
    got = {r["record_id"]: r["parsed"] for r in df.selectExpr("record_id", "parse_log(line) AS parsed").collect()}
    assert got[1] == {
        "ip": "10.0.0.1", "time": "2025-06-18 19:16:30", "method": "POST", "url": "/api/contacts",
        "param": "-", "protocol": "HTTP/1.1", "responseTime": "0.004", "responseCode": "200",
        "responseByte": "187", "user-agent": "hey/0.0.1",
    }
    assert got[4]["time"] == "2025-06-18 19:17:00"
    # Number and length checks are not part of the map function.
    assert got[11]["responseTime"] == "1.2.3" and got[12]["responseByte"] == "3000000000"
    assert got[10] == {} and got[13] == {} and got[14] == {} and got[5] == {}


def test_parse_is_one_regex_pass(spark):
    plan = parse_access_logs(records(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1


def test_map_route_matches_the_parser_on_accepted_lines(spark):
    from accesslens.operators.access_logs import coerce_log_types, project_log_fields
    register_sql_functions(spark)
    df = records(spark)
    mapped = coerce_log_types(project_log_fields(df.selectExpr("record_id", "parse_log(line) AS parsed")))
    direct = parse_access_logs(df).drop("ingestion_time")
    got = {r["record_id"]: r for r in mapped.collect()}
    for row in direct.collect():
        assert got[row["record_id"]].asDict() == row.asDict()
    legacy = project_log_fields(df.selectExpr("record_id", "parse_log(line) AS parsed"), legacy_user_agent=True)
    assert legacy.filter("user_agent IS NOT NULL").count() == 0


def test_impossible_zone_offset_is_bad_time_in_both_modes(spark):
    bad = ['10.0.0.1 - - [18/Jun/2025:19:16:30 +2500] time:0.004 s "GET / HTTP/1.1" 200 1 "-" "a"',
           '10.0.0.1 - - [18/Jun/2025:19:16:30 +0075] time:0.004 s "GET / HTTP/1.1" 200 1 "-" "a"',
           '10.0.0.1 - - [18/Jun/2025:19:16:30 -2359] time:0.004 s "GET / HTTP/1.1" 200 1 "-" "a"']
    df = records(spark, bad)
    assert {r["record_id"]: r["reject_reason"] for r in log_rejects(df).collect()} == {1: "bad_time", 2: "bad_time"}
    wall = {r["record_id"] for r in parse_access_logs(df).collect()}
    utc = {r["record_id"]: r["time"] for r in parse_access_logs(df, tz="utc").collect()}
    assert wall == set(utc) == {3}
    assert utc[3] == dt.datetime(2025, 6, 19, 19, 15, 30)
    register_sql_functions(spark)
    maps = {r["record_id"]: r["parsed"] for r in df.selectExpr("record_id", "parse_log(line) AS parsed").collect()}
    assert maps[1] == {} and maps[2] == {} and maps[3]["time"] == "2025-06-18 19:16:30"
