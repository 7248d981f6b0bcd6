"""Properties that must hold for any input, checked with generated rows.

Log lines and requests below are generated for the tests.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators.access_logs import parse_records
from accesslens.operators.entities import contact_search_pages, search_contacts
from accesslens.operators.series import counter_rate, sample_at_steps
from tests.test_entities import REQ_SCHEMA, FIELDS, TOK1, state

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

pieces = st.sampled_from([
    "10.0.0.1", "::1", " ", "-", "bob", "[18/Jun/2025:19:16:30 +0000]", "[31/Feb/2025:19:16:30 +0000]",
    "[18/jun/2025:19:16:30 -0130]", "time:0.004", "time:1.2.3", "time:-", "s", '"GET / HTTP/1.1"',
    '"POST /a?b=c HTTP/2.0"', "200", "3000000000", "42", '"-"', '""', '"curl/8"', "x" * 300, "\t", "é",
])
lines = st.one_of(st.none(), st.lists(pieces, max_size=14).map(" ".join))
valid_line = st.builds(
    lambda ip, sec, path, code, size, agent: (
        f'{ip} - - [18/Jun/2025:19:16:30 +0000] time:{sec} s "GET {path} HTTP/1.1" {code} {size} "-" "{agent}"'),
    st.sampled_from(["10.0.0.1", "::1", "a" * 51]), st.sampled_from(["0.004", "1.", ".5", "1.2.3"]),
    st.sampled_from(["/", "/a?b", "/" + "p" * 300]), st.sampled_from(["200", "404"]),
    st.sampled_from(["0", "2147483647", "2147483648"]), st.sampled_from(["curl/8", "a" * 256]))


@SETTINGS
@given(st.lists(st.one_of(lines, valid_line), min_size=1, max_size=25))
def test_accepted_and_rejected_partition_any_input(spark, generated):
    rows = [(i, 0, dt.datetime(2026, 1, 1), line) for i, line in enumerate(generated)]
    df = spark.createDataFrame(rows, "record_id BIGINT, kafka_partition INT, arrival_time TIMESTAMP, line STRING")
    parsed = parse_records(df).collect()
    assert sorted(r["record_id"] for r in parsed) == list(range(len(generated)))
    for r in parsed:
        if r["reject_reason"] is None:
            assert r["time"] is not None and r["response_byte"] is not None and r["response_time"] is not None
            assert len(r["url"].encode()) <= 255 and len(r["ip"].encode()) <= 50
        else:
            assert r["reject_reason"] in ("no_match", "bad_time", "bad_number", "too_long")


@SETTINGS
@given(size=st.integers(1, 7), name=st.sampled_from(["", "A", "n", "%", "_"]))
def test_pages_partition_the_matches(spark, size, name):
    users, contacts, _ = state(spark)
    rows = []
    for page in range(1, 15):
        r = dict.fromkeys(FIELDS)
        r.update(seq=page, request_time=dt.datetime(2026, 1, 1), action="search_contacts", token=TOK1,
                 name=name, page=str(page), size=str(size))
        rows.append(tuple(r[f] for f in FIELDS))
    reqs = spark.createDataFrame(rows, REQ_SCHEMA)
    pages = {r["seq"]: r for r in contact_search_pages(reqs, users, contacts).collect()}
    matches = sorted({r["contact_id"] for r in search_contacts(reqs, users, contacts).filter("seq = 1").collect()})
    joined = [cid for p in range(1, 15) for cid in pages[p]["contact_ids"]]
    assert joined == matches
    assert all(pages[p]["total_item"] == len(matches) for p in pages)
    assert all(pages[p]["total_page"] == -(-len(matches) // size) for p in pages)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400), st.floats(0, 1000, allow_nan=False)),
                min_size=1, max_size=60),
       st.integers(1, 5))
def test_series_results_do_not_depend_on_partitioning(spark, points, parts):
    rows = [("m", f'{{s="{s}"}}', dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t), v) for s, t, v in points]
    # one value per series and time, as scrapes promise
    seen, unique = set(), []
    for r in rows:
        if (r[1], r[2]) not in seen:
            seen.add((r[1], r[2]))
            unique.append(r)
    df = spark.createDataFrame(unique, "metric STRING, labels STRING, ts TIMESTAMP, value DOUBLE")
    for op, arg in ((counter_rate, 60), (sample_at_steps, 300)):
        a = {(r["labels"], r["ts"]): r["value"] for r in op(df.coalesce(1), arg, 15).collect()}
        b = {(r["labels"], r["ts"]): r["value"] for r in op(df.repartition(parts, F.rand(7)), arg, 15).collect()}
        assert a.keys() == b.keys()
        assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12) for k in a)
