"""Visits, duplicate contacts and repeated loads of structured records, against plain Python.

The clients, contacts and records are made up for the test.
"""

import datetime as dt
import json
import random
import tempfile

import pytest

from accesslens.operators.duplicates import duplicate_contacts
from accesslens.operators.visits import client_visits
from accesslens.plans.ingest import read_log_table, read_quarantine
from accesslens.plans.json_logs import ingest_json_records

START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
LOG = ("record_id long, time timestamp, ip string, user_agent string, url string, response_code int, response_byte int")


def _visits(rows):
    clients, out = {}, []
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        visits = clients.setdefault((row[2], row[3]), [])
        if not visits or row[1] - visits[-1][-1][1] > dt.timedelta(minutes=30):
            visits.append([])
        visits[-1].append(row)
    for (ip, agent), visits in clients.items():
        for v in visits:
            out.append((ip, agent, v[0][1], v[-1][1], len(v), sum(400 <= r[5] <= 599 for r in v), len({r[4] for r in v}),
                        sum(r[6] for r in v), v[0][4], v[-1][4]))
    return out


def test_visits_end_after_half_an_hour_of_silence(spark):
    rnd = random.Random(3)
    rows = [(i, START + dt.timedelta(seconds=rnd.choice([0, 1, 1799, 1800, 1801]) + 1800 * rnd.randrange(40)), rnd.choice(["a", "b"]),
             rnd.choice(["x", "", None]), rnd.choice("pqrs"), rnd.choice([200, 399, 400, 599, 600]), rnd.randrange(9)) for i in range(160)]
    found = [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r)
             for r in client_visits(spark.createDataFrame(rows, LOG)).selectExpr(
                 "ip", "user_agent", "to_timestamp_ntz(start_time)", "to_timestamp_ntz(end_time)", "request_count", "error_count",
                 "distinct_urls", "response_bytes", "entry_url", "exit_url").collect()]
    assert sorted(found, key=str) == sorted(_visits(rows), key=str)
    assert client_visits(spark.createDataFrame([], LOG)).count() == 0


def _groups(rows):
    group = {r[0]: {r[0]} for r in rows}
    first = {}
    for id_, user, email, phone in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in email.strip(" "))
        for key in ((user, "email", lower), (user, "phone", "".join(c for c in phone if c in "0123456789"))):
            if key[2]:
                a, b = group[id_], group[first.setdefault(key, id_)]
                if a is not b:
                    a |= b
                    group.update(dict.fromkeys(b, a))
    return {(r[0], r[1], min(group[r[0]]), len(group[r[0]])) for r in rows if len(group[r[0]]) > 1}


@pytest.mark.parametrize("seed", [1, 2])
def test_contacts_connected_over_any_number_of_links_are_one_group(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"c{rnd.random():.12f}", rnd.choice("uv"), rnd.choice(["", " ", f" E{rnd.randrange(60)}@x ", f"e{rnd.randrange(60)}@X", "É@x"]),
             rnd.choice(["", "-", f"+{rnd.randrange(70)}-0", f"{rnd.randrange(70)} 0"])) for _ in range(150)]
    # A long chain: each contact shares its email with one neighbour and its phone with the other.
    order = rnd.sample(range(100, 161), 61)
    rows += [(f"d{order[i]}", "w", f"m{i // 2}@x", str(1000 + (i + 1) // 2)) for i in range(61)]
    # One value that very many share.
    rows += [(f"h{i}", "hot", "same@x", "") for i in range(300)]
    contacts = spark.createDataFrame(rows, "id string, user_id string, email string, phone string")
    assert {tuple(r) for r in duplicate_contacts(contacts).collect()} == _groups(rows)


def test_contacts_without_links_give_no_rows(spark):
    contacts = spark.createDataFrame([("a", "u", "x@y", "1"), ("b", "v", "x@y", "1")], "id string, user_id string, email string, phone string")
    assert duplicate_contacts(contacts).count() == 0


def test_structured_records_are_loaded_once_however_often_delivered(spark):
    good = json.dumps({"ts": "2026-03-01T10:00:00Z", "remote_ip": "10.0.0.1", "latency_us": 1500000, "url_path": "/a"})
    rows = [(1, good), (1, good), (2, None), (3, "[1]"), (4, '{"ts":"soon"}'), (5, good.replace("/a", "/" + "a" * 255)), (6, good)]
    schema, root = "record_id long, payload string, received_at timestamp", tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def load(part):
        ingest_json_records(spark.createDataFrame([(*r, START) for r in part], schema), f"{root}/logs", f"{root}/quarantine")
        return (sorted((r.record_id, r.response_time, r.param) for r in read_log_table(spark, f"{root}/logs").collect()),
                sorted(tuple(r)[::2] for r in read_quarantine(spark, f"{root}/quarantine", "payload").collect()))

    assert load(rows[:4]) == ([(1, 1.5, "-")], [(2, "not_json"), (3, "not_json")])
    everything = ([(1, 1.5, "-"), (6, 1.5, "-")], [(2, "not_json"), (3, "not_json"), (4, "bad_time"), (5, "too_long")])
    assert load(rows) == everything
    assert load(rows) == everything
