"""Entity lookups, search paging and change batches on a small made-up service state.

Users, tokens, passwords and contacts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.operators import entities

T = dt.datetime(2026, 3, 1, 12, 0, 0)
TOK1 = "tok-u1"

REQ_SCHEMA = ("seq BIGINT, request_time TIMESTAMP, action STRING, token STRING, user_id STRING, "
              "contact_id STRING, address_id STRING, password STRING, name STRING, first_name STRING, "
              "last_name STRING, email STRING, phone STRING, street STRING, city STRING, province STRING, "
              "postal_code STRING, country STRING, page STRING, size STRING")
FIELDS = [f.split()[0] for f in REQ_SCHEMA.split(", ")]


def cid(i: int) -> str:
    return f"00000000-0000-4000-8000-{i:012d}"


def aid(i: int) -> str:
    return f"00000000-0000-4000-9000-{i:012d}"


def state(spark):
    users = spark.createDataFrame(
        [("u1", "h1", "User One", TOK1, 1, 1), ("u2", "h2", "", "", 1, 1)],
        "id STRING, password STRING, name STRING, token STRING, created_at BIGINT, updated_at BIGINT")
    contacts = [(cid(i), "John" if i == 0 else f"Ann{i}", "Smith", f"a{i}@x.io", f"555-{i}", "u1", 1, 1)
                for i in range(12)]
    contacts.append((cid(99), "Zed", "Uniq", "z@x.io", "1", "u2", 1, 1))
    contacts = spark.createDataFrame(contacts, "id STRING, first_name STRING, last_name STRING, email STRING, "
                                               "phone STRING, user_id STRING, created_at BIGINT, updated_at BIGINT")
    addresses = spark.createDataFrame(
        [(aid(1), cid(0), "s", "c", "p", "1", "x", 1, 1), (aid(2), cid(0), "s", "c", "p", "1", "x", 1, 1),
         (aid(3), cid(99), "s", "c", "p", "1", "x", 1, 1)],
        "id STRING, contact_id STRING, street STRING, city STRING, province STRING, postal_code STRING, "
        "country STRING, created_at BIGINT, updated_at BIGINT")
    return users, contacts, addresses


def reqs(spark, rows):
    full = []
    for seq, action, fields in rows:
        r = dict.fromkeys(FIELDS)
        r.update(seq=seq, request_time=T + dt.timedelta(seconds=seq), action=action, **fields)
        full.append(tuple(r[f] for f in FIELDS))
    return spark.createDataFrame(full, REQ_SCHEMA)


def outcomes(df):
    return {r["seq"]: r["outcome"] for r in df.collect()}


def test_search_pages(spark):
    users, contacts, _ = state(spark)
    r = reqs(spark, [(1, "search_contacts", dict(token=TOK1, size="10", page=str(p))) for p in (1, 2, 3)]
             + [(4, "search_contacts", dict(token=TOK1, name="Uniq")),
                (5, "search_contacts", dict(token=TOK1, name="J_hn")),
                (6, "search_contacts", dict(token=TOK1, name="john")),
                (7, "search_contacts", dict(token="", name="x")),
                (8, "search_contacts", dict(token=TOK1, size="101")),
                (9, "search_contacts", dict(token=TOK1, page="abc", size="0"))])
    r = r.withColumn("seq", F.when(F.col("seq") == 1, F.col("seq") * 100 + F.col("page").cast("int"))
                     .otherwise(F.col("seq")))
    pages = {x["seq"]: x for x in entities.contact_search_pages(r, users, contacts).collect()}
    assert [len(pages[100 + p]["contact_ids"]) for p in (1, 2, 3)] == [10, 2, 0]
    assert all(pages[100 + p]["total_item"] == 12 and pages[100 + p]["total_page"] == 2 for p in (1, 2, 3))
    assert pages[4]["total_item"] == 0
    assert pages[5]["contact_ids"] == [cid(0)] and pages[6]["total_item"] == 0
    assert pages[7]["outcome"] == "unauthorized" and pages[8]["outcome"] == "invalid"
    assert (pages[9]["page"], pages[9]["size"]) == (1, 10)
    ids = pages[101]["contact_ids"] + pages[102]["contact_ids"]
    assert ids == sorted(ids) and len(set(ids)) == 12


def joined_rows(df):
    """The most rows that one join of an executed plan has put out."""
    def most(node):
        own = node.metrics().apply("numOutputRows").value() if "Join" in node.nodeName() else 0
        return max([own] + [most(node.children().apply(i)) for i in range(node.children().size())])

    return most(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def plain_plans(spark):
    """Plans that are not replaced while they run, so that their row counts can be read."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_pages_of_equal_searches_are_matched_once(spark, monkeypatch, plain_plans):
    monkeypatch.setattr(entities, "OWNER_BLOCK", 40)
    users, contacts, _ = state(spark)
    contacts = spark.createDataFrame([(cid(i), f"Ann{i}", None, "a@x.io", "1", "u1", 1, 1) for i in range(250)], contacts.schema)
    r = reqs(spark, [(i, "search_contacts", dict(token=TOK1, name="Ann", size="30", page=str(i))) for i in range(1, 41)])
    found = entities.contact_search_pages(r, users, contacts)
    pages = {x["seq"]: x for x in found.collect()}
    for i in range(1, 41):
        assert pages[i]["contact_ids"] == [cid(k) for k in range(250)][(i - 1) * 30:i * 30]
        assert (pages[i]["total_item"], pages[i]["total_page"]) == (250, 9)
    # Not 40 searches times 250 contacts.
    assert joined_rows(found) <= 250


def test_equal_searches_are_matched_once(spark, plain_plans):
    users, contacts, _ = state(spark)
    r = reqs(spark, [(i, "search_contacts", dict(token=TOK1, name="Ann")) for i in range(40)])
    r = r.withColumn("seq", F.nullif(F.col("seq"), F.lit(0).cast("long")))
    found = entities.search_contacts(r, users, contacts)
    rows = [(x["seq"], x["contact_id"]) for x in found.collect()]
    assert len(rows) == len(set(rows)) == 40 * 11
    assert {x for x, _ in rows} == {None, *range(1, 40)}
    assert joined_rows(found) <= 40


def test_like_treats_backslash_literally(spark):
    users, contacts, _ = state(spark)
    contacts = contacts.union(spark.createDataFrame(
        [(cid(50), "a\\b", "", "q@x.io", "", "u1", 1, 1)], contacts.schema))
    r = reqs(spark, [(1, "search_contacts", dict(token=TOK1, name="a\\b")),
                     (2, "search_contacts", dict(token=TOK1, name="\\"))])
    got = sorted((x["seq"], x["contact_id"]) for x in entities.search_contacts(r, users, contacts).collect())
    assert got == [(1, cid(50)), (2, cid(50))]


def test_lookups(spark):
    users, contacts, addresses = state(spark)
    r = reqs(spark, [(1, "get_contact", dict(token=TOK1, contact_id=cid(0))),
                     (2, "get_contact", dict(token=TOK1, contact_id=cid(99))),
                     (3, "get_contact", dict(token=TOK1, contact_id="nope")),
                     (4, "get_contact", dict(token="", contact_id=cid(0))),
                     (5, "list_addresses", dict(token=TOK1, contact_id=cid(0))),
                     (6, "list_addresses", dict(token=TOK1, contact_id=cid(1))),
                     (7, "get_address", dict(token=TOK1, contact_id=cid(0), address_id=aid(2))),
                     (8, "get_address", dict(token=TOK1, contact_id=cid(99), address_id=aid(3))),
                     (9, "current_user", dict(token=TOK1))])
    assert outcomes(entities.get_contacts(r, users, contacts)) == {1: "ok", 2: "not_found", 3: "invalid",
                                                                   4: "unauthorized"}
    lists = {x["seq"]: x["address_ids"] for x in entities.list_addresses(r, users, contacts, addresses).collect()}
    assert lists == {5: [aid(1), aid(2)], 6: []}
    assert outcomes(entities.get_addresses(r, users, contacts, addresses)) == {7: "ok", 8: "not_found"}
    me = entities.current_user(r, users).first()
    assert (me["id"], me["name"]) == ("u1", "User One")


def test_validation_rules(spark):
    r = reqs(spark, [(1, "create_contact", dict(first_name="", email="bad", phone="1" * 21)),
                     (2, "update_address", dict(contact_id="x", address_id="", postal_code="12345678901")),
                     (3, "search_contacts", dict(page="-1", size="0")),
                     (4, "logout", dict(token="t"))])
    got = {x["seq"]: x["failed"] for x in entities.validate_requests(r).collect()}
    assert got == {1: ["email:email", "first_name:required", "phone:max"],
                   2: ["address_id:required", "contact_id:uuid", "postal_code:max"],
                   3: ["page:min"]}


def test_json_views_omit_empty_fields(spark):
    import json
    users, contacts, addresses = state(spark)
    views = {r["id"]: json.loads(r["json"]) for r in entities.export_json(users, "users").collect()}
    assert views["u2"] == {"id": "u2", "created_at": 1, "updated_at": 1}
    assert "password" not in views["u1"] and "token" not in views["u1"]
    tokens = {r["id"]: json.loads(r["json"]) for r in entities.export_json(users, "tokens").collect()}
    assert tokens == {"u1": {"token": TOK1}, "u2": {}}
    addr = entities.export_json(addresses, "addresses").first()
    assert "contact_id" not in json.loads(addr["json"])


def test_lookup_by_id(spark):
    users, contacts, _ = state(spark)
    r = reqs(spark, [(1, "get_contact", dict(contact_id=cid(1))), (2, "get_contact", dict(contact_id="x"))])
    found = {x["seq"]: x["found"] for x in entities.lookup_by_id(r, contacts, "contact_id").collect()}
    assert found == {1: True, 2: False}
    assert [x["seq"] for x in entities.rows_present(r, contacts, "contact_id").collect()] == [1]
    assert [x["seq"] for x in entities.rows_missing(r, contacts, "contact_id").collect()] == [2]
