"""Replay the whole API request log against the entity snapshots.

Requests of every action are applied in ``seq`` order, each seeing what the
earlier ones left: tokens that logins issued, passwords that changed, contacts
and addresses that were made, edited or deleted.  There is no loop over requests:

* Whether a login or a token is accepted depends on the user's password and
  token as of its seq, and so on earlier requests of that user alone.  All are
  taken as accepted at first and judged again by what that gives, until no
  verdict changes.
* A contact exists from its creation to its first ok deletion; an address until
  its own first ok deletion or its contact's.
* Updates are latest-wins per key and field.

A token that several users of the snapshot share counts as the lowest id's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.rules import failed_rules, is_uuid, page_value, size_value, text
from accesslens.operators.changes import (ADDRESS_COLUMNS, ADDRESS_FIELDS, CONTACT_COLUMNS, CONTACT_FIELDS,
                                          USER_COLUMNS, _apply_latest, _first_per_key, _flag, derived_uuid)
from accesslens.operators.entities import (CONFLICT, INVALID, NOT_FOUND, OK, SEARCH_LIMITS, UNAUTHORIZED,
                                           distinct_requests, with_caller)
from accesslens.operators.neighbours import last_before
from accesslens.session import work_root

OUTCOME_COLUMNS = ("seq", "action", "outcome", "user_id")

# Requests per bucket of the as-of lookups, so that one busy user's
# requests are spread over tasks.
SEQ_BUCKET = 1 << 16
_START = -(1 << 62)


def _before(seq: Column, cutoff: Column) -> Column:
    """True while ``seq`` is before a cut-off (a NULL cut-off never cuts)."""
    return cutoff.isNull() | (seq < cutoff)


def _judged(steps: DataFrame) -> DataFrame:
    """``steps`` with ``fits``: does what each shows equal the password or token that the accepted ones before it left?"""
    for name in ("password", "token"):
        left = F.when(F.col("accepted"), F.col(f"new_{name}"))
        steps = last_before(steps.withColumn("left", left), ["subject"], ["seq"], "left", F.floor(F.col("seq") / F.lit(SEQ_BUCKET)), f"{name}_now").drop("left")
    now = F.when(F.col("by_password"), F.col("password_now")).otherwise(F.col("token_now"))
    return steps.withColumn("fits", F.isnull("shown") | F.coalesce(F.col("shown") == now, F.lit(False))).drop("password_now", "token_now")


def accepted_requests(reqs: DataFrame, users: DataFrame) -> DataFrame:
    """``seq`` of every login with the right password and every request with a working token.

    A verdict depends only on requests with a smaller seq, so every round
    settles at least each user's earliest one still open and the rounds come to an end.
    """
    a, good = F.col("action"), ~F.col("bad")
    sets_password = F.col("registers") | ((a == "update_user") & good & (text("password") != ""))
    steps = reqs.select(
        F.when(a.isin("register", "login"), F.col("user_id")).otherwise(F.col("caller")).alias("subject"), "seq",
        (a == "login").alias("by_password"), F.when(a == "login", text("password")).when(a != "register", F.col("token")).alias("shown"),
        F.when(sets_password, text("password")).alias("new_password"),
        F.when((a == "login") & good, F.col("issued")).when(F.col("registers") | (a == "logout"), "").alias("new_token"),
    ).filter("subject IS NOT NULL")
    snapshot = users.select(
        F.col("id").alias("subject"), F.lit(_START).cast("long").alias("seq"), F.lit(False).alias("by_password"),
        F.lit(None).cast("string").alias("shown"), F.col("password").alias("new_password"), F.col("token").alias("new_token"))
    changing = F.coalesce("new_password", "new_token").isNotNull()
    moves = snapshot.unionByName(steps.filter(changing)).withColumn("accepted", F.lit(True))
    while True:
        judged = _judged(moves).checkpoint()
        moves = judged.withColumn("accepted", F.col("fits")).drop("fits")
        if judged.filter("fits != accepted").isEmpty():
            break
    rest = steps.filter(~changing).withColumn("accepted", F.lit(False))
    return _judged(moves.unionByName(rest)).filter(F.col("fits") & (F.col("seq") != _START)).select("seq")


def _since(table: DataFrame, made: DataFrame) -> DataFrame:
    """The rows of a snapshot and those that the log adds, with the seq that adds them."""
    return table.withColumn("since", F.lit(None).cast("long")).unionByName(made)


def _known(reqs: DataFrame, table: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """``reqs`` with ``name``: is there a row with their ``keys`` that was not added later?"""
    rows = table.select(*[F.col(c).alias(k) for k, c in keys.items()], F.coalesce("since", F.lit(_START)).alias("_since"))
    return reqs.join(rows, list(keys), "left").withColumn(name, F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))).drop("_since")


def apply_api_requests(requests: DataFrame, users: DataFrame, contacts: DataFrame, addresses: DataFrame):
    """Replay every request; return ``(outcomes, users, contacts, addresses)``.

    Outcomes hold ``seq, action, outcome, user_id`` (the acting user when
    ok).  Validation, ownership and existence are judged as of each
    request's seq.  What a request creates or issues gets its ``request_id``;
    in a log without that column, an id derived from its seq.
    """
    a = F.col("action")
    issued = F.col("request_id") if "request_id" in requests.columns else (
        F.when(a == "login", derived_uuid("token", F.col("seq"))).when(a == "create_contact", derived_uuid("contact", F.col("seq")))
        .when(a == "create_address", derived_uuid("address", F.col("seq"))))
    work_root(requests.sparkSession)
    reqs = distinct_requests(requests).withColumn("issued", issued).withColumn(
        "bad", F.coalesce(F.size(failed_rules(a)) > 0, F.lit(False))).withColumn("ms", F.unix_millis("request_time"))
    # Most requests name no contact or no address.  Values of their own spread them over all tasks of a join.
    none = F.concat(F.lit("\x00"), F.hex(F.xxhash64("seq")))
    reqs = reqs.withColumns({c: F.coalesce(c, none) for c in ("contact_id", "address_id")}).checkpoint()

    # Registrations: the first valid request for a free id wins.
    free = reqs.filter((a == "register") & ~F.col("bad")).join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    reqs = _flag(reqs, _first_per_key(free, "user_id"), "registers")
    registered = reqs.filter("registers").select(
        F.col("user_id").alias("id"), text("password").alias("password"), text("name").alias("name"),
        F.lit("").alias("token"), F.col("ms").alias("created_at"), F.col("ms").alias("updated_at"))

    # Tokens, those of the snapshot and those that logins issue, as of each request.
    holders = users.select("id", "token").unionByName(
        reqs.filter(a == "login").select(F.col("user_id").alias("id"), F.col("issued").alias("token")))
    reqs = with_caller(reqs, holders).checkpoint()
    reqs = _flag(reqs, accepted_requests(reqs, users), "allowed").checkpoint()

    # Contacts: those of the snapshot and created ones, each until its first ok deletion.
    good = F.col("allowed") & ~F.col("bad")
    every_contact = _since(contacts.select(*CONTACT_COLUMNS), reqs.filter((a == "create_contact") & good).select(
        F.col("issued").alias("id"), *[text(c).alias(c) for c in CONTACT_FIELDS], F.col("caller").alias("user_id"),
        F.col("ms").alias("created_at"), F.col("ms").alias("updated_at"), F.col("seq").alias("since")))
    reqs = _known(reqs, every_contact, {"contact_id": "id", "caller": "user_id"}, "_owned")
    del_contact = reqs.filter((a == "delete_contact") & good & F.col("_owned")).groupBy("contact_id").agg(F.min("seq").alias("contact_gone"))
    reqs = reqs.join(del_contact, "contact_id", "left").checkpoint()
    contact_alive = F.col("_owned") & (_before(F.col("seq"), F.col("contact_gone"))
                                       | ((a == "delete_contact") & (F.col("seq") == F.col("contact_gone"))))

    # Addresses likewise, under contacts that exist at that time.
    every_address = _since(addresses.select(*ADDRESS_COLUMNS), reqs.filter((a == "create_address") & good & contact_alive).select(
        F.col("issued").alias("id"), "contact_id", *[text(c).alias(c) for c in ADDRESS_FIELDS],
        F.col("ms").alias("created_at"), F.col("ms").alias("updated_at"), F.col("seq").alias("since")))
    reqs = _known(reqs, every_address, {"address_id": "id", "contact_id": "contact_id"}, "_present")
    del_address = reqs.filter((a == "delete_address") & F.col("allowed") & contact_alive & F.col("_present")).groupBy(
        "address_id").agg(F.min("seq").alias("address_gone"))
    reqs = reqs.join(del_address, "address_id", "left").checkpoint()
    address_alive = contact_alive & F.col("_present") & (
        _before(F.col("seq"), F.col("address_gone"))
        | ((a == "delete_address") & (F.col("seq") == F.col("address_gone"))))

    unauth = ~F.col("allowed")
    too_long = None
    for field, limit in SEARCH_LIMITS.items():
        cond = F.length(text(field)) > limit
        too_long = cond if too_long is None else too_long | cond
    search_bad = too_long | (page_value() < 1) | (size_value() < 1) | (size_value() > 100)
    outcome = (
        F.when(a == "register", F.when(F.col("bad"), INVALID).when(F.col("registers"), OK).otherwise(CONFLICT))
        .when(a == "login", F.when(F.col("bad"), INVALID).when(unauth, UNAUTHORIZED)
              .otherwise(OK))
        .when(unauth, F.lit(UNAUTHORIZED))
        .when(a.isin("logout", "current_user"), F.lit(OK))
        .when(a.isin("update_user", "create_contact"), F.when(F.col("bad"), INVALID).otherwise(OK))
        .when(a == "get_contact", F.when(~is_uuid(F.col("contact_id")), INVALID)
              .when(~contact_alive, NOT_FOUND).otherwise(OK))
        .when(a == "update_contact", F.when(~contact_alive, NOT_FOUND).when(F.col("bad"), INVALID).otherwise(OK))
        .when(a == "delete_contact", F.when(F.col("bad"), INVALID)
              .when(~contact_alive | (F.col("seq") != F.col("contact_gone")), NOT_FOUND).otherwise(OK))
        .when(a == "search_contacts", F.when(search_bad, INVALID).otherwise(OK))
        .when(a == "list_addresses", F.when(~contact_alive, NOT_FOUND).otherwise(OK))
        .when(a == "create_address", F.when(F.col("bad"), INVALID).when(~contact_alive, NOT_FOUND).otherwise(OK))
        .when(a.isin("get_address"), F.when(~address_alive, NOT_FOUND).otherwise(OK))
        .when(a == "update_address", F.when(F.col("bad"), INVALID).when(~address_alive, NOT_FOUND).otherwise(OK))
        .when(a == "delete_address", F.when(~address_alive | (F.col("seq") != F.col("address_gone")), NOT_FOUND)
              .otherwise(OK))
    )
    actor = F.when(a.isin("register", "login"), F.col("user_id")).otherwise(F.col("caller"))
    reqs = reqs.withColumn("outcome", outcome).withColumn("actor", F.when(F.col("outcome") == OK, actor))
    outcomes = reqs.withColumn("user_id", F.col("actor")).select(*OUTCOME_COLUMNS)

    ok = reqs.filter(F.col("outcome") == OK)
    # Users: registrations, profile patches, then the latest login or logout decides the token.
    all_users = users.select(*USER_COLUMNS).unionByName(registered.select(*USER_COLUMNS))
    patch = a == "update_user"
    changes = ok.filter(patch | a.isin("login", "logout")).select(
        F.col("actor").alias("user_key"), "seq", F.when(patch, F.nullif(text("name"), F.lit(""))).alias("name"),
        F.when(patch, F.nullif(text("password"), F.lit(""))).alias("password"),
        F.when(a == "login", F.col("issued")).when(a == "logout", "").alias("token"), F.col("ms").alias("updated_at"))
    next_users = _apply_latest(all_users, changes, "user_key", ["name", "password", "token"], USER_COLUMNS)

    # Contacts and addresses: latest updates, deletions and cascades.
    edits = ok.filter(a == "update_contact").select(
        "contact_id", "seq", *[text(c).alias(c) for c in CONTACT_FIELDS], F.col("ms").alias("updated_at"))
    kept = every_contact.join(del_contact.select(F.col("contact_id").alias("id")), "id", "left_anti")
    next_contacts = _apply_latest(kept.select(*CONTACT_COLUMNS), edits, "contact_id", CONTACT_FIELDS, CONTACT_COLUMNS)
    edits_a = ok.filter(a == "update_address").select(
        "address_id", "seq", *[text(c).alias(c) for c in ADDRESS_FIELDS], F.col("ms").alias("updated_at"))
    kept_a = (every_address.join(del_address.select(F.col("address_id").alias("id")), "id", "left_anti")
              .join(del_contact, "contact_id", "left_anti"))
    next_addresses = _apply_latest(kept_a.select(*ADDRESS_COLUMNS), edits_a, "address_id", ADDRESS_FIELDS, ADDRESS_COLUMNS)
    return outcomes, next_users, next_contacts, next_addresses
