"""Bulk answers to the contacts service's read requests.

The service looks entities up one request at a time.  Here a whole table of
requests is answered at once: token resolution, ownership checks and
lookups are equi-joins between requests and the user, contact and address
snapshots, so they shuffle on the join key and adaptive execution turns a
join into a broadcast when one side is small at run time and splits a hot
key (a load tester's token or contacts) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.rules import failed_rules, is_uuid, page_value, size_value, text

OK, INVALID, NOT_FOUND, CONFLICT, UNAUTHORIZED = "ok", "invalid", "not_found", "conflict", "unauthorized"

# Actions that carry no token: the caller is named in the body.
UNAUTHENTICATED_ACTIONS = ("register", "login")

# Contacts of one owner that are compared with a search together; a larger owner's are dealt into several blocks.
OWNER_BLOCK = 10_000

# Sub-groups a search's matches are ranked in before the page is cut.
SEARCH_SALTS = 16

# Ranked matches kept in one row; also the largest page.
RANK_BLOCK = 100

# Searches with the same filters share a row if their ``seq`` lies in the same range of so many.
SEQ_RANGE = 1 << 20

# What a search's matches depend on.
FILTERS = ["caller", "name", "email", "phone"]

# Search filter limits (characters).
SEARCH_LIMITS = {"name": 100, "email": 200, "phone": 20}


def distinct_requests(requests: DataFrame, actions: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``seq`` (retried copies are identical), optionally of some actions."""
    if actions is not None:
        requests = requests.filter(F.col("action").isin(list(actions)))
    return requests.dropDuplicates(["seq"])


def token_owners(users: DataFrame) -> DataFrame:
    """``token -> caller``: the lowest user id holding each non-empty token."""
    return (users.filter(F.col("token").isNotNull() & (F.col("token") != ""))
            .groupBy("token").agg(F.min("id").alias("caller")))


def with_caller(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with ``caller``: the user whose token equals the request's, or NULL.

    Empty and NULL tokens never match; for the join they are replaced by values
    of their own, which spreads these requests over all tasks.
    """
    nobody = F.concat(F.lit("\x00"), F.hex(F.xxhash64("seq")))
    keyed = requests.withColumn("_key", F.when(F.col("token") != "", F.col("token")).otherwise(nobody))
    return keyed.join(token_owners(users).withColumnRenamed("token", "_key"), "_key", "left").drop("_key")


def resolve_tokens(requests: DataFrame, users: DataFrame) -> DataFrame:
    """``seq, action, user_id, outcome`` for every authenticated request."""
    reqs = distinct_requests(requests).filter(~F.col("action").isin(list(UNAUTHENTICATED_ACTIONS)))
    return with_caller(reqs, users).select(
        "seq", "action", F.col("caller").alias("user_id"),
        F.when(F.col("caller").isNotNull(), F.lit(OK)).otherwise(F.lit(UNAUTHORIZED)).alias("outcome"))


def current_user(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The caller's public profile for each current-user request."""
    reqs = with_caller(distinct_requests(requests, ("current_user",)).select("seq", "token"), users)
    profile = users.select(F.col("id").alias("caller"), "id", "name", "created_at", "updated_at")
    joined = reqs.join(profile, "caller", "left")
    ok = F.col("caller").isNotNull()
    return joined.select(
        "seq", F.when(ok, F.lit(OK)).otherwise(F.lit(UNAUTHORIZED)).alias("outcome"),
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.nullif(F.col("name"), F.lit(""))).alias("name"),
        F.when(ok, F.col("created_at")).alias("created_at"),
        F.when(ok, F.col("updated_at")).alias("updated_at"))


def owned_contacts(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Requests with ``owned_contact``: the contact id when the caller owns it."""
    owned = contacts.select(F.col("id").alias("contact_id"), F.col("user_id").alias("caller"),
                            F.col("id").alias("owned_contact"))
    return requests.join(owned, ["contact_id", "caller"], "left")


CONTACT_VIEW = ["id", "first_name", "last_name", "email", "phone", "created_at", "updated_at"]
ADDRESS_VIEW = ["id", "street", "city", "province", "postal_code", "country", "created_at", "updated_at"]


def get_contacts(requests: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Answer get-contact requests: unauthorized, invalid id, not found or the contact."""
    reqs = with_caller(distinct_requests(requests, ("get_contact",)), users)
    found = contacts.select(F.col("id").alias("contact_id"), F.col("user_id").alias("caller"),
                            *[F.col(c).alias("c_" + c) for c in CONTACT_VIEW])
    joined = reqs.join(found, ["contact_id", "caller"], "left")
    outcome = (F.when(F.col("caller").isNull(), F.lit(UNAUTHORIZED))
               .when(~is_uuid(F.col("contact_id")), F.lit(INVALID))
               .when(F.col("c_id").isNull(), F.lit(NOT_FOUND))
               .otherwise(F.lit(OK)))
    return joined.select("seq", outcome.alias("outcome"), *[
        F.when(outcome == OK, F.col("c_" + c)).alias(c) for c in CONTACT_VIEW])


def get_addresses(requests: DataFrame, users: DataFrame, contacts: DataFrame,
                  addresses: DataFrame) -> DataFrame:
    """Answer get-address requests: the address when it belongs to an owned contact."""
    reqs = owned_contacts(with_caller(distinct_requests(requests, ("get_address",)), users), contacts)
    found = addresses.select(F.col("id").alias("address_id"), "contact_id",
                             *[F.col(c).alias("a_" + c) for c in ADDRESS_VIEW])
    joined = reqs.join(found, ["address_id", "contact_id"], "left")
    outcome = (F.when(F.col("caller").isNull(), F.lit(UNAUTHORIZED))
               .when(F.col("owned_contact").isNull(), F.lit(NOT_FOUND))
               .when(F.col("a_id").isNull(), F.lit(NOT_FOUND))
               .otherwise(F.lit(OK)))
    return joined.select("seq", outcome.alias("outcome"), *[
        F.when(outcome == OK, F.col("a_" + c)).alias(c) for c in ADDRESS_VIEW])


def list_addresses(requests: DataFrame, users: DataFrame, contacts: DataFrame,
                   addresses: DataFrame) -> DataFrame:
    """Answer list-addresses requests with the sorted ids of the contact's addresses.

    Addresses are first narrowed to the contacts actually asked for, then
    gathered per contact; the list is the answer itself.
    """
    reqs = owned_contacts(with_caller(distinct_requests(requests, ("list_addresses",)), users), contacts)
    wanted = reqs.filter(F.col("owned_contact").isNotNull()).select("contact_id").distinct()
    lists = (addresses.join(wanted, "contact_id", "left_semi")
             .groupBy("contact_id").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    joined = reqs.join(lists, "contact_id", "left")
    outcome = (F.when(F.col("caller").isNull(), F.lit(UNAUTHORIZED))
               .when(F.col("owned_contact").isNull(), F.lit(NOT_FOUND))
               .otherwise(F.lit(OK)))
    ids = F.when(outcome == OK, F.coalesce(F.col("ids"), F.array().cast("array<string>")))
    return joined.select("seq", outcome.alias("outcome"), ids.alias("address_ids"))


def like_contains(filter_text: Column) -> Column:
    """LIKE pattern for 'contains': ``%`` and ``_`` stay wildcards, every
    other character, backslash included, is literal."""
    return F.concat(F.lit("%"), F.regexp_replace(filter_text, r"\\", r"\\\\"), F.lit("%"))


def search_outcomes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Search requests with caller, filters (``''`` when absent), page, size and outcome."""
    reqs = with_caller(distinct_requests(requests, ("search_contacts",)), users)
    too_long = None
    for field, limit in SEARCH_LIMITS.items():
        cond = F.length(text(field)) > limit
        too_long = cond if too_long is None else too_long | cond
    page, size = page_value(), size_value()
    outcome = (F.when(F.col("caller").isNull(), F.lit(UNAUTHORIZED))
               .when(too_long | (page < 1) | (size < 1) | (size > 100), F.lit(INVALID))
               .otherwise(F.lit(OK)))
    return reqs.select("seq", "caller", *[text(field).alias(field) for field in SEARCH_LIMITS],
                       page.alias("page"), size.alias("size"), outcome.alias("outcome"))


def _contains(value: str, filter_col: str) -> Column:
    """Whether ``value`` contains the filter; only one with wildcards needs a pattern."""
    v, f = F.col(value), F.col(filter_col)
    return F.when(f.contains("%") | f.contains("_"), F.like(v, like_contains(f))).otherwise(v.contains(f))


def filter_matches(asked: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each row of ``asked`` (with ``FILTERS``) with the ``contact_id`` of every matching contact of its caller.

    An equi-join on the owner with the filters as the join's residual
    condition; empty filters are skipped.  The contacts of a large owner are
    dealt into blocks, so that many tasks share them.
    """
    c = contacts.select(F.col("id").alias("contact_id"), F.col("user_id").alias("owner"), "first_name", "last_name",
                        F.col("email").alias("c_email"), F.col("phone").alias("c_phone"))
    # At most one row per OWNER_BLOCK contacts.
    large = F.broadcast(c.groupBy("owner").agg(F.ceil(F.count("*") / OWNER_BLOCK).alias("blocks")).filter("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    c = c.join(large, "owner", "left").withColumn("c_block", F.pmod(F.xxhash64("contact_id"), blocks)).drop("blocks")
    spread = (asked.join(large.withColumnRenamed("owner", "caller"), "caller", "left")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks"))
    name_ok = (F.col("name") == "") | _contains("first_name", "name") | _contains("last_name", "name")
    email_ok = (F.col("email") == "") | _contains("c_email", "email")
    phone_ok = (F.col("phone") == "") | _contains("c_phone", "phone")
    same = (F.col("caller") == F.col("owner")) & (F.col("block") == F.col("c_block"))
    return spread.join(c, same & name_ok & email_ok & phone_ok).select(*asked.columns, "contact_id")


def search_contacts(requests: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every (search, matching contact) pair of valid searches.

    Searches with the same filters are matched together and told apart at the end.
    """
    ok = search_outcomes(requests, users).filter(F.col("outcome") == OK)
    asked = ok.groupBy(*FILTERS, F.floor(F.col("seq") / SEQ_RANGE).alias("range")).agg(F.collect_list("seq").alias("seqs"))
    # A search without a seq leaves an empty list, which the outer explode keeps.
    return filter_matches(asked, contacts).select(F.explode_outer("seqs").alias("seq"), "contact_id")


def _ranked_matches(asked: DataFrame, contacts: DataFrame) -> DataFrame:
    """Matching ids in order, ``RANK_BLOCK`` to a row, up to the rank ``keep`` of their filters.

    Every row has ``total``, the number of all matches of its filters.
    """
    # Rank within hash-salted sub-groups first: an id among the first ``keep``
    # is also among the first ``keep`` of its sub-group, so the candidates are
    # exact and filters that match a huge number of contacts are sorted by
    # many tasks, not one.
    salt = Window.partitionBy(*FILTERS, "salt")
    candidates = (filter_matches(asked, contacts)
                  .withColumn("salt", F.pmod(F.xxhash64("contact_id"), F.lit(SEARCH_SALTS)))
                  .withColumn("r", F.row_number().over(salt.orderBy("contact_id")))
                  .withColumn("held", F.count("*").over(salt)).filter(F.col("r") <= F.col("keep")))
    whole = Window.partitionBy(*FILTERS)
    ranked = (candidates.withColumn("rank", F.row_number().over(whole.orderBy("contact_id")))
              .withColumn("total", F.sum(F.when(F.col("r") == 1, F.col("held"))).over(whole)))
    return (ranked.groupBy(*FILTERS, "total", F.floor((F.col("rank") - 1) / RANK_BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list("contact_id")).alias("ids")))


def contact_search_pages(requests: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """One page of matching contact ids per search, with total items and pages.

    Matches are found and ranked by id once for all searches with the same
    filters.  Each search then takes its page from at most two blocks of
    ranks, and the total from the first one, so a page past the end still
    reports it.
    """
    ok = F.col("outcome") == OK
    # No search has 2**40 matches, so a later page is as empty as that one.
    skip = F.when(ok, (F.least("page", F.lit(1 << 40)) - 1) * F.col("size"))
    searches = search_outcomes(requests, users).withColumn("skip", skip).withColumn("until", F.col("skip") + F.col("size"))
    ranked = _ranked_matches(searches.filter(ok).groupBy(*FILTERS).agg(F.max("until").alias("keep")), contacts)
    block_of = lambda rank: F.floor(rank / RANK_BLOCK)
    first = F.lit(0).cast("long")
    wanted = F.when(ok, F.array_distinct(F.array(first, block_of(F.col("skip")), block_of(F.col("until") - 1)))).otherwise(F.array(first))
    start = F.col("block") * RANK_BLOCK
    low = F.least(F.greatest(F.col("skip") - start, first), F.lit(RANK_BLOCK)).cast("int")
    high = F.greatest(F.least(F.col("until") - start, F.lit(RANK_BLOCK)).cast("int"), low)
    found = (searches.withColumn("block", F.explode(wanted)).join(ranked, [*FILTERS, "block"], "left")
             .groupBy("seq", "outcome", "page", "size")
             .agg(F.coalesce(F.max("total"), first).alias("total"),
                  F.sort_array(F.flatten(F.collect_list(F.slice("ids", low + 1, high - low)))).alias("ids")))
    return found.select(
        "seq", "outcome",
        F.when(ok, F.col("page")).alias("page"),
        F.when(ok, F.col("size")).cast("int").alias("size"),
        F.when(ok, F.col("total")).alias("total_item"),
        F.when(ok, F.ceil(F.col("total") / F.col("size"))).cast("long").alias("total_page"),
        F.when(ok, F.col("ids")).alias("contact_ids"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``seq, action, failed`` for every request of an action with field rules."""
    reqs = distinct_requests(requests).withColumn("failed", failed_rules(F.col("action")))
    return reqs.filter(F.col("failed").isNotNull()).select("seq", "action", "failed")


def export_users(users: DataFrame) -> DataFrame:
    """Public view of users: no password or token; '' names and 0 times are NULL."""
    return users.select("id", F.nullif(F.col("name"), F.lit("")).alias("name"),
                        F.nullif(F.col("created_at"), F.lit(0)).alias("created_at"),
                        F.nullif(F.col("updated_at"), F.lit(0)).alias("updated_at"))


def export_contacts(contacts: DataFrame) -> DataFrame:
    """Public view of contacts, without the owner key."""
    return contacts.select(*CONTACT_VIEW)


def entity_orphans(users: DataFrame, contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Contacts whose owner is missing and addresses whose contact is missing."""
    bad_contacts = contacts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
        F.lit("contacts").alias("table_name"), "id", F.col("user_id").alias("parent_id"))
    bad_addresses = addresses.join(contacts.select(F.col("id").alias("contact_id")), "contact_id",
                                   "left_anti").select(
        F.lit("addresses").alias("table_name"), "id", F.col("contact_id").alias("parent_id"))
    return bad_contacts.unionByName(bad_addresses)


def export_addresses(addresses: DataFrame) -> DataFrame:
    """Public view of addresses, without the contact key."""
    return addresses.select(*ADDRESS_VIEW)


def export_user_tokens(users: DataFrame) -> DataFrame:
    """The token view of users (the login response): id and token, '' as NULL."""
    return users.select("id", F.nullif(F.col("token"), F.lit("")).alias("token"))


_VIEWS = {"users": export_users, "contacts": export_contacts, "addresses": export_addresses,
          "tokens": export_user_tokens}


def export_json(df: DataFrame, kind: str) -> DataFrame:
    """``id, json``: each row's public view as a JSON object.

    NULL fields (empty user names, zero times, empty tokens) are left out
    of the object, as the service omits empty fields.
    """
    view = _VIEWS[kind](df)
    return view.select("id", F.to_json(F.struct(*[c for c in view.columns if c != "id" or kind != "tokens"]))
                       .alias("json"))


def lookup_by_id(requests: DataFrame, table: DataFrame, request_key: str, table_key: str = "id",
                 prefix: str = "found_") -> DataFrame:
    """Requests with the row of ``table`` whose key equals ``request_key`` (or NULLs).

    ``found`` tells whether the row exists; for an existence test alone use
    :func:`rows_present` or :func:`rows_missing`, which are semi and anti
    joins and carry no table columns.
    """
    right = table.select(*[F.col(c).alias(prefix + c) for c in table.columns])
    joined = requests.join(right, requests[request_key] == right[prefix + table_key], "left")
    return joined.withColumn("found", F.col(prefix + table_key).isNotNull())


def rows_present(requests: DataFrame, table: DataFrame, request_key: str, table_key: str = "id") -> DataFrame:
    """Requests whose key exists in ``table``."""
    return requests.join(table.select(F.col(table_key).alias(request_key)).distinct(), request_key, "left_semi")


def rows_missing(requests: DataFrame, table: DataFrame, request_key: str, table_key: str = "id") -> DataFrame:
    """Requests whose key does not exist in ``table``."""
    return requests.join(table.select(F.col(table_key).alias(request_key)).distinct(), request_key, "left_anti")
