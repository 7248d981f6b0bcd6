"""What differs between two snapshots of the entities, as one feed for downstream copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.changes import ADDRESS_COLUMNS, ADDRESS_FIELDS, CONTACT_COLUMNS, CONTACT_FIELDS, USER_COLUMNS

#: Columns compared in each table, and the one that names a row's parent.
TABLES = {"users": (USER_COLUMNS, None), "contacts": (CONTACT_COLUMNS, "user_id"), "addresses": (ADDRESS_COLUMNS, "contact_id")}
#: Values that the feed hands on.  Passwords and tokens are compared but never among them.
VALUES = {**dict.fromkeys(["name", *CONTACT_FIELDS, *ADDRESS_FIELDS], "string"), "created_at": "long", "updated_at": "long"}
SCHEMA = "table_name string, change string, id string, parent_id string, " + ", ".join(f"{c} {t}" for c, t in VALUES.items())


def _table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    columns, parent = TABLES[name]
    old, new = (df.select("id", F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    change = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed").otherwise("changed")
    # Structs are equal when all their fields are, NULLs included.
    differ = old.join(new, "id", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), F.coalesce("new", "old").alias("row"))

    def value(column: str | None, kind: str):
        return F.col("row")[column] if column in columns else F.lit(None).cast(kind)

    return differ.select(F.lit(name).alias("table_name"), "change", "id", value(parent, "string").alias("parent_id"),
                         *[value(c, kind).alias(c) for c, kind in VALUES.items()])


def change_feed(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per user, contact and address that was added, changed or removed.

    Both arguments hold the tables of ``TABLES`` by name.  A row has the record's
    new values, or its last ones if it was removed; columns that its table lacks
    are NULL.  Records that are equal in both snapshots are not listed.
    """
    users, contacts, addresses = (_table_changes(name, before[name], after[name]) for name in TABLES)
    return users.unionByName(contacts).unionByName(addresses)
