"""Find contacts that probably are one person, as groups to merge.

Contacts of one user are linked by an equal email address or phone number, and
everything connected by links is a group.  A value that very many contacts share
links each of them to the lowest id only, so it never makes all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import work_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _shared_values(contacts: DataFrame) -> DataFrame:
    """``id`` and ``other``, the lowest id with the same value, for each value that contacts of a user share."""
    email = F.translate(F.trim("email"), _UPPER, _LOWER)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    values = contacts.select("id", "user_id", F.posexplode(F.array(email, phone)).alias("kind", "value")).filter("value != ''")
    keys = ["user_id", "kind", "value"]
    shared = values.groupBy(*keys).agg(F.min("id").alias("other"), F.max("id").alias("last")).filter("other != last")
    return values.join(shared.drop("last"), keys).filter("id != other").select("id", "other").distinct()


def _lowest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the lowest id it is connected with, of every id in ``links``.

    Each pass ties all neighbours of an id to the lowest of them, first the higher
    ones, then the lower ones.  Paths about halve in length with every pass, and
    when one changes nothing, each id is tied to its group's lowest.
    """
    work_root(links.sparkSession)
    links, seen = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "other"))).first()
        if state == seen:
            break
        seen = state
        near = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        lowest = near.groupBy("id").agg(F.min("other").alias("low")).select("id", F.least("id", "low").alias("low"))
        up = near.join(lowest, "id").filter("other > id").select(F.col("other").alias("id"), F.col("low").alias("other")).distinct().checkpoint()
        lowest = up.groupBy("id").agg(F.min("other").alias("low"))
        down = up.join(lowest, "id").filter("other != low").select(F.col("other").alias("id"), F.col("low").alias("other"))
        links = down.unionByName(lowest.withColumnRenamed("low", "other")).distinct().checkpoint()
    ends = links.select(F.col("other").alias("id"), F.col("other").alias("group_id")).distinct()
    return links.withColumnRenamed("other", "group_id").unionByName(ends)


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """``contact_id, user_id, group_id, group_size`` of every contact in a group of two or more.

    Emails are compared without outer blanks and the case of A to Z, phones by
    their digits; what is empty then links nothing.  Groups stay within a user.
    """
    groups = _lowest_reachable(_shared_values(contacts))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").join(contacts.select("id", "user_id"), "id").select(
        F.col("id").alias("contact_id"), "user_id", "group_id", "group_size")
