"""Which user each logout ends the session of, when users' tokens change as requests are applied.

A token belongs to every user that holds it, and a logout ends the session
of the one with the lowest id.  A holder drops out by an own login, which
brings a new token, or by a logout.  So the holders of a token, in id order,
take its logouts in ``seq`` order, each only one that comes before its login.

That is decided for all tokens at once.  A holder surely takes a logout if it
would even when all undecided holders before it take one, and surely takes
none if the logouts before its login are used up by holders already decided.
Every pass settles at least the first undecided holder of each token; where a
token has one holder, as usual, one pass does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import work_root

_NEVER = (1 << 63) - 1


def logout_callers(logouts: DataFrame, users: DataFrame, logins: DataFrame) -> DataFrame:
    """``seq, caller`` of every logout that ends a session.

    ``logouts`` holds ``seq`` and ``token``, ``users`` the snapshot's ``id`` and
    ``token``, ``logins`` the successful logins as ``seq`` and ``user_id``.
    Empty and NULL tokens belong to nobody.
    """
    work_root(logouts.sparkSession)
    logouts = logouts.filter(F.col("token") != "").select("token", "seq")
    until = logins.groupBy(F.col("user_id").alias("id")).agg(F.min("seq").alias("until"))
    holders = (users.filter(F.col("token") != "").select("token", "id")
               .join(logouts.select("token").distinct(), "token", "left_semi")
               .join(until, "id", "left").withColumn("until", F.coalesce("until", F.lit(_NEVER))))
    # A running count over both gives a logout its number and a holder the logouts before its login.
    events = logouts.withColumn("id", F.lit(None).cast("string")).unionByName(
        holders.select("token", F.col("until").alias("seq"), "id"))
    in_time = Window.partitionBy("token").orderBy("seq", F.col("id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("n", F.count_if(F.col("id").isNull()).over(in_time)).checkpoint()
    before = Window.partitionBy("token").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    holders = events.filter("id IS NOT NULL").select("token", "id", "n", F.lit(None).cast("boolean").alias("takes"))
    while True:
        surely, maybe = F.count_if("takes").over(before), F.count_if(F.coalesce("takes", F.lit(True))).over(before)
        holders = holders.withColumn("surely", surely).withColumn("maybe", maybe).select(
            "token", "id", "n", "surely", F.coalesce(
                "takes", F.when(F.col("maybe") < F.col("n"), True).when(F.col("surely") >= F.col("n"), False)).alias("takes")
        ).checkpoint()
        if holders.filter("takes IS NULL").isEmpty():
            break
        holders = holders.drop("surely")
    place = F.count_if("takes").over(before) + 1
    takers = holders.withColumn("n", place).filter("takes").select("token", "n", F.col("id").alias("caller"))
    return events.filter("id IS NULL").join(takers, ["token", "n"]).select("seq", "caller")
