"""Reports over the API's routes: daily figures, and minutes of unusual traffic.

A route is a URL path with its ids folded together.  Both reports read the log
table once and reduce it to counts before anything is ordered, so the busiest
route costs its distinct values or minutes and not its requests.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.log_stats import _response_seconds

#: The API's paths; a part that starts with a colon stands for any one non-empty part.
ROUTES = (
    "/api/users",
    "/api/users/_login",
    "/api/users/_current",
    "/api/contacts",
    "/api/contacts/:contactId",
    "/api/contacts/:contactId/addresses",
    "/api/contacts/:contactId/addresses/:addressId",
)
OTHER = "other"
PERCENTILES = {"p50_response_time": 0.5, "p95_response_time": 0.95, "p99_response_time": 0.99}
#: Minutes before a minute that it is judged by.
USUAL_MINUTES = 60


def route_of(url: Column) -> Column:
    """The route that a path fits exactly, or ``other``."""
    found = F.lit(OTHER)
    for route in ROUTES:
        pattern = "/".join("[^/]+" if part.startswith(":") else re.escape(part) for part in route.split("/"))
        found = F.when(url.rlike(rf"\A{pattern}\z"), F.lit(route)).otherwise(found)
    return found


def _value_at(rank: Column) -> Column:
    """The value at a rank from 0, among values with how many stand up to and with each."""
    return F.min(F.when(F.col("upto") > rank, F.col("value")))


def route_daily_report(logs: DataFrame) -> DataFrame:
    """Per day, method and route: requests, errors, exact response-time percentiles and bytes sent.

    Percentiles are interpolated linearly between the closest ranks.  They come
    from how often each response time occurs.
    """
    group = ["day", "method", "route"]
    counted = logs.groupBy(F.to_date("time").alias("day"), "method", route_of(F.col("url")).alias("route"),
                           _response_seconds().alias("value")).agg(
        F.count("*").alias("n"), F.count_if(F.col("response_code").between(400, 499)).alias("client"),
        F.count_if(F.col("response_code").between(500, 599)).alias("server"), F.sum("response_byte").alias("bytes"))
    within = Window.partitionBy(*group)
    ranked = counted.withColumn("upto", F.sum("n").over(within.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("last", F.sum("n").over(within) - 1)
    percentiles = []
    for name, share in PERCENTILES.items():
        place = F.col("last") * F.lit(share)
        low, high = _value_at(F.floor(place)), _value_at(F.ceil(place))
        percentiles.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("request_count"), F.sum("client").alias("client_errors"), F.sum("server").alias("server_errors"),
        *percentiles, F.sum("bytes").alias("response_bytes"))


def traffic_anomalies(logs: DataFrame) -> DataFrame:
    """Minutes in which a route's requests leave the usual range of the hour before, silent minutes included.

    With mean m and population standard deviation s of the 60 counts before it,
    a count c is unusual when ``|c - m| > 3 s``.  Multiplied out, that is
    ``(60 c - S)^2 > 9 (60 Q - S^2)`` with the sum S of the counts and Q of their
    squares: whole numbers, so nothing is rounded.  The log's first hour is not
    judged.
    """
    minute = F.unix_seconds(F.date_trunc("minute", "time")).alias("minute")
    counts = logs.groupBy(route_of(F.col("url")).alias("route"), minute).agg(F.count("*").alias("c"))
    span = counts.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    # One row of bounds, and as many routes as there are patterns.
    every = counts.select("route").distinct().crossJoin(F.broadcast(span)).select(
        "route", "first", F.explode(F.sequence("first", "last", F.lit(60).cast("long"))).alias("minute"))
    filled = every.join(counts, ["route", "minute"], "left").na.fill(0, ["c"])
    before = Window.partitionBy("route").orderBy("minute").rowsBetween(-USUAL_MINUTES, -1)
    c = F.col("c").cast("decimal(18,0)")
    judged = filled.withColumn("s", F.sum("c").over(before)).withColumn("q", F.sum(c * c).over(before)).filter(
        F.col("minute") >= F.col("first") + 60 * USUAL_MINUTES)
    s = F.col("s").cast("decimal(18,0)")
    off, spread = c * USUAL_MINUTES - s, (F.col("q") * USUAL_MINUTES - s * s).cast("decimal(36,0)")
    off = off.cast("decimal(18,0)")
    return judged.filter(off * off > spread * 9).select(
        F.timestamp_seconds("minute").alias("timestamp"), "route", F.col("c").alias("request_count"),
        (F.col("s") / USUAL_MINUTES).alias("expected_count"),
        F.when(spread > 0, off.cast("double") / F.sqrt(spread.cast("double"))).alias("score"))
