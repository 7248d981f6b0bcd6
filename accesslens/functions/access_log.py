"""Column expressions for the nginx access-log line format.

A line is written as::

    <ip> - - [<dd/Mon/yyyy:HH:mm:ss +zzzz>] time:<seconds> s "<METHOD> <target> <protocol>" <status> <bytes> "<referer>" "<agent>"

It is accepted when it matches that grammar from its first character
(trailing text is ignored), its time is a real date, its numbers fit the
table's types and its text fields fit the table's byte limits.  Everything
here is a native Spark expression, so parsing stays inside whole-stage code
generation and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log grammar, anchored at the start of the line only.  Groups:
# ip, time, seconds, method, target, protocol, status, bytes, agent.  The
# referer is matched but not captured.
LINE_PATTERN = (
    r'^(\S+) - - \[([^\]]+)\] time:([0-9.]+) s "([A-Z]+) (\S+) ([^"]+)" '
    r'([0-9]{3}) ([0-9]+) "[^"]*" "([^"]+)"'
)

GROUPS = ("ip", "time_text", "seconds", "method", "target", "protocol",
          "status", "bytes", "agent")

# Shape of the bracketed time: dd/Mon/yyyy:HH:mm:ss followed by a +hhmm or
# -hhmm offset.  Whether the date is real is checked by parsing it.
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"

# The seconds field reads as one decimal number: digits with at most one dot.
SECONDS_SHAPE = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Byte limits of the log table's text columns.
MAX_BYTES = {"ip": 50, "method": 10, "url": 255, "protocol": 10, "user_agent": 255}

# Reject reasons, in the order they are checked.
NO_MATCH, BAD_TIME, BAD_NUMBER, TOO_LONG = "no_match", "bad_time", "bad_number", "too_long"

_SEP = "\u0000"


def capture_groups(line: Column) -> Column:
    """Array of the nine captured groups, NULL when the line does not match.

    One regex pass rewrites a matching line into its groups joined by NUL,
    and a split cuts them apart.
    """
    packed = F.regexp_replace(line, LINE_PATTERN + r"[\s\S]*",
                              _SEP.join(f"${i}" for i in range(1, 10)))
    return F.when(F.coalesce(line.rlike(LINE_PATTERN), F.lit(False)), F.split(packed, _SEP, -1))


def exact_groups(line: Column, groups: Column) -> Column:
    """Repair :func:`capture_groups` for the rare line whose groups hold a NUL.

    Such a line splits into more than nine parts; it is re-read with one
    extraction per group.
    """
    return F.when(F.size(groups) == 9, groups).when(
        groups.isNotNull(),
        F.array(*[F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, 10)]))


# Month abbreviations as the log writes them, matched case-insensitively.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _month_number(text: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return months[F.lower(text)]


def _digits(time_text: Column, pos: int, length: int) -> Column:
    return F.substring(time_text, pos, length).cast("int")


def wall_clock_time(time_text: Column) -> Column:
    """The shown clock of ``dd/MMM/yyyy:HH:mm:ss +zzzz``, offset dropped.

    The shape is checked by a pattern, so every field sits at a fixed
    position and the timestamp is assembled arithmetically; impossible
    dates, times and zone offsets give NULL.  The result reads in UTC as the written
    clock, independent of the session time zone.
    """
    second = _digits(time_text, 19, 2)
    return F.when(
        time_text.rlike(TIME_SHAPE) & (second < 60) & offset_minutes(time_text).isNotNull(),
        F.try_make_timestamp(_digits(time_text, 8, 4), _month_number(F.substring(time_text, 4, 3)),
                             _digits(time_text, 1, 2), _digits(time_text, 13, 2), _digits(time_text, 16, 2),
                             second, F.lit("UTC")),
    )


def offset_minutes(time_text: Column) -> Column:
    """The written zone offset in minutes, NULL unless hours <= 23 and minutes <= 59."""
    hours, minutes = _digits(time_text, 23, 2), _digits(time_text, 25, 2)
    sign = F.when(F.substring(time_text, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when((hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))


def utc_time(time_text: Column) -> Column:
    """The instant of ``dd/MMM/yyyy:HH:mm:ss +zzzz`` with the offset applied."""
    wall = wall_clock_time(time_text)
    shift = offset_minutes(time_text).cast("long") * F.lit(60_000_000)
    return F.timestamp_micros(F.unix_micros(wall) - shift)


def split_target(target: Column) -> tuple[Column, Column]:
    """Split a request target at its first ``?`` into path and raw query.

    The query is ``-`` when there is no ``?``; nothing is decoded.
    """
    pos = F.instr(target, "?")
    url = F.when(pos > 0, F.substring_index(target, "?", 1)).otherwise(target)
    param = F.when(pos > 0, F.substr(target, pos + 1)).otherwise(F.lit("-"))
    return url, param


def reject_reason(matched: Column, time_col: Column, seconds: Column, response_time: Column,
                  response_byte: Column, too_long: Column) -> Column:
    """The first failing check, or NULL for an accepted line."""
    seconds_ok = seconds.rlike(SECONDS_SHAPE) & response_time.isNotNull()
    return (
        F.when(~matched, F.lit(NO_MATCH))
        .when(time_col.isNull(), F.lit(BAD_TIME))
        .when(~seconds_ok | response_byte.isNull(), F.lit(BAD_NUMBER))
        .when(too_long, F.lit(TOO_LONG))
    )


def over_limits(ip: Column, method: Column, url: Column, protocol: Column, agent: Column) -> Column:
    """True when a text field exceeds the log table's byte limit."""
    return (
        (F.octet_length(ip) > MAX_BYTES["ip"])
        | (F.octet_length(method) > MAX_BYTES["method"])
        | (F.octet_length(url) > MAX_BYTES["url"])
        | (F.octet_length(protocol) > MAX_BYTES["protocol"])
        | (F.octet_length(agent) > MAX_BYTES["user_agent"])
    )
