"""Expressions for structured JSON request records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.numbers import to_double

# The 23 fields of a structured request record, in order, with their types.
# Text fields default to '', numbers to 0.
RECORD_FIELDS = [
    ("ts", "string"), ("remote_ip", "string"), ("latency_us", "double"), ("host", "string"),
    ("http_method", "string"), ("encoded_http_method", "int"), ("request_uri", "string"),
    ("url_path", "string"), ("url_query", "string"), ("http_version", "string"),
    ("encoded_http_version", "int"), ("response_status", "int"), ("encoded_status", "int"),
    ("response_size", "int"), ("user_agent", "string"), ("device_family", "string"),
    ("encoded_device", "int"), ("country", "string"), ("encoded_country", "int"),
    ("referrer", "string"), ("request_id", "string"), ("msg", "string"), ("level", "string"),
]


def parse_record(payload: Column) -> Column:
    """Struct of the 23 fields as raw text; NULL when the payload is not one JSON object.

    The parser stops where a value ends, so the payload is read as the only
    element of an array: text behind the object then breaks it.  Every field is
    read as text so that type coercion is explicit afterwards.
    """
    schema = "ARRAY<STRUCT<" + ", ".join(f"`{name}`: STRING" for name, _ in RECORD_FIELDS) + ">>"
    found = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, found[0])


def is_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def typed_field(parsed: Column, name: str, kind: str) -> Column:
    raw = parsed.getField(name)
    if kind == "string":
        return F.coalesce(raw, F.lit(""))
    number = to_double(raw, r"\s*") if kind == "double" else raw.try_cast(kind)
    return F.coalesce(number, F.lit(0).cast(kind))


# An ISO-8601 date-time after removing Z: date, optionally T or space and
# HH:mm with optional :ss and fraction, then an optional +hh:mm offset.
ISO_SHAPE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
             r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:[.][0-9]+)?)?([+-][0-9]{2}:[0-9]{2})?)?\z")


def wall_clock_iso(text: Column) -> Column:
    """Whole-second wall clock of an ISO-8601 text; the offset is dropped, not applied.

    A bare date gives midnight; anything else that is not a real date-time
    gives NULL.  The result reads in UTC as the written clock.
    """
    t = F.regexp_replace(text, "Z", "")
    ok = t.rlike(ISO_SHAPE)
    date = F.regexp_extract(t, ISO_SHAPE, 1)
    hm = F.regexp_extract(t, ISO_SHAPE, 2)
    ss = F.regexp_extract(t, ISO_SHAPE, 3)
    clock = F.concat(date, F.lit(" "),
                     F.when(hm == "", F.lit("00:00")).otherwise(hm), F.lit(":"),
                     F.when(ss == "", F.lit("00")).otherwise(ss), F.lit("+0000"))
    return F.when(ok, F.try_to_timestamp(clock, F.lit("yyyy-MM-dd HH:mm:ssZ")))
