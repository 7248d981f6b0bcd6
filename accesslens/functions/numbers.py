"""Reading numbers from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def to_double(text: Column, suffix: str = "") -> Column:
    """The number that ``text`` is, with ``suffix`` (a pattern) allowed behind it, else NULL.

    A cast alone would also take a type suffix, as in ``5d``.
    """
    return F.regexp_extract(text, rf"\A\s*({NUMBER})\s*{suffix}\z", 1).try_cast("double")
