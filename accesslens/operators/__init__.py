"""Relational operators: each takes and returns DataFrames and is built
from native Spark expressions, joins, aggregates and windows."""
