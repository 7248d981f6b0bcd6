"""Column expressions shared by the operators: the access-log grammar,
metric label sets, JSON records, timestamps, request rules and SQL functions."""
