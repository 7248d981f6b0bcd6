"""Readers and writers: Parquet tables, rotated log files, CSV run samples,
JDBC databases and the message queue."""
