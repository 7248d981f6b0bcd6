"""Named queries and batch jobs.

Each query function takes ``(spark, base)``, where ``base`` is the folder
holding the workload's Parquet tables, and returns a lazy DataFrame.  Jobs
that write tables take their output locations as arguments.
"""
