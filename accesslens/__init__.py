"""accesslens: web access-log and operations-metrics analytics on Spark.

The package turns raw access-log records into a typed log table, keeps
per-minute traffic rollups, evaluates dashboard metric panels over scraped
samples, compares benchmark runs of two pipeline architectures and answers
and applies the contacts service's API requests in bulk.  Every operator is
a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same code runs in batch and in
Structured Streaming.

Subpackages:

* ``sources``   - table readers, file, JDBC and message-queue connectors
* ``functions`` - column expressions (log grammar, labels, JSON, rules)
* ``operators`` - the relational building blocks
* ``plans``     - named queries and batch jobs composed from operators
* ``streaming`` - the long-running ingest and rollup queries
"""

__version__ = "0.1.0"
