"""clickflow: clickstream and event-time analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – declared-schema readers, log-line parsing, streaming sources
* ``sinks``     – text, JDBC and keyed-upsert outputs
* ``functions`` – shared column expressions
* ``operators`` – DataFrame -> DataFrame operators (windows, joins, running
  aggregates, lateness, reconciliation, routing, partitioning)
* ``plans``     – scalable building blocks the operators share (two-level
  prefix scan, threshold lookup)
* ``streaming`` – Structured Streaming forms of the jobs
* ``jobs``      – ready-made jobs ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
