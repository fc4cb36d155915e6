"""tripkit: taxi-trip ETL and reporting as composable Spark DataFrame jobs.

Subpackages:

* ``functions`` – column expressions (trip duration, weekday, fare rounding, ...).
* ``sources``   – schemas, CSV feed readers, table and view writers, boundary readers.
* ``operators`` – DataFrame -> DataFrame building blocks (aggregates, percentiles,
  sessions, graph ranking, deduplication, data-quality profiles).
* ``plans``     – runnable jobs that wire sources and operators into the reports and
  the layered ETL; every job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` – Structured Streaming versions of ingest, dedup and the zone report.
"""

__version__ = "0.1.0"
