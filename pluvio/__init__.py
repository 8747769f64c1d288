"""pluvio: weather observation and forecast analytics on Apache Spark.

The library turns polled weather API responses into a partitioned JSON lake,
flattens the lake into append-only warehouse tables, derives staged views and
daily, ranking and next-24-hour marts, and reports data quality, freshness and
coverage for every layer. Every step is a DataFrame-to-DataFrame function, so
Catalyst plans each job end to end.

Subpackages:

* ``functions``  column expressions shared by the operators (rounding, slugs,
  JSON probes, UTC time arithmetic);
* ``sources``    readers and writers for the warehouse tables and the lake;
* ``operators``  the relational building blocks (validation, flattening,
  staging, marts, checks, health and status reports);
* ``plans``      whole jobs over a tables folder: load, transform, extract,
  health and refresh;
* ``streaming``  Structured Streaming versions of ingestion, extraction
  outcomes and the daily summary.
"""

__version__ = "0.1.0"
