"""feedloom: keyed catalog loads from CSV feeds and task-monitoring analytics on Spark.

The package is organised by role:

* ``sources``   -- reading CSV feeds and Parquet tables, writing tables, reject dumps and JDBC.
* ``functions`` -- column expressions (null tokens, file stems, error classes, time buckets).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, merges, aggregates, metrics).
* ``plans``     -- end-to-end jobs (ingest, update, aggregate, load) and named queries.
* ``streaming`` -- the same jobs and metrics as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
