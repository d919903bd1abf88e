"""tidepool: batch and streaming jobs for a Parquet lakehouse bronze layer on Apache Spark.

The package is a set of plain functions over ``SparkSession`` and ``DataFrame``:

* ``tidepool.sources``   read the landing zone, orchestrator log, change feed and catalog definitions;
                         register sample tables; ingest raw files.
* ``tidepool.functions`` column expressions shared by the jobs (day parsing, label canonical form,
                         state clean-up).
* ``tidepool.operators`` catalog tables (create, drop, reset, evolve, register, describe), writes,
                         row rewrites (delete, update, merge, alter) and data checks.
* ``tidepool.plans``     the jobs themselves, each a function ``(spark, folder) -> DataFrame``.
* ``tidepool.streaming`` Structured Streaming versions of ingest and change-feed apply.
"""

__version__ = "0.1.0"
