"""Jobs of the bronze layer. Each public job is ``job(spark, folder) -> DataFrame`` where ``folder``
holds the input tables as Parquet; jobs that write tables do so under the session's lakehouse root."""
