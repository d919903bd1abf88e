"""Landed rows ingested as a stream into the bronze layer, dropping exact repeats.

The landed-row files are read as a file stream; each micro-batch joins the static file and catalog
tables to find its registered target, and a streaming deduplication on the record columns keeps the
first arrival of every distinct record in the checkpointed state, so repeats inside a file, across
re-delivered files and across restarts are dropped. The result does not depend on arrival order or
batch sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import quote, sql_string
from tidepool.plans.common import ensure_namespace
from tidepool.session import checkpoint_dir, lakehouse_root, settings
from tidepool.sources import Landing
from tidepool.sources.tables import stream_input

STREAMED_RECORDS = "bronze.streamed_records"
# State of streaming deduplication and aggregation lives in RocksDB on local disk, checkpointed to
# the checkpoint folder, so it can grow past executor memory.
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# JSON has milliseconds unless told otherwise, which would make two records one.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
RECORD_KEY = ("table_name", "id", "dt", "label", "note", "event_ts")


def registered_records(stream: DataFrame, landing: Landing) -> DataFrame:
    """Stream rows with a registered target and an id, as deduplicated bronze records."""
    targets = landing.files().select("file_id", "table_name").join(
        F.broadcast(landing.defs().select("table_name", "column_names")), "table_name"
    )
    joined = stream.join(targets, "file_id")
    note = F.when(F.array_contains("column_names", "note"), F.col("note"))
    records = joined.where(F.col("id").isNotNull()).select(
        "table_name", "id", "dt", "label", note.alias("note"), "event_ts"
    )
    return records.withColumn("_record", record_digest(*RECORD_KEY)).dropDuplicates(["_record"]).drop("_record")


def record_digest(*cols: str):
    """A 256-bit digest of a record's values, NULLs included, as the deduplication state key.

    The JSON form names every field and omits NULL ones, so two records share it only when equal in
    every column (NULL equal to NULL); the state then holds 32 bytes per distinct record instead of
    the record's text, which may run to kilobytes.
    """
    exact = {"timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), exact), 256))


def run_landing_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    rows_folder: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process all landed-row files available now into ``output``, resuming from ``checkpoint``.

    ``output`` is written by Spark's Parquet file sink, whose metadata log commits each micro-batch
    exactly once: a batch replayed after a stop replaces its own files, and readers of ``output``
    see only committed batches. ``rows_folder`` holds the streamed ``landing_rows``; by default the
    inputs' folder.
    """
    landing = Landing(spark, folder)
    stream = stream_input(spark, rows_folder or folder, "landing_rows", files_per_batch)
    with settings(spark, **{STATE_STORE_PROVIDER: ROCKSDB_PROVIDER}):
        query = (
            registered_records(stream, landing)
            .writeStream.format("parquet")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def streamed_records(spark: SparkSession, output: str) -> DataFrame:
    """The committed records of the landing stream at ``output``."""
    return spark.read.parquet(output).select(*RECORD_KEY)


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the landing stream from a fresh checkpoint until drained into ``bronze.streamed_records``
    and return the records read back by that name."""
    ensure_namespace(spark, "bronze")
    run = uuid.uuid4().hex
    checkpoint = f"{checkpoint_dir(spark)}/streams/landing_ingest/{run}"
    output = f"{lakehouse_root(spark)}/bronze/streamed_records/{run}"
    run_landing_stream(spark, folder, checkpoint, output)
    spark.sql(f"DROP TABLE IF EXISTS {quote(STREAMED_RECORDS)}")
    spark.sql(f"CREATE TABLE {quote(STREAMED_RECORDS)} USING parquet LOCATION {sql_string(output)}")
    return spark.table(STREAMED_RECORDS).select(*RECORD_KEY)


DISTINCT_REGISTERED_RECORDS_SQL = """
SELECT DISTINCT f.table_name, r.id, r.dt, r.label,
       CASE WHEN list_contains(d.column_names, 'note') THEN r.note END AS note, r.event_ts
FROM landing_rows r JOIN landing_files f USING (file_id) JOIN table_defs d ON d.table_name = f.table_name
WHERE r.id IS NOT NULL
"""
