"""The change feed applied as a stream.

A streaming aggregation keeps, per record, the change with the greatest ``change_id`` seen so far
(its position in the log) in checkpointed state. A change arriving after a later one of the same
record, or a repeated delivery, does not change that maximum, so disorder and at-least-once
delivery change nothing. Every micro-batch emits the records whose position moved; the idempotent
sink stores them per batch, and the current state is the newest position per record applied to the
deduplicated landed records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_op
from tidepool.functions.states import DELETE_OP, UPSERT_OPS
from tidepool.operators.aggregates import latest_by
from tidepool.operators.catalog import TableSpec, create_table, drop_table, read_table, table_exists
from tidepool.plans.changes import RECORD_NAMES, apply_changes, latest_records
from tidepool.plans.common import ensure_namespace
from tidepool.session import checkpoint_dir, settings
from tidepool.sources import Landing
from tidepool.sources.tables import stream_input
from tidepool.streaming.ingest import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER
from tidepool.streaming.sink import batch_writer

CHANGE_POSITIONS = "bronze.change_positions"
POSITION_COLUMNS = (
    ("table_name", "STRING"), ("id", "BIGINT"), ("change_id", "BIGINT"), ("op", "STRING"), ("dt", "STRING"),
    ("label", "STRING"), ("note", "STRING"), ("batch_id", "BIGINT"),
)


def newest_positions(stream: DataFrame) -> DataFrame:
    """Per record, the valid change with the greatest ``change_id``, maintained as streaming state."""
    valid = stream.withColumn("op", clean_op("op")).where(
        F.col("id").isNotNull() & F.col("op").isin(*UPSERT_OPS, DELETE_OP)
    )
    newest = valid.groupBy("table_name", "id").agg(
        F.max(F.struct("change_id", "op", "dt", "label", "note")).alias("w")
    )
    return newest.select("table_name", "id", "w.change_id", "w.op", "w.dt", "w.label", "w.note")


def run_change_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    changes_folder: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process all change files available now, resuming from ``checkpoint``.

    ``changes_folder`` holds the streamed ``row_changes``; by default the inputs' folder.
    """
    ensure_namespace(spark, "bronze")
    if not table_exists(spark, CHANGE_POSITIONS):
        create_table(spark, TableSpec(CHANGE_POSITIONS, POSITION_COLUMNS, ("batch_id",)))
    stream = stream_input(spark, changes_folder or folder, "row_changes", files_per_batch)
    with settings(spark, **{STATE_STORE_PROVIDER: ROCKSDB_PROVIDER}):
        query = (
            newest_positions(stream)
            .writeStream.outputMode("update")
            .foreachBatch(batch_writer(CHANGE_POSITIONS))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored position per record applied to the newest landed records."""
    positions = read_table(spark, CHANGE_POSITIONS)
    winners = latest_by(positions, ["table_name", "id"], ["change_id"], ["op", "dt", "label", "note"])
    return apply_changes(latest_records(Landing(spark, folder)), winners).select(*RECORD_NAMES)


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the change stream from a fresh checkpoint until drained; return the current records."""
    drop_table(spark, CHANGE_POSITIONS)
    checkpoint = f"{checkpoint_dir(spark)}/streams/apply_changes/{uuid.uuid4().hex}"
    run_change_stream(spark, folder, checkpoint)
    return current_records(spark, folder)
