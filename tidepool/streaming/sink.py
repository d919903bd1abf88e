"""An idempotent micro-batch sink.

Each micro-batch is written into its own ``batch_id`` partition of the target table with dynamic
partition overwrite. When a run stops after writing a batch but before its checkpoint commit, the
restarted query replays that batch id, and the replay replaces the partition instead of adding a
second copy: every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.catalog import insert


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        insert(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, overwrite=True, dynamic=True)

    return write
