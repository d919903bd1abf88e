"""Session helpers: temporary settings, lineage checkpoints and the storage root of a job run."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


# Told apart from applications that start in the same moment.
_APPLICATION = uuid.uuid4().hex[:8]


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Set session settings for the duration of a block and restore the previous values.

    Setting names contain dots, so pass them as ``**{"spark.sql.x": "v"}``.
    """
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder; on a cluster this is shared storage."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage checkpoints named by ``spark.checkpoint.dir``.

    The setting is read from the session. Where it is unset, a local session takes a folder under its
    warehouse, and a cluster, whose machines might not share that, is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the re-based frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unique_name(prefix: str) -> str:
    """A collision-free identifier for temporary views and staging tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def lakehouse_root(spark: SparkSession) -> str:
    """Storage root of the lakehouse namespaces: ``spark.tidepool.root`` when set, else a folder of this
    application in the session warehouse.

    Spark's own catalog lives as long as the application, so applications that share a warehouse must
    not share folders: one would find files of tables that its catalog doesn't know. Set the root
    where a metastore keeps the tables.
    """
    own = f"{warehouse_dir(spark)}/lakehouse/{spark.sparkContext.applicationId}-{_APPLICATION}"
    return (spark.conf.get("spark.tidepool.root", None) or own).rstrip("/")
