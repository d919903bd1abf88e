"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import checkpoint_dir, settings, unique_name


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder in the shared checkpoint folder; Spark's driver removes it when it ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{unique_name(name)}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for a table that is needed within a block only, and removed at its end."""
    folder = scratch_folder(spark, name)
    try:
        yield f"{folder}/table"
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, what a query has shuffled leaves the disks as soon as the query ends."""
    return settings(spark, **{"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and read it back.

    Later steps then see the very same rows, also when executors are lost, and don't compute them
    again.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, with the rows dealt to buckets by ``key``, as many as shuffles have partitions.

    Groups and joins by ``key`` then leave the table where it is.
    """
    spark = df.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), unique_name(name)
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key)
    rows.option("path", f"{scratch_folder(spark, name)}/table").saveAsTable(table)
    return spark.table(table)
