"""Reading the bronze layer's inputs from a folder of Parquet tables.

Each input is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes
columns and pushes filters down into the Parquet scan of whatever a job selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The inputs of the bronze layer: landed records, landed files, the orchestrator's task log,
# the change feed, the catalog's table definitions and its schema log.
INPUT_TABLES = ("landing_rows", "landing_files", "load_runs", "row_changes", "table_defs", "schema_changes")

# Shared sample tables that can be exposed under catalog names.
SAMPLE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the bronze layer's inputs in one folder; with ``namespaces``, only tables of these
    count as registered."""

    spark: SparkSession
    folder: str
    namespaces: tuple[str, ...] | None = None

    def rows(self) -> DataFrame:
        return read_input(self.spark, self.folder, "landing_rows")

    def files(self) -> DataFrame:
        return read_input(self.spark, self.folder, "landing_files")

    def runs(self) -> DataFrame:
        return read_input(self.spark, self.folder, "load_runs")

    def changes(self) -> DataFrame:
        return read_input(self.spark, self.folder, "row_changes")

    def defs(self) -> DataFrame:
        """Catalog definitions: a fixed, small table, so joins against it may broadcast it."""
        defs = read_input(self.spark, self.folder, "table_defs")
        return defs if self.namespaces is None else defs.where(F.col("namespace").isin(*self.namespaces))

    def schema_log(self) -> DataFrame:
        return read_input(self.spark, self.folder, "schema_changes")

    def rows_with_table(self, how: str = "inner") -> DataFrame:
        """Landed rows with the target ``table_name`` of their file, plus the file's landing facts.

        ``how="left"`` keeps rows of unknown files with a NULL ``table_name``. The file side is
        not forced to broadcast: it grows with the data, so adaptive execution picks broadcast only
        when the measured size is under the threshold and a shuffle join otherwise; a file holding
        a large share of the rows is split by the adaptive skew-join handling.
        """
        files = self.files().select(
            "file_id", "table_name", "path", "landed_at", "schema_version", "run_id"
        )
        return self.rows().join(files, "file_id", how)

    def counts_with_table(self, how: str = "inner") -> DataFrame:
        """Landed rows counted per file and raw ``dt`` as ``n``, with the file's ``table_name`` and
        ``landed_at``. Only the counts meet the file table, not the rows."""
        counts = self.rows().groupBy("file_id", "dt").agg(F.count(F.lit(1)).alias("n"))
        return counts.join(self.files().select("file_id", "table_name", "landed_at"), "file_id", how)


def register_samples(spark: SparkSession, folder: str, names: tuple[str, ...] = SAMPLE_TABLES) -> list[str]:
    """Expose sample tables in ``folder`` as temporary views named after the tables.

    Views are lazy pointers at the files, so registration reads no data. Returns the view names.
    """
    registered = []
    for name in names:
        read_input(spark, folder, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def stream_input(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read input ``name`` of ``folder`` as a file stream with the schema of its batch read.

    A table stored as a folder of files is streamed from that folder; a table stored as a single
    file is streamed from its parent folder restricted to that file name. ``files_per_batch``
    bounds each micro-batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(read_input(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
