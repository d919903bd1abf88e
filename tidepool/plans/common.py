"""Helpers shared by jobs that write lakehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import TableSpec, create_schema, read_table, reset_table
from tidepool.session import lakehouse_root
from tidepool.sources import Landing


def ensure_namespace(spark: SparkSession, name: str = "bronze") -> str:
    """Create namespace ``name`` under the lakehouse root if absent; return the root."""
    root = lakehouse_root(spark)
    create_schema(spark, name, f"{root}/{name}")
    return root


def store(df: DataFrame, name: str, columns: Sequence[tuple[str, str]], partition_by: Sequence[str] = (), gather: bool = True) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the table read back by name. For ``gather`` see
    :func:`tidepool.operators.catalog.insert`."""
    spark = df.sparkSession
    ensure_namespace(spark, name.split(".")[0])
    reset_table(df, TableSpec(name, tuple(columns), tuple(partition_by)), gather)
    return read_table(spark, name)


def rows_for_table(landing: Landing, table_name: str) -> DataFrame:
    """Landed rows whose file targets ``table_name`` exactly, with the file's landing facts.

    The filter on the file table is pushed into its scan; the landed rows then meet only the
    matching file ids.
    """
    files = landing.files().where(F.col("table_name") == table_name).select(
        "file_id", "table_name", "landed_at", "schema_version", "path"
    )
    return landing.rows().join(files, "file_id", "inner")
