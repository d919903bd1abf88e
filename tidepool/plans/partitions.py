"""Files of partitioned tables: how many and how large they are, and merging small ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import decode_partition, encode_partition, encoded_partitions, partition_columns, read_table
from tidepool.operators.parallel import run_all
from tidepool.operators.rewrite import replace_partitions, within_partitions
from tidepool.plans.ingest import load_partitioned_tables, rows_of_tables

TARGET_BYTES = 128 << 20


def partition_files(spark: SparkSession, name: str, small_below: int = TARGET_BYTES) -> DataFrame:
    """Per partition of table ``name`` its ``rows``, ``files``, ``bytes`` and ``small_files``, those of less
    than ``small_below`` bytes. Rows are counted per file first, without reading any column."""
    parts, encoded = partition_columns(spark, name), encoded_partitions(spark, name)
    stored = spark.table(name).select(*parts, "_metadata.file_path", "_metadata.file_size")
    per_file = stored.groupBy(*parts, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    sums = per_file.groupBy(*parts).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"),
        F.count_if(F.col("file_size") < small_below).alias("small_files"),
    )
    return sums.withColumns({c: decode_partition(F.col(c)) for c in encoded})


def compact(spark: SparkSession, name: str, where: Column | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the partitions of ``name`` that ``where`` selects, all by default.

    A partition is written anew if that leaves it fewer files, as many as its stored bytes fill at
    ``target_bytes``; all others keep theirs. A stop midway loses nothing, as for every rewrite. Returns the
    files per rewritten partition ``before`` and ``after``.
    """
    parts, encoded = partition_columns(spark, name), encoded_partitions(spark, name)
    fewer = F.ceil(F.col("bytes") / target_bytes)
    files = partition_files(spark, name, target_bytes).where("small_files > 1").where(fewer < F.col("files"))
    before = (files if where is None else files.where(where)).select(*parts, F.col("files").alias("before"), fewer.alias("files")).collect()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(name).select(*parts).schema)
    known = spark.createDataFrame(before, f"{schema}, before bigint, files bigint")
    if before:
        touched = known.select(*parts).collect()
        number = known.withColumns({c: encode_partition(F.col(c)) for c in encoded})
        replace_partitions(spark, name, within_partitions(read_table(spark, name), touched, parts), touched, number)
    after = partition_files(spark, name, target_bytes)
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in parts]
    return known.alias("b").join(after.alias("a"), same).select(*[F.col(f"b.{c}") for c in (*parts, "before")], F.col("a.files").alias("after"))


def partition_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and bytes of each partition after loading the partitioned tables."""
    out = None
    for spec in load_partitioned_tables(spark, folder):
        sizes = partition_files(spark, spec.name).select(F.lit(spec.name).alias("table_name"), "dt", "rows", "files", "bytes")
        out = sizes if out is None else out.unionByName(sizes)
    return out


def compact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partitioned tables in two appends, merge their small files and return all rows."""
    specs = load_partitioned_tables(spark, folder, appends=2)
    run_all([lambda name=spec.name: compact(spark, name) for spec in specs])
    return rows_of_tables(spark, specs, ["table_name", "id", "dt", "label", "note"])


ROWS_OF_PARTITIONED_TABLES_SQL = """
SELECT f.table_name, r.id, r.dt, r.label, CASE WHEN list_contains(d.column_names, 'note') THEN r.note END AS note
FROM landing_rows r JOIN landing_files f USING (file_id) JOIN table_defs d ON d.table_name = f.table_name
WHERE len(d.partition_cols) > 0
"""
