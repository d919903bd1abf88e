"""Tables of an earlier process, given back to a new one by name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import drop_table, forget_table, register_recorded_tables, specs_from_rows
from tidepool.plans.common import ensure_namespace
from tidepool.plans.ingest import load_tables_from_stage, loadable_rows, rows_of_tables, stage_by_table
from tidepool.session import lakehouse_root, unique_name
from tidepool.sources import Landing


def load_for_later(landing: Landing) -> list[str]:
    """Load every defined table in a folder of its own, then take it out of this process's catalog, as if
    the process had ended. Returns the tables' names."""
    spark = landing.spark
    ensure_namespace(spark, "bronze")
    place = f"{lakehouse_root(spark)}/{unique_name('kept')}"
    specs = [replace(s, location=f"{place}/{s.name}") for s in specs_from_rows(landing.defs().collect(), place)]
    for spec in specs:
        drop_table(spark, spec.name)
    staged = stage_by_table(loadable_rows(landing).drop("event_ts", "landed_at"))
    try:
        load_tables_from_stage(spark, staged, specs)
    finally:
        drop_table(spark, staged)
    for spec in specs:
        forget_table(spark, spec.name)
    return [spec.name for spec in specs]


def register_defined_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register all defined tables over the files that an earlier load left, and count what they hold."""
    landing = Landing(spark, folder)
    names = set(load_for_later(landing))
    specs = [spec for spec in register_recorded_tables(spark) if spec.name in names]
    rows = rows_of_tables(spark, specs, ["table_name", "id", "dt", "label"])
    counts = rows.groupBy("table_name").agg(
        F.count("*").alias("rows"), *[F.count_distinct(c).alias(f"distinct_{c}s") for c in ("id", "dt", "label")])
    return landing.defs().select("table_name").join(counts, "table_name", "left").na.fill(0)


RECORDS_OF_DEFINED_TABLES_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS rn
                          FROM landing_files) WHERE rn = 1)
SELECT d.table_name, count(r.file_id) AS rows, count(DISTINCT r.id) AS distinct_ids, count(DISTINCT r.dt) AS distinct_dts,
       count(DISTINCT r.label) AS distinct_labels
FROM table_defs d LEFT JOIN f USING (table_name) LEFT JOIN landing_rows r USING (file_id) GROUP BY d.table_name
"""
