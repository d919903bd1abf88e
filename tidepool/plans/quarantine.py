"""Landed rows that break a rule: setting them aside, and loading them once nothing speaks against it.

The quarantine table keeps every row that was ever set aside, with its reasons. A row that is loaded later
takes its ``quarantine_id`` along into its table, and a ledger lists all that did. After a stop in
between, the next reload sees by these ids which rows arrived, so none is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import (
    TableSpec, add_column, append, create_table, declared_columns, drop_table, empty_table, read_table, table_exists,
)
from tidepool.plans.common import ensure_namespace
from tidepool.plans.ingest import (
    QUARANTINE, bronze_specs, load_tables, load_tables_from_stage, rows_of_tables, stage_by_table,
    write_quarantine,
)
from tidepool.plans.quality import RULE_VIOLATIONS_SQL_BODY, classify_rows
from tidepool.sources import Landing

RELOADED = "bronze.reloaded_rows"
ID = ("quarantine_id", "STRING")


def split_landed_rows(landing: Landing) -> list[TableSpec]:
    """Replace the registered tables by the landed rows that break no rule, and the quarantine by all others."""
    spark = landing.spark
    ensure_namespace(spark, "bronze")
    classified = classify_rows(landing)
    staged = stage_by_table(
        classified.select("table_name", "file_id", "id", "dt", "label", "note", "event_ts", "reasons")
    )
    try:
        specs = bronze_specs(spark, landing)
        load_tables_from_stage(spark, staged, specs, replace=True, where=F.size("reasons") == 0)
        write_quarantine(read_table(spark, staged).where(F.size("reasons") > 0), replace=True)
    finally:
        drop_table(spark, staged)
    return specs


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split landed rows into clean rows, loaded into their bronze tables, and a quarantine of rows
    breaking at least one rule with their reasons; returns the quarantine table."""
    split_landed_rows(Landing(spark, folder))
    return read_table(spark, QUARANTINE).select("file_id", "id", "dt", "label", "reasons")


def checked_again(landing: Landing) -> DataFrame:
    """All rows ever quarantined, with the rules that they still break as ``open_reasons``."""
    first = read_table(landing.spark, QUARANTINE).withColumnRenamed("reasons", "first_reasons").drop("table_name")
    return classify_rows(landing, rows=first).select(
        "table_name", *[c for c in first.columns if c != "first_reasons"],
        F.col("first_reasons").alias("reasons"), F.col("reasons").alias("open_reasons"),
    )


def reload_rows(landing: Landing) -> int:
    """Append the quarantined rows that break no rule any more to their tables; return how many did.

    Tables get a column for the ids of such rows when the first arrives; their files stay as they are.
    """
    spark = landing.spark
    if not table_exists(spark, RELOADED):
        create_table(spark, TableSpec(RELOADED, (ID, ("reloaded_at", "TIMESTAMP_NTZ"))))
    done = read_table(spark, RELOADED).select("quarantine_id")
    ready = checked_again(landing).where(F.size("open_reasons") == 0).join(done, "quarantine_id", "left_anti")
    staged = stage_by_table(ready.drop("reasons", "open_reasons"))
    try:
        rows = read_table(spark, staged)
        names = {r.table_name for r in rows.select("table_name").distinct().collect()}  # registered ones only
        specs = [TableSpec(s.name, (*s.columns, ID), s.partition_by, s.location) for s in bronze_specs(spark, landing) if s.name in names]
        if not specs:
            return 0
        for spec in specs:
            if table_exists(spark, spec.name) and ID[0] not in declared_columns(spark, spec.name):
                add_column(spark, spec.name, *ID)
        held = [spec for spec in specs if table_exists(spark, spec.name)]
        new = rows
        if held:
            arrived = rows_of_tables(spark, held, [ID[0]]).where("quarantine_id IS NOT NULL")
            new = rows.join(arrived, "quarantine_id", "left_anti")
        load_tables(new, specs, replace=False)
        append(rows.select("quarantine_id", F.localtimestamp().alias("reloaded_at")), RELOADED)
        return rows.count()
    finally:
        drop_table(spark, staged)


def reload_quarantined(spark: SparkSession, folder: str, first: tuple[str, ...] = ("bronze",)) -> DataFrame:
    """Load landed rows while only the tables of the namespaces ``first`` are registered, then register
    all others and reload the quarantine. Returns what became of each quarantined row."""
    drop_table(spark, RELOADED)
    known = {spec.name for spec in split_landed_rows(Landing(spark, folder, first))}
    landing = Landing(spark, folder)
    for spec in bronze_specs(spark, landing):
        if spec.name not in known:
            ensure_namespace(spark, spec.name.split(".")[0])
            empty_table(spark, spec)
    reload_rows(landing)
    done = read_table(spark, RELOADED).select("quarantine_id", F.lit(True).alias("done"))
    return checked_again(landing).join(done, "quarantine_id", "left").select(
        "table_name", "file_id", "id", "dt", "label", "reasons", "open_reasons", F.col("done").isNotNull().alias("reloaded"))


# The rules are applied once with the tables of one namespace and once with all.
RELOADED_ROWS_SQL = RULE_VIOLATIONS_SQL_BODY + """
SELECT q.table_name, file_id, id, dt, label,
       CASE WHEN b.table_name IS NULL AND NOT list_contains(reasons, 'unregistered_table')
            THEN list_append(reasons, 'unregistered_table') ELSE reasons END AS reasons,
       reasons AS open_reasons, len(reasons) = 0 AS reloaded
FROM q LEFT JOIN (SELECT table_name FROM table_defs WHERE namespace = 'bronze') b ON b.table_name = q.table_name
WHERE len(reasons) > 0 OR b.table_name IS NULL
"""
