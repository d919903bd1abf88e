"""Loading files while the columns of their tables change.

A table's files between two changes of its columns go in with one append. The changes themselves touch no
file, so a load costs what it brings, however often the columns changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import (
    TableSpec, add_column, append, drop_column, drop_table, empty_table, read_table, rename_column, specs_from_rows,
    stored_columns, widen_column,
)
from tidepool.operators.parallel import run_all
from tidepool.plans.catalog_jobs import START_COLUMNS
from tidepool.plans.common import ensure_namespace
from tidepool.plans.ingest import rows_of_tables, stage_by_table
from tidepool.session import lakehouse_root
from tidepool.sources import Landing

FIELDS = ("id", "dt", "label", "note")


def apply_change(spark: SparkSession, name: str, change: Row) -> None:
    """Change the columns of a table as an entry of the schema log says. An entry that finds its column
    already added, or missing, changes nothing."""
    column, columns = change.column_name, stored_columns(spark, name)
    if change.action == "add_column" and column not in columns:
        add_column(spark, name, column, change.new_type)
    elif change.action == "rename_column" and column in columns:
        rename_column(spark, name, column, change.new_name)
    elif change.action == "drop_column" and column in columns:
        drop_column(spark, name, column)
    elif change.action == "widen_type" and column in columns:
        widen_column(spark, name, column, change.new_type)


def load_between_changes(rows: DataFrame, spec: TableSpec, log: list[Row]) -> None:
    """Load ``rows`` (id, dt, label, note, schema_version, landed_at) into the new table ``spec`` in landing
    order, and apply each entry of ``log``, sorted by time, when it was made.

    A field fills the column that has its name at the time, else the one that had it last. Rows with a
    ``note`` that land before the log first adds such a column wait for it.
    """
    spark, name = rows.sparkSession, spec.name
    changed = {c.column_name for c in log if c.action != "add_column"}
    parts = () if changed & set(spec.partition_by) else spec.partition_by  # only a rewrite changes these
    empty_table(spark, TableSpec(name, START_COLUMNS, parts, spec.location))
    note_added = min((c.changed_at for c in log if c.action == "add_column" and c.column_name == "note"), default=None)
    at = F.col("landed_at")
    if note_added is not None:
        at = F.when(F.col("schema_version") >= 2, F.greatest(at, F.lit(note_added).cast("timestamp_ntz"))).otherwise(at)
    times = sorted({c.changed_at for c in log})
    holders: dict[str, str] = {}  # where the column is stored that had a field's name last
    for start, end in zip([None, *times], [*times, None]):
        for change in log:
            if change.changed_at == start:
                apply_change(spark, name, change)
                holders |= {c: s[0] for c, s in stored_columns(spark, name).items()}
        stored = stored_columns(spark, name)
        holders |= {c: s[0] for c, s in stored.items()}
        now = {s[0]: c for c, s in stored.items()}
        filled = {now[holders[f]]: f for f in FIELDS if f not in stored and holders.get(f) in now}
        filled |= {f: f for f in FIELDS if f in stored}
        types = read_table(spark, name).schema
        part = rows.withColumn("_at", at)
        part = part if start is None else part.where(F.col("_at") >= F.lit(start).cast("timestamp_ntz"))
        part = part if end is None else part.where(F.col("_at") < F.lit(end).cast("timestamp_ntz"))
        note = F.when(F.col("schema_version") >= 2, F.col("note"))
        fields = [(note if f == "note" else F.col(f)).cast(types[c].dataType).alias(c) for c, f in filled.items()]
        append(part.select(*fields), name)


def load_through_changes(landing: Landing) -> list[TableSpec]:
    """Load all defined tables from their files while the schema log changes their columns."""
    spark = landing.spark
    specs = specs_from_rows(landing.defs().collect(), lakehouse_root(spark))
    changes = sorted(landing.schema_log().collect(), key=lambda c: (c.changed_at, c.change_id))
    for namespace in {"bronze", *(spec.name.split(".")[0] for spec in specs)}:
        ensure_namespace(spark, namespace)
    files = landing.files().join(F.broadcast(landing.defs().select("table_name")), "table_name")
    rows = landing.rows().join(files.select("file_id", "table_name", "landed_at", "schema_version"), "file_id")
    staged = stage_by_table(rows.select("table_name", "file_id", *FIELDS, "landed_at", "schema_version"))
    try:
        all_rows = read_table(spark, staged)
        run_all([
            lambda spec=spec: load_between_changes(
                all_rows.where(F.col("table_name") == spec.name), spec, [c for c in changes if c.table_name == spec.name])
            for spec in specs
        ])
    finally:
        drop_table(spark, staged)
    return specs


def load_through_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables through their schema changes; return their rows under the final columns."""
    rows = rows_of_tables(spark, load_through_changes(Landing(spark, folder)), ["table_name", *FIELDS])
    return rows.withColumn("id", F.col("id").cast("decimal(20,0)"))
