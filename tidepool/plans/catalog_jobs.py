"""Catalog jobs: namespaces and tables from the catalog definitions, dropping, describing, and the
schema log replayed against the declared schemas.

The definitions table is a fixed-size catalog (one row per table), so issuing one DDL statement per
row from the driver is bounded by the catalog, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import (
    DECLARED_ROOT,
    TableSpec,
    columns_of,
    create_schema,
    create_table,
    drop_table as drop_one,
    insert_values,
    read_table,
    schema_location,
    specs_from_rows,
)
from tidepool.session import lakehouse_root
from tidepool.sources import Landing

# Columns every registered table starts with before its schema log applies.
START_COLUMNS = (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"))
# A name that no definition uses, dropped to show that an absent table is no error.
ABSENT_TABLE = "bronze.tmp_backfill"


def create_namespaces(spark: SparkSession, folder: str, root: str | None = None) -> list[str]:
    """Create every namespace the definitions use at ``root/<namespace>``; existing ones stay."""
    root = (root or lakehouse_root(spark)).rstrip("/")
    names = [r["namespace"] for r in Landing(spark, folder).defs().select("namespace").distinct().collect()]
    for ns in sorted(names):
        create_schema(spark, ns, f"{root}/{ns}")
    return sorted(names)


def create_schema_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the definitions' namespaces and list them with the location the catalog records."""
    names = create_namespaces(spark, folder, root)
    listed = [(ns, schema_location(spark, ns)) for ns in names]
    return spark.createDataFrame(listed, "namespace string, location string")


def create_all_tables(spark: SparkSession, folder: str, root: str | None = None) -> list[TableSpec]:
    """Create every defined table empty with its declared columns, types, order and partitions.

    Definitions written against the declared storage root are placed under ``root``; a table whose
    location is its namespace's location plus its name becomes a managed table.
    """
    root = (root or lakehouse_root(spark)).rstrip("/")
    create_namespaces(spark, folder, root)
    specs = specs_from_rows(Landing(spark, folder).defs().collect(), root)
    for spec in specs:
        create_table(spark, spec)
    return specs


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create all defined tables (replacing earlier ones) and list their columns from the catalog."""
    defs = Landing(spark, folder).defs().select("table_name").collect()
    for r in defs:
        drop_one(spark, r["table_name"])
    specs = create_all_tables(spark, folder)
    rows = []
    for spec in specs:
        for pos, name, dtype, is_part in columns_of(spark, spec.name):
            rows.append((spec.name, pos, name, dtype, is_part))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_partition boolean"
    )


def drop_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Drop each named table if present and report whether the catalog listed it before."""
    existed = [(n, drop_one(spark, n)) for n in names]
    return spark.createDataFrame(existed, "table_name string, existed boolean")


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the defined tables and load ``bronze.demo``, then drop every defined table plus one
    absent name; afterwards a table created again at ``bronze.demo``'s place reads empty."""
    from tidepool.plans.loads import load_round_trip

    create_tables(spark, folder)
    load_round_trip(spark, folder)
    names = [r["table_name"] for r in Landing(spark, folder).defs().select("table_name").collect()]
    report = drop_tables(spark, [*sorted(names), ABSENT_TABLE])
    demo = TableSpec("bronze.demo", START_COLUMNS)
    create_table(spark, demo)
    left = spark.table("bronze.demo").count()
    drop_one(spark, "bronze.demo")
    if left:
        raise RuntimeError(f"bronze.demo created again holds {left} rows")
    return report


def describe_table(spark: SparkSession, folder: str, declared_root: str = DECLARED_ROOT) -> DataFrame:
    """Each defined table's location (inherited from its namespace when unset), column count,
    partition columns and creation time."""
    defs = Landing(spark, folder).defs()
    after_dot = F.expr("substr(table_name, instr(table_name, '.') + 1)")
    location = F.coalesce(
        F.col("location"), F.concat(F.lit(declared_root + "/"), F.col("namespace"), F.lit("/"), after_dot)
    )
    return defs.select(
        "table_name",
        location.alias("location"),
        F.size("column_names").cast("int").alias("n_columns"),
        F.coalesce(F.col("partition_cols"), F.array().cast("array<string>")).alias("partition_cols"),
        "created_at",
    )


TABLE_DESCRIPTIONS_SQL = """
SELECT table_name,
       coalesce(location, 's3a://warehouse/' || namespace || '/' || substr(table_name, instr(table_name, '.') + 1))
         AS location,
       len(column_names)::INT AS n_columns, partition_cols, created_at
FROM table_defs
"""

# Applies one schema-log entry ``x`` to a column list ``acc`` of (name, type) structs.
_APPLY_CHANGE = """
CASE x.action
  WHEN 'add_column' THEN
    IF(exists(acc, c -> c.name = x.column_name), acc,
       concat(acc, array(named_struct('name', x.column_name, 'type', x.new_type))))
  WHEN 'rename_column' THEN
    transform(acc, c -> IF(c.name = x.column_name, named_struct('name', x.new_name, 'type', c.type), c))
  WHEN 'drop_column' THEN filter(acc, c -> c.name <> x.column_name)
  WHEN 'widen_type' THEN
    transform(acc, c -> IF(c.name = x.column_name, named_struct('name', c.name, 'type', x.new_type), c))
  ELSE acc
END
"""


def replayed_columns(landing: Landing) -> DataFrame:
    """Per registered table, its columns after applying its schema log in ``(changed_at, change_id)``
    order to the start columns: ``(table_name, position, column_name, data_type)``.

    The log of one table is small; it is sorted into an array and folded with ``aggregate`` inside
    the JVM, so the replay is one grouped aggregate plus a projection.
    """
    registered = landing.defs().select("table_name")
    log = (
        landing.schema_log()
        .join(F.broadcast(registered), "table_name")
        .groupBy("table_name")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("changed_at", "change_id", "action", "column_name", "new_name", "new_type"))
            ).alias("log")
        )
    )
    start = "array(" + ", ".join(f"named_struct('name', '{c}', 'type', '{t}')" for c, t in START_COLUMNS) + ")"
    final = F.expr(f"aggregate(coalesce(log, array()), {start}, (acc, x) -> {_APPLY_CHANGE})")
    cols = F.broadcast(registered).join(log, "table_name", "left").select("table_name", final.alias("cols"))
    return cols.select("table_name", F.posexplode("cols").alias("pos", "col")).select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.name").alias("column_name"),
        F.col("col.type").alias("data_type"),
    )


def replay_schema_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered table's current columns rebuilt from the schema log."""
    return replayed_columns(Landing(spark, folder))


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose declared and logged definitions differ: present on one side only, or typed
    differently. Position alone is not a difference."""
    landing = Landing(spark, folder)
    declared = landing.defs().select(
        "table_name", F.explode(F.arrays_zip("column_names", "column_types")).alias("c")
    ).select("table_name", F.col("c.column_names").alias("column_name"), F.col("c.column_types").alias("declared_type"))
    logged = replayed_columns(landing).select("table_name", "column_name", F.col("data_type").alias("logged_type"))
    both = declared.join(logged, ["table_name", "column_name"], "full")
    differs = (
        F.col("declared_type").isNull() | F.col("logged_type").isNull() | (F.col("declared_type") != F.col("logged_type"))
    )
    return both.where(differs).select("table_name", "column_name", "declared_type", "logged_type")


DROPPED_TABLES_SQL = """
SELECT table_name, true AS existed FROM table_defs
UNION ALL SELECT 'bronze.tmp_backfill', false
"""


# Literal rows of the write check, by position: id, dt, label.
SAMPLE_ROWS = ((1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c"))


def insert_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every defined table can be written by position and read by name.

    Each definition gets a table of its own in a namespace for this check, so loaded tables keep their
    rows. A table that doesn't give back the three rows fails the job.
    """
    namespace = "write_check"
    create_schema(spark, namespace, f"{lakehouse_root(spark)}/{namespace}")
    out = None
    for spec in specs_from_rows(Landing(spark, folder).defs().collect(), lakehouse_root(spark)):
        name = f"{namespace}.{spec.name.replace('.', '__')}"
        drop_one(spark, name)
        create_table(spark, TableSpec(name, spec.columns, spec.partition_by))
        insert_values(spark, name, [(*row, *[None] * (len(spec.columns) - len(row))) for row in SAMPLE_ROWS])
        rows = read_table(spark, name)
        if (n := rows.count()) != len(SAMPLE_ROWS):
            raise ValueError(f"{spec.name} gave back {n} rows instead of {len(SAMPLE_ROWS)}")
        note = F.col("note") if "note" in rows.columns else F.lit(None)
        part = rows.select(F.lit(spec.name).alias("table_name"), "id", "dt", "label", note.cast("string").alias("note"))
        out = part if out is None else out.unionByName(part)
    return out


SAMPLE_ROWS_SQL = """
SELECT d.table_name, v.id::BIGINT AS id, v.dt, v.label, NULL::VARCHAR AS note
FROM table_defs d, (VALUES (1, '2026-01-01', 'a'), (2, '2026-01-01', 'b'), (3, '2026-01-02', 'c')) v(id, dt, label)
"""
