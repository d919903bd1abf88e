"""Catalog tables over Parquet in Spark's session catalog.

Stock Parquet catalog tables differ from the tables users expect in a few silent ways, and this
module hides each of them:

* **Declared column order.** Spark stores partition columns last, so ``(id, dt, label)``
  partitioned by ``dt`` is stored as ``(id, label, dt)``. The declared order is kept as a table
  property; writes align columns by name and :func:`read_table` restores the declared order.
* **Empty partition values.** Spark writes both NULL and ``''`` to the default partition and reads
  both back as NULL. String partition values are stored with a reversible escape (an empty string
  or a value starting with the escape character gets the escape character prepended), so ``''``
  and NULL land in different partitions; :func:`read_table` decodes them. The decode is a
  projection over partition columns only, so filters on it still prune partitions.
* **Columns that change.** A table keeps the stored columns behind each declared one as a property. So
  columns are added, renamed, dropped and widened without touching a file: :func:`read_table` gives them
  under their present names, and writes fill the stored column that is theirs now.
* **Reruns.** Tables whose location is their namespace's default are managed: dropping them removes
  their files, so a later create starts empty. The same holds at an explicit location for a table that
  this process created there. Files of other processes and of registered tables stay, and creating a
  table over them fails.
* **Catalogs that end with their process.** Each table's folder and shape are recorded in storage, so
  that :func:`register_recorded_tables` can give a new process all tables by name.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.records import open_records, save_record
from tidepool.session import lakehouse_root, settings, unique_name

_OVERWRITE = RLock()

# Tables that this process created in new folders outside their namespace, with these folders.
_OWN_FOLDERS: dict[str, str] = {}

# Table properties written by this library.
DECLARED_COLUMNS_PROP = "tidepool.declared_columns"
ENCODED_PARTITIONS_PROP = "tidepool.encoded_partitions"
# Set for tables that this library created, and not for those registered over files of others.
CREATED_PROP = "tidepool.created"
# The stored columns of each declared column that isn't stored under its own name alone, the latest last.
STORED_COLUMNS_PROP = "tidepool.stored_columns"
# Escape character of stored string partition values (unit separator, never typed by people).
PARTITION_ESCAPE = "\u001f"
# Storage root that catalog definitions are written against.
DECLARED_ROOT = "s3a://warehouse"


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape: columns in order as ``(name, sql_type)`` and partition columns."""

    name: str
    columns: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()
    location: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def quote(identifier: str) -> str:
    """Quote a possibly dotted identifier part by part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in identifier.split("."))


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ---------------------------------------------------------------------------------------------
# Namespaces
# ---------------------------------------------------------------------------------------------


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` at ``location`` unless it exists; an existing one is left as is."""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(name)}{loc}")


def schema_location(spark: SparkSession, name: str) -> str:
    """The storage location the catalog records for namespace ``name``."""
    rows = spark.sql(f"DESCRIBE NAMESPACE {quote(name)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location")


def rebase(location: str | None, root: str, declared_root: str = DECLARED_ROOT) -> str | None:
    """Map a location written against ``declared_root`` onto the storage ``root`` in use."""
    if location is None:
        return None
    if location.startswith(declared_root):
        return root.rstrip("/") + location[len(declared_root):]
    return location


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


# ---------------------------------------------------------------------------------------------
# Tables
# ---------------------------------------------------------------------------------------------


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _storage(spark: SparkSession, location: str):
    """``location`` as a Hadoop path, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def location_has_files(spark: SparkSession, location: str) -> bool:
    """True when ``location`` exists and holds at least one entry."""
    path, fs = _storage(spark, location)
    return bool(fs.exists(path) and len(fs.listStatus(path)) > 0)


def default_location(spark: SparkSession, name: str) -> str | None:
    """Where a managed table of this name lies; None for a name without namespace."""
    namespace, _, table = name.rpartition(".")
    return f"{schema_location(spark, namespace).rstrip('/')}/{table}" if namespace else None


def _properties(spec: TableSpec, created: bool) -> dict[str, str]:
    types = dict(spec.columns)
    encoded = [c for c in spec.partition_by if types[c].strip().upper() == "STRING"]
    props = {DECLARED_COLUMNS_PROP: ",".join(spec.column_names), ENCODED_PARTITIONS_PROP: ",".join(encoded)}
    return props | ({CREATED_PROP: "true"} if created else {})


def _define(spark: SparkSession, spec: TableSpec, location: str | None, props: dict[str, str], options: str = "") -> None:
    cols = ", ".join(f"{quote(c)} {t}" for c, t in spec.columns)
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in spec.partition_by)})" if spec.partition_by else ""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    tbl = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"CREATE TABLE {quote(spec.name)} ({cols}) USING parquet{options}{parts}{loc} TBLPROPERTIES ({tbl})")


def _record(spark: SparkSession, spec: TableSpec, location: str | None, props: dict[str, str]) -> None:
    if location:
        save_record(spark, "tables", spec.name, {
            "location": location, "columns": spec.columns, "partition_by": spec.partition_by, "properties": props})


def create_table(spark: SparkSession, spec: TableSpec, recorded: bool = True) -> None:
    """Create an empty Parquet table with the declared columns, order and partition columns.

    A table whose location is its namespace's default location is created as a managed table,
    which Spark deletes with the table. An explicit other location must be empty. Tables that only
    this process needs aren't ``recorded`` for others, and are compressed more, as they are copies of rows.
    """
    explicit, default = spec.location, default_location(spark, spec.name)
    if explicit and default and _same_path(explicit, default):
        explicit = None
    if explicit:
        if location_has_files(spark, explicit):
            raise ValueError(f"cannot create {spec.name}: location {explicit} already holds files")
        path, fs = _storage(spark, explicit)
        if not fs.exists(path):
            fs.mkdirs(path)
            _OWN_FOLDERS[spec.name] = explicit
    props = _properties(spec, created=True)
    _define(spark, spec, explicit, props, "" if recorded else " OPTIONS (compression 'zstd')")
    if recorded:
        _record(spark, spec, explicit or default, props)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop ``name`` if it exists and report whether it existed; an absent table is no error.

    A managed table's files go with it, as do those in a folder that this process made for the table,
    so a table created again at its place starts empty. Other files of external tables are never
    touched; creating a table over them again is refused by :func:`create_table` rather than silently
    showing old rows.
    """
    existed = table_exists(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    own = _OWN_FOLDERS.pop(name, None)
    if own:
        path, fs = _storage(spark, own)
        fs.delete(path, True)
    save_record(spark, "tables", name, None)
    return existed


def forget_table(spark: SparkSession, name: str) -> None:
    """Take a table outside its namespace's folder out of this process's catalog. Its files and its record
    stay, so it can be registered again."""
    if not explicit_location(spark, name):
        raise ValueError(f"the files of {name} belong to the catalog")
    spark.sql(f"DROP TABLE {quote(name)}")
    _OWN_FOLDERS.pop(name, None)


def empty_table(spark: SparkSession, spec: TableSpec) -> None:
    """Have the table ``spec`` stand empty, whether it exists or not.

    A table that an earlier process created, in the same shape, is emptied where it lies. Otherwise
    it is dropped and created; where files remain, it gets a new folder beside them.
    """
    if table_exists(spark, spec.name):
        old = table_properties(spark, spec.name).get(CREATED_PROP) and explicit_location(spark, spec.name)
        if old and spec.name not in _OWN_FOLDERS and table_shape(spark, spec.name) == (spec.columns, spec.partition_by):
            insert(spark.createDataFrame([], read_table(spark, spec.name).schema), spec.name, overwrite=True)
            return
    drop_table(spark, spec.name)
    place = spec.location or default_location(spark, spec.name)
    if place and location_has_files(spark, place):
        spec = replace(spec, location=f"{place.rstrip('/')}/{unique_name('load')}")
    create_table(spark, spec)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    return table_properties(spark, name).get(key)


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({sql_string(key)} = {sql_string(value)})")


def declared_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns in declared order; the storage order for tables this library did not create."""
    value = table_property(spark, name, DECLARED_COLUMNS_PROP)
    if value:
        return value.split(",")
    return spark.table(name).columns


def encoded_partitions(spark: SparkSession, name: str) -> list[str]:
    value = table_property(spark, name, ENCODED_PARTITIONS_PROP)
    return [c for c in value.split(",") if c] if value else []


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def encode_partition(c: Column) -> Column:
    """Stored form of a string partition value: ``''`` and escape-led values get the escape prefix."""
    return F.when((c == "") | c.startswith(PARTITION_ESCAPE), F.concat(F.lit(PARTITION_ESCAPE), c)).otherwise(c)


def decode_partition(c: Column) -> Column:
    return F.when(c.startswith(PARTITION_ESCAPE), c.substr(F.lit(2), F.length(c))).otherwise(c)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by catalog name with decoded partition values, in declared column order."""
    df = spark.table(name)
    props = table_properties(spark, name)
    encoded = [c for c in (props.get(ENCODED_PARTITIONS_PROP) or "").split(",") if c]
    declared = (props.get(DECLARED_COLUMNS_PROP) or "").split(",") if props.get(DECLARED_COLUMNS_PROP) else df.columns
    for c in encoded:
        df = df.withColumn(c, decode_partition(F.col(c)))
    stored = json.loads(props.get(STORED_COLUMNS_PROP) or "{}")
    return df.select(*[_from_stored(df, stored.get(c, [c])).alias(c) for c in declared])


def _from_stored(df: DataFrame, stored: list[str]) -> Column:
    """A declared column: each row has it in one of the ``stored`` columns, of which the last has its type."""
    if len(stored) == 1:
        return F.col(quote(stored[0]))
    return F.coalesce(*[F.col(quote(c)).cast(df.schema[stored[-1]].dataType) for c in reversed(stored)])


def refresh(spark: SparkSession, name: str) -> None:
    """Drop cached file listings of ``name`` so this session sees other writers' appends."""
    spark.catalog.refreshTable(name)


# ---------------------------------------------------------------------------------------------
# Writes
# ---------------------------------------------------------------------------------------------


def align_by_name(spark: SparkSession, df: DataFrame, name: str, fill_missing: bool = True) -> DataFrame:
    """Project ``df`` onto the storage layout of table ``name``, matching columns by name.

    Absent nullable columns are filled with NULL when ``fill_missing``; a column the table lacks or a
    column of another type is rejected, so no value can land in the wrong column.
    """
    target = spark.table(name).schema
    source = {f.name: f.dataType for f in df.schema.fields}
    stored = stored_columns(spark, name)
    given_as = {stored[c][-1]: c for c in source if c in stored}
    unknown = sorted(set(source) - set(stored))
    if unknown:
        raise ValueError(f"{name} has no column(s) {unknown}")
    encoded = set(encoded_partitions(spark, name))
    cols = []
    for field in target.fields:
        if field.name in given_as:
            given = source[given_as[field.name]]
            if given.simpleString() != field.dataType.simpleString() and given.simpleString() != "void":
                raise TypeError(
                    f"column {field.name} of {name} is {field.dataType.simpleString()}, "
                    f"the batch has {given.simpleString()}"
                )
            c = F.col(quote(given_as[field.name])).cast(field.dataType)
        elif fill_missing and field.nullable:
            c = F.lit(None).cast(field.dataType)
        else:
            raise ValueError(f"the batch lacks column {field.name} of {name}")
        if field.name in encoded:
            c = encode_partition(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def insert(
    df: DataFrame, name: str, overwrite: bool = False, dynamic: bool = False, spread: Sequence[str] = (),
    files: DataFrame | None = None, gather: bool = True,
) -> None:
    """Write ``df`` into table ``name`` by column name.

    Partitioned writes are rebalanced on the partition columns first, so every partition is written
    by few tasks in large files while adaptive execution still splits a hot partition. ``spread``
    adds columns to that rebalance for tables with few, large partitions, so one partition can be
    written by several tasks. ``files`` gives the number of ``files`` of each partition instead, by its
    stored partition values. Without ``gather`` rows are written where they are, each task a file for each
    of its partitions: for tables of few partitions that are soon read again. ``overwrite`` with ``dynamic`` replaces only the partitions present
    in ``df``.
    """
    spark = df.sparkSession
    aligned = align_by_name(spark, df, name)
    parts = partition_columns(spark, name)
    if parts and files is not None:
        number = files.select(*[F.col(c).alias(f"_{c}") for c in parts], F.col("files").alias("_files"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts]
        slot = F.pmod(F.xxhash64(*aligned.columns), F.coalesce("_files", F.lit(1)))
        aligned = aligned.join(F.broadcast(number), same, "left").repartition(*parts, slot).select(*aligned.columns)
    elif parts and gather:
        aligned = aligned.hint("rebalance", *parts, *spread)
    if not overwrite:
        aligned.write.insertInto(name)
        return
    # The writer option is ignored by insertInto, so the mode is set on the session for this write.
    # The session has one mode for all threads, so overwrites take turns.
    mode = "dynamic" if dynamic else "static"
    with _OVERWRITE, settings(spark, **{"spark.sql.sources.partitionOverwriteMode": mode}):
        aligned.write.insertInto(name, overwrite=True)


def append(df: DataFrame, name: str) -> None:
    """Append rows by column name, NULL-filling absent nullable columns."""
    insert(df, name, overwrite=False)


def insert_values(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> None:
    """Append literal rows given in the table's declared column order.

    The rows become a DataFrame typed by the table's schema and are written by name, so a
    partitioned table's storage order cannot swap values between columns.
    """
    schema = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in read_table(spark, name).schema.fields)
    append(spark.createDataFrame([tuple(r) for r in rows], schema), name)


def reset_table(df: DataFrame, spec: TableSpec, gather: bool = True) -> None:
    """Load the emptied table ``spec.name`` from ``df`` so a rerun gives the same rows, not twice as many."""
    empty_table(df.sparkSession, spec)
    insert(df, spec.name, overwrite=True, gather=gather)


def stored_columns(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """The stored columns behind each declared column of a table, in declared order."""
    changed = json.loads(table_property(spark, name, STORED_COLUMNS_PROP) or "{}")
    return {c: changed.get(c, [c]) for c in declared_columns(spark, name)}


def _declare(spark: SparkSession, name: str, stored: dict[str, list[str]]) -> None:
    """Give a live table its declared columns in their order, and record it as it then is."""
    set_table_property(spark, name, DECLARED_COLUMNS_PROP, ",".join(stored))
    set_table_property(spark, name, STORED_COLUMNS_PROP, json.dumps({c: s for c, s in stored.items() if s != [c]}))
    found, props = spark.catalog.listColumns(name), table_properties(spark, name)
    spec = TableSpec(name, tuple((c.name, c.dataType.upper()) for c in found), tuple(c.name for c in found if c.isPartition))
    ours = (DECLARED_COLUMNS_PROP, ENCODED_PARTITIONS_PROP, CREATED_PROP, STORED_COLUMNS_PROP)
    _record(spark, spec, table_location(spark, name), {k: v for k, v in props.items() if k in ours})


def _store_column(spark: SparkSession, name: str, column: str, dtype: str) -> str:
    """Add a stored column for ``column``, under a name that no earlier one had; return that name."""
    taken = {c.lower() for c in spark.table(name).columns}
    free = next(c for c in (column, *(f"{column}__{n}" for n in range(2, len(taken) + 3))) if c.lower() not in taken)
    spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({quote(free)} {dtype})")
    return free


def add_column(spark: SparkSession, name: str, column: str, dtype: str) -> None:
    """Add a nullable column at the end of the declared order; existing files stay untouched.

    Earlier rows have NULL there, also if a dropped column once had the name.
    """
    stored = stored_columns(spark, name)
    if column in stored:
        raise ValueError(f"{name} already has a column {column}")
    _declare(spark, name, stored | {column: [_store_column(spark, name, column, dtype)]})


def _changeable(spark: SparkSession, name: str, column: str) -> dict[str, list[str]]:
    stored = stored_columns(spark, name)
    if column not in stored:
        raise ValueError(f"{name} has no column {column}")
    if stored[column][-1] in partition_columns(spark, name):
        raise ValueError(f"{name} is partitioned by {column}, which only a rewrite can change")
    return stored


def rename_column(spark: SparkSession, name: str, column: str, new_name: str) -> None:
    """Rename a column in place; files stay untouched. Readers that don't use this library see the names that
    the columns were stored under."""
    stored = _changeable(spark, name, column)
    if new_name in stored:
        raise ValueError(f"{name} already has a column {new_name}")
    _declare(spark, name, {new_name if c == column else c: s for c, s in stored.items()})


def drop_column(spark: SparkSession, name: str, column: str) -> None:
    """Drop a column; files stay untouched, and its values can't be read by name any more."""
    stored = _changeable(spark, name, column)
    _declare(spark, name, {c: s for c, s in stored.items() if c != column})


def widen_column(spark: SparkSession, name: str, column: str, dtype: str) -> None:
    """Give a column a wider type; files stay untouched, and their values are cast when they are read."""
    stored = _changeable(spark, name, column)
    stored[column] = [*stored[column], _store_column(spark, name, column, dtype)]
    _declare(spark, name, stored)


def _register(spark: SparkSession, spec: TableSpec, props: dict[str, str]) -> None:
    _define(spark, spec, spec.location, props)
    if spec.partition_by:
        spark.sql(f"ALTER TABLE {quote(spec.name)} RECOVER PARTITIONS")


def register_table(spark: SparkSession, spec: TableSpec, recorded: bool = True) -> None:
    """Register existing files at ``spec.location`` as a table without copying them.

    Partition folders written earlier are discovered with ``RECOVER PARTITIONS``; without it a
    partitioned table over existing files reads as empty.
    """
    if not spec.location:
        raise ValueError("register_table needs the location of the existing files")
    props = _properties(spec, created=False)
    _register(spark, spec, props)
    if recorded:
        _record(spark, spec, spec.location, props)


def register_recorded_tables(spark: SparkSession) -> list[TableSpec]:
    """Make every recorded table known to this process's catalog, over the files where it lies.

    Nothing is copied or moved. Tables that the catalog already has stay as they are, so doing this
    again changes nothing. Both processes need the same ``spark.tidepool.root``. Returns all recorded
    tables with their stored columns.
    """
    specs = []
    for name, state in open_records(spark, "tables").items():
        columns = tuple((c, t) for c, t in state["columns"])
        spec = TableSpec(name, columns, tuple(state["partition_by"]), state["location"])
        specs.append(spec)
        namespace = name.rpartition(".")[0]
        if namespace:
            create_schema(spark, namespace, f"{lakehouse_root(spark)}/{namespace}")
        if not table_exists(spark, name):
            _register(spark, spec, state["properties"])
    return specs


def table_shape(spark: SparkSession, name: str) -> tuple[tuple[tuple[str, str], ...], tuple[str, ...]]:
    """The columns of a live table in declared order with their types, and its partition columns."""
    found = spark.catalog.listColumns(name)
    types = {c.name: c.dataType.upper() for c in found}
    columns = tuple((c, types[s[-1]]) for c, s in stored_columns(spark, name).items())
    return columns, tuple(c.name for c in found if c.isPartition)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def explicit_location(spark: SparkSession, name: str) -> str | None:
    """Where a table lies that isn't managed by its namespace."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Type'").collect()
    return table_location(spark, name) if rows[-1]["data_type"] == "EXTERNAL" else None


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row describing a live table: name, location, declared columns and partition columns."""
    cols = declared_columns(spark, name)
    parts = partition_columns(spark, name)
    return spark.createDataFrame(
        [(name, table_location(spark, name), len(cols), parts)],
        "table_name string, location string, n_columns int, partition_cols array<string>",
    )


def columns_of(spark: SparkSession, name: str) -> list[tuple[int, str, str, bool]]:
    """``(position, column_name, DATA_TYPE, is_partition)`` in declared order, read from the catalog."""
    info = {c.name: c for c in spark.catalog.listColumns(name)}
    out = []
    for pos, (col, stored) in enumerate(stored_columns(spark, name).items(), start=1):
        c = info[stored[-1]]
        out.append((pos, col, c.dataType.upper(), bool(c.isPartition)))
    return out


def specs_from_rows(rows: Iterable, root: str) -> list[TableSpec]:
    """Table specs from catalog definition rows (``table_defs``), locations rebased onto ``root``."""
    specs = []
    for r in rows:
        # No location: the table inherits its namespace's location, as a managed table.
        location = rebase(r["location"], root)
        specs.append(
            TableSpec(
                name=r["table_name"],
                columns=tuple(zip(r["column_names"], r["column_types"])),
                partition_by=tuple(r["partition_cols"] or ()),
                location=location,
            )
        )
    return specs
