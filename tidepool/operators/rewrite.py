"""Row and column rewrites of Parquet catalog tables.

Parquet catalog tables accept no ``DELETE``, ``UPDATE``, ``MERGE`` or column rename, drop and
retype, and an overwrite may not read its own target. Every rewrite therefore follows one recipe:

1. compute the new contents as a DataFrame (usually reading the target),
2. write them to a staging table next to the target,
3. record in storage what is to be replaced from there,
4. replace the target from the staging table,
5. close the record and drop the staging table.

Step 4 gives the same result however often it is done. If it fails, the staged copy is kept and named in
the error. If the process dies before step 3, the target is as it was; if it dies later, the next process
finds the record and does step 4 again (:func:`reopen_tables`). So no rows are lost or doubled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import (
    PARTITION_ESCAPE,
    TableSpec,
    create_table,
    drop_table,
    empty_table,
    encoded_partitions,
    explicit_location,
    insert,
    partition_columns,
    quote,
    read_table,
    register_recorded_tables,
    register_table,
    sql_string,
    table_exists,
    table_location,
    table_shape,
)
from tidepool.operators.records import open_records, save_record
from tidepool.session import unique_name


class RewriteFailed(RuntimeError):
    """The target could not be replaced; ``staging`` holds the complete new contents."""

    def __init__(self, message: str, staging: str):
        super().__init__(message)
        self.staging = staging


def table_spec(spark: SparkSession, name: str) -> TableSpec:
    """The declared columns, types and partition columns of a live table."""
    return TableSpec(name, *table_shape(spark, name))


def stage(df: DataFrame, spec: TableSpec) -> str:
    """Write ``df`` into a new managed staging table with the columns of ``spec``; return its name.

    The staged copy is not partitioned: it is read once, in full, to replace the target, so it is
    written as a few large files rather than one file per target partition.
    """
    spark = df.sparkSession
    namespace, table = spec.name.split(".", 1) if "." in spec.name else ("default", spec.name)
    staging = f"{namespace}.{unique_name(table + '__staging')}"
    create_table(spark, TableSpec(staging, spec.columns), recorded=False)
    insert(df, staging, overwrite=True)
    return staging


def _partition_literal(text: str | None, encoded: bool) -> str:
    if text is None:
        return "NULL"
    if encoded and (text == "" or text.startswith(PARTITION_ESCAPE)):
        text = PARTITION_ESCAPE + text
    return sql_string(text)


# Up to so many partitions are replaced without moving their rows together: each task that reads a large part of
# the staged copy writes a file for each of them.
_FEW_PARTITIONS = 32
# Partitions named in one statement that drops them.
_DROPPED_AT_ONCE = 500


def _texts(partitions: Iterable[Row]) -> list[list[str | None]]:
    return [[None if value is None else str(value) for value in row] for row in partitions]


def _replace_from(
    spark: SparkSession, staging: str, spec: TableSpec, touched: list[list[str | None]] | None, files: DataFrame | None = None
) -> None:
    """Replace the partitions ``touched`` of a table, or all of it, with the staged rows.

    A table of another shape than ``spec`` is created anew. Partitions that end up without rows are
    dropped explicitly, because a dynamic overwrite leaves partitions absent from its input as they were.
    """
    name, staged = spec.name, read_table(spark, staging)
    if touched is None:
        if not table_exists(spark, name) or table_spec(spark, name) != TableSpec(name, spec.columns, spec.partition_by):
            empty_table(spark, spec)
        insert(staged, name, overwrite=True)
    else:
        insert(staged, name, overwrite=True, dynamic=True, files=files, gather=len(touched) > _FEW_PARTITIONS)
        kept = {tuple(row) for row in _texts(touched_partitions(staged, spec.partition_by))}
        encoded = set(encoded_partitions(spark, name))
        emptied = [
            f"PARTITION ({', '.join(f'{quote(c)} = {_partition_literal(v, c in encoded)}' for c, v in zip(spec.partition_by, row))})"
            for row in touched if tuple(row) not in kept
        ]
        for at in range(0, len(emptied), _DROPPED_AT_ONCE):
            spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS {', '.join(emptied[at:at + _DROPPED_AT_ONCE])}")
    spark.catalog.refreshTable(name)


def _replace(
    spark: SparkSession, spec: TableSpec, new_rows: DataFrame, touched: Sequence[Row] | None, whole: bool = False,
    files: DataFrame | None = None,
) -> None:
    staging = stage(new_rows, spec)
    if touched is None and not whole:
        touched = touched_partitions(read_table(spark, staging), spec.partition_by)
    partitions = None if whole else _texts(touched)
    save_record(spark, "rewrites", staging, {
        "table": spec.name, "columns": spec.columns, "partition_by": spec.partition_by, "location": spec.location,
        "staged": table_location(spark, staging), "touched": partitions})
    try:
        _replace_from(spark, staging, spec, partitions, files)
    except Exception as exc:
        raise RewriteFailed(f"rewriting {spec.name} failed; new contents kept in {staging}", staging) from exc
    save_record(spark, "rewrites", staging, None)
    drop_table(spark, staging)


def replace_contents(spark: SparkSession, name: str, new_rows: DataFrame) -> None:
    """Replace all rows of ``name`` with ``new_rows`` through a staged copy."""
    _replace(spark, table_spec(spark, name), new_rows, None, whole=True)


def replace_partitions(
    spark: SparkSession, name: str, new_rows: DataFrame, touched: Sequence[Row] | None = None, files: DataFrame | None = None
) -> None:
    """Replace only the partitions listed in ``touched`` (one row per partition value tuple) with
    ``new_rows``, which must hold the complete new contents of exactly those partitions; by default
    those that ``new_rows`` lie in.

    Partitions not in ``touched`` are never read or written. ``files`` may give the number of files of each.
    """
    _replace(spark, table_spec(spark, name), new_rows, touched, files=files)


def finish_rewrites(spark: SparkSession) -> list[str]:
    """Finish every rewrite that a process began and didn't end; return the folders of their staged copies.

    Call this before anything else is written, and not while another process rewrites tables. The
    folders aren't needed any more. They belong to the process that died, so they stay for someone to
    remove.
    """
    folders = []
    for staging, state in open_records(spark, "rewrites").items():
        columns = tuple((c, t) for c, t in state["columns"])
        if not table_exists(spark, staging):
            register_table(spark, TableSpec(staging, columns, (), state["staged"]), recorded=False)
        spec = TableSpec(state["table"], columns, tuple(state["partition_by"]), state["location"])
        _replace_from(spark, staging, spec, state["touched"])
        save_record(spark, "rewrites", staging, None)
        drop_table(spark, staging)
        folders.append(state["staged"])
    return folders


def reopen_tables(spark: SparkSession) -> list[TableSpec]:
    """Give a new process all recorded tables by name, with rewrites finished that an earlier one left."""
    specs = register_recorded_tables(spark)
    finish_rewrites(spark)
    return specs


def touched_partitions(rows: DataFrame, parts: Sequence[str]) -> list[Row]:
    """The partitions that ``rows`` lie in; as many as a table has at most, as its catalog lists too."""
    return rows.select(*parts).distinct().collect()


def within_partitions(df: DataFrame, touched: Sequence[Row], parts: Sequence[str]) -> DataFrame:
    """Rows of ``df`` in the partitions ``touched``. Their values are literals in the filter, so that
    the scan leaves out all other partitions."""
    for c in parts:
        values = {row[c] for row in touched}
        among = F.col(c).isin(*sorted(values - {None}))
        df = df.where(among | F.col(c).isNull() if None in values else among)
    if len(parts) > 1 and touched:
        keys = df.sparkSession.createDataFrame(touched, df.select(*parts).schema)
        df = df.join(F.broadcast(keys), reduce(and_, [df[c].eqNullSafe(keys[c]) for c in parts]), "left_semi")
    return df


def delete_rows(spark: SparkSession, name: str, where: Column) -> None:
    """Delete rows where ``where`` is true; rows where it is NULL or false stay.

    On a partitioned table only partitions holding a deleted row are rewritten.
    """
    current = read_table(spark, name)
    hit = F.coalesce(where, F.lit(False))
    parts = partition_columns(spark, name)
    if not parts:
        replace_contents(spark, name, current.where(~hit))
        return
    touched = touched_partitions(current.where(hit), parts)
    replace_partitions(spark, name, within_partitions(current, touched, parts).where(~hit), touched)


def delete_matching(spark: SparkSession, name: str, keys: DataFrame) -> None:
    """Delete the rows that agree with a row of ``keys`` in all of its columns; a NULL agrees with nothing.

    Nothing is written if there are none, and on a partitioned table only partitions that hold one are.
    """
    current, on = read_table(spark, name), keys.columns
    hit = current.join(keys, on, "left_semi")
    parts = partition_columns(spark, name)
    touched = touched_partitions(hit, parts) if parts else []
    if parts and touched:
        replace_partitions(spark, name, within_partitions(current, touched, parts).join(keys, on, "left_anti").select(current.columns), touched)
    elif not parts and not hit.isEmpty():
        replace_contents(spark, name, current.join(keys, on, "left_anti").select(current.columns))


def update_rows(spark: SparkSession, name: str, assignments: Mapping[str, Column], where: Column) -> None:
    """Assign ``assignments`` in rows where ``where`` is true; other rows and columns are unchanged.

    On a partitioned table only partitions holding a matching row are rewritten, unless a partition
    column itself is assigned, which moves rows between partitions and rewrites the table.
    """
    current = read_table(spark, name)
    hit = F.coalesce(where, F.lit(False))
    cols = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
        for c in current.columns
    ]
    parts = partition_columns(spark, name)
    if not parts or set(parts) & set(assignments):
        replace_contents(spark, name, current.select(*cols))
        return
    touched = touched_partitions(current.where(hit), parts)
    replace_partitions(spark, name, within_partitions(current, touched, parts).select(*cols), touched)


def merge_rows(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    reject_duplicates: bool = True,
) -> None:
    """Upsert ``source`` into table ``name`` by ``keys``.

    Keys match NULL-safely. Matched rows take the source's values of ``update`` (NULLs included)
    and keep their other columns; unmatched source rows are inserted with NULL in the columns the
    source lacks; target rows without a source row stay. A source that repeats a key is rejected, because the result
    would depend on which copy won. When the table's partition columns are among ``keys``, only the
    partitions the source reaches are rewritten.
    """
    # The source is read several times, and computed once.
    columns = tuple((f.name, f.dataType.simpleString().upper()) for f in source.select(*keys, *update).schema.fields)
    staged = stage(source.select(*keys, *update), TableSpec(name, columns))
    try:
        _merge(spark, name, read_table(spark, staged), keys, update, reject_duplicates)
    finally:
        drop_table(spark, staged)


def _merge(
    spark: SparkSession, name: str, source: DataFrame, keys: Sequence[str], update: Sequence[str], reject_duplicates: bool
) -> None:
    if reject_duplicates:
        repeated = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if not repeated.isEmpty():
            raise ValueError(f"merge source repeats keys {keys}: {repeated.limit(5).collect()}")
    target = read_table(spark, name)
    parts = partition_columns(spark, name)
    scoped = bool(parts) and set(parts) <= set(keys)
    touched = touched_partitions(source, parts) if scoped else []
    if scoped:
        target = within_partitions(target, touched, parts)
    cols = target.columns
    src = source.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.col(c).alias(f"_s_{c}") for c in update],
        F.lit(True).alias("_in_source"),
    )
    # Keys match NULL-safely: a NULL partition value is an ordinary value of these tables.
    on = None
    for k in keys:
        e = target[k].eqNullSafe(src[f"_k_{k}"])
        on = e if on is None else on & e
    joined = target.withColumn("_in_target", F.lit(True)).join(src, on, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(F.col("_in_target").isNotNull(), F.col(c)).otherwise(F.col(f"_k_{c}")).alias(c))
        elif c in update:
            out.append(F.when(F.col("_in_source").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    merged = joined.select(*out)
    if scoped:
        replace_partitions(spark, name, merged, touched)
    else:
        replace_contents(spark, name, merged)


def alter_columns(
    spark: SparkSession,
    name: str,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    cast: Mapping[str, str] | None = None,
) -> None:
    """Rename, drop and retype columns of ``name`` by rewriting it, keeping every row.

    The target is dropped and created with the new schema; one outside its namespace's folder stays there.
    ``cast`` keys and ``drop`` use the current names.
    """
    rename = dict(rename or {})
    cast = dict(cast or {})
    spec = table_spec(spark, name)
    if set(drop) & set(spec.partition_by):
        raise ValueError("a partition column cannot be dropped")
    new_cols, select = [], []
    for col, dtype in spec.columns:
        if col in drop:
            continue
        new_name = rename.get(col, col)
        new_type = cast.get(col, dtype)
        new_cols.append((new_name, new_type))
        select.append(F.col(col).cast(new_type).alias(new_name))
    parts = tuple(rename.get(p, p) for p in spec.partition_by)
    new_spec = TableSpec(name, tuple(new_cols), parts, explicit_location(spark, name))
    _replace(spark, new_spec, read_table(spark, name).select(*select), None, whole=True)
