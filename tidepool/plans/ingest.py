"""Loading landed rows into the registered bronze tables.

Landed rows are classified once (target table, registration, rule breaks) and written once to a
staging table partitioned by target table. Each bronze table is then loaded from its own staging
partition, so the raw rows are scanned a single time however many tables the catalog defines; the
per-table loop is bounded by the catalog, not by the data.

Each landed path loads once: among deliveries of the same path only the earliest (``landed_at``,
then ``file_id``) counts. Loaded paths are recorded in a ledger table so a later run skips a path
delivered again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import strict_day
from tidepool.operators.catalog import (
    TableSpec,
    append,
    create_table,
    drop_table,
    empty_table,
    insert,
    read_table,
    specs_from_rows,
    table_exists,
)
from tidepool.operators.parallel import run_all
from tidepool.operators.rewrite import delete_rows
from tidepool.plans.common import ensure_namespace
from tidepool.plans.quality import classify_rows, file_facts
from tidepool.session import lakehouse_root, unique_name
from tidepool.sources import Landing

# Columns every loaded bronze row carries besides the table's declared columns: the file it came
# from and its event time, so bronze rows can be traced back to the landing zone.
LINEAGE_COLUMNS = (("file_id", "BIGINT"), ("event_ts", "TIMESTAMP_NTZ"))
LOADED_COLUMNS = ("table_name", "file_id", "id", "dt", "label", "note", "event_ts")
QUARANTINE = "bronze.landing_quarantine"
LOADED_PATHS = "bronze.loaded_paths"
COMMITTED_FILES = "bronze.committed_files"


def first_deliveries(landing: Landing) -> DataFrame:
    """Files that count for loading: the earliest delivery of each path to a registered table.

    One ``min(struct(landed_at, file_id))`` per path picks the delivery without a window, then the
    winners are joined back; targets are registered when equal to a definition's name exactly.
    """
    files = landing.files()
    first = files.groupBy("path").agg(F.min(F.struct("landed_at", "file_id")).alias("w")).select(
        F.col("w.file_id").alias("file_id")
    )
    defs = F.broadcast(landing.defs().select("table_name", "column_names"))
    return files.join(first, "file_id", "left_semi").join(defs, "table_name")


def loadable_rows(landing: Landing, files: DataFrame | None = None, facts: Sequence[str] = ()) -> DataFrame:
    """Rows of counted files as the bronze tables see them: ``note`` is NULL for tables whose
    declared columns lack it; nothing is trimmed or parsed. ``facts`` are further columns of ``files``."""
    files = files if files is not None else first_deliveries(landing)
    rows = landing.rows().join(files.select("file_id", "table_name", "column_names", "landed_at", *facts), "file_id")
    note = F.when(F.array_contains("column_names", "note"), F.col("note"))
    return rows.select("table_name", "file_id", "id", "dt", "label", note.alias("note"), "event_ts", "landed_at", *facts)


def bronze_specs(spark: SparkSession, landing: Landing) -> list[TableSpec]:
    """Specs of the registered tables with the lineage columns added to their declared columns."""
    specs = specs_from_rows(landing.defs().collect(), lakehouse_root(spark))
    return [
        TableSpec(s.name, tuple(s.columns) + tuple(c for c in LINEAGE_COLUMNS if c[0] not in dict(s.columns)),
                  s.partition_by, s.location)
        for s in specs
    ]


def stage_by_table(df: DataFrame, namespace: str = "bronze", spread: str | None = None) -> str:
    """Write ``df`` once into a managed staging table partitioned by ``table_name``; return its name. Rows
    are written where they are, as loading the targets deals them out anyway, or first dealt out by ``spread``."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{unique_name('landing_stage')}"
    cols = tuple((f.name, f.dataType.simpleString().upper()) for f in df.schema.fields)
    create_table(spark, TableSpec(name, cols, ("table_name",)), recorded=False)
    insert(df, name, overwrite=True, spread=(spread,) if spread else (), gather=spread is not None)
    return name


def load_tables_from_stage(
    spark: SparkSession, staged: str, specs: list[TableSpec], replace: bool = True, where=None
) -> None:
    """Load every table of ``specs`` from its partition of the staged rows (optionally filtered)."""
    stage = read_table(spark, staged)
    load_tables(stage if where is None else stage.where(where), specs, replace)


def load_tables(stage: DataFrame, specs: list[TableSpec], replace: bool = True) -> None:
    """Append to every table of ``specs`` the rows of ``stage`` that carry its ``table_name``; with
    ``replace`` the tables start empty. The tables' writes run as concurrent jobs."""
    spark = stage.sparkSession
    for spec in specs:
        ensure_namespace(spark, spec.name.split(".")[0])
        if replace or not table_exists(spark, spec.name):
            empty_table(spark, spec)

    def load(spec: TableSpec) -> Callable[[], None]:
        part = stage.where(F.col("table_name") == spec.name)
        cols = [c for c, _ in spec.columns if c in stage.columns]
        return lambda: append(part.select(*cols), spec.name)

    run_all([load(spec) for spec in specs])


def rows_of_tables(spark: SparkSession, specs: list[TableSpec], columns: Sequence[str]) -> DataFrame:
    """All rows of the tables of ``specs``, read by name: ``table_name`` and ``columns``, of which those
    that a table lacks are NULL."""
    tables = [read_table(spark, s.name).withColumn("table_name", F.lit(s.name)) for s in specs]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select(*columns)


INGEST_BATCH = "bronze.ingest_batch"


def classified_for_ingest(landing: Landing, skip_paths: DataFrame | None = None) -> DataFrame:
    """Every landed row once, with its target, rule breaks and whether its file counts for loading.

    A file counts when it is the first delivery of its path to a registered target and its path is
    not in ``skip_paths``. The raw rows meet the per-file facts in a single join.
    """
    classified = classify_rows(landing, file_facts(landing, skip_paths))
    counted = F.coalesce(F.col("_first"), F.lit(False)) & F.coalesce(F.col("_registered"), F.lit(False))
    return classified.select(
        "table_name", "file_id", "id", "dt", "label", "note", "event_ts", "path", "reasons", counted.alias("counted"),
    )


def ingest(spark: SparkSession, folder: str, full_refresh: bool = True) -> list[TableSpec]:
    """Load landed rows into their bronze tables; quarantine rows of unknown files or unregistered
    targets; record loaded paths.

    The raw rows are read and classified once into the ``bronze.ingest_batch`` table, partitioned
    by target; bronze tables load from their partitions of it (as concurrent jobs) and the
    quarantine from its unroutable rows. With ``full_refresh`` the tables and the ledger start
    empty; otherwise paths already in the ledger are skipped and rows are appended.
    """
    landing = Landing(spark, folder)
    ensure_namespace(spark, "bronze")
    specs = bronze_specs(spark, landing)
    if full_refresh or not table_exists(spark, LOADED_PATHS):
        empty_table(spark, TableSpec(LOADED_PATHS, (("path", "STRING"), ("file_id", "BIGINT"),
                                                     ("table_name", "STRING"), ("loaded_at", "TIMESTAMP_NTZ"))))
    skip = None if full_refresh else read_table(spark, LOADED_PATHS).select("path")
    batch = classified_for_ingest(landing, skip)
    cols = tuple((f.name, f.dataType.simpleString().upper()) for f in batch.schema.fields)
    empty_table(spark, TableSpec(INGEST_BATCH, cols, ("table_name",)))
    insert(batch, INGEST_BATCH, overwrite=True, gather=False)
    load_tables_from_stage(spark, INGEST_BATCH, specs, replace=full_refresh, where=F.col("counted"))
    staged = read_table(spark, INGEST_BATCH)
    unroutable = F.array_contains("reasons", "unknown_file") | F.array_contains("reasons", "unregistered_table")
    refused = staged.where(unroutable)
    if not full_refresh and table_exists(spark, QUARANTINE):
        refused = refused.join(read_table(spark, QUARANTINE).select("file_id").distinct(), "file_id", "left_anti")
    write_quarantine(refused, full_refresh)
    loaded = staged.where("counted").select("path", "file_id", "table_name").distinct()
    append(loaded.withColumn("loaded_at", F.localtimestamp()), LOADED_PATHS)
    return specs


QUARANTINE_COLUMNS = (
    ("file_id", "BIGINT"), ("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"), ("note", "STRING"),
    ("event_ts", "TIMESTAMP_NTZ"), ("table_name", "STRING"), ("reasons", "ARRAY<STRING>"), ("quarantine_id", "STRING"),
)


def write_quarantine(rows: DataFrame, replace: bool) -> None:
    """Write quarantined rows with their reasons to the quarantine table, each with an id of its own, by
    which it can be found again wherever it goes."""
    spark = rows.sparkSession
    if replace or not table_exists(spark, QUARANTINE):
        empty_table(spark, TableSpec(QUARANTINE, QUARANTINE_COLUMNS))
    append(rows.withColumn("quarantine_id", F.uuid()).select(*[c for c, _ in QUARANTINE_COLUMNS]), QUARANTINE)


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the bronze tables; returns their rows, read back by name."""
    return rows_of_tables(spark, ingest(spark, folder, full_refresh=True), LOADED_COLUMNS)


INGESTED_ROWS_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS rn
                          FROM landing_files) WHERE rn = 1),
t AS (SELECT f.file_id, f.table_name, d.column_names FROM f JOIN table_defs d ON d.table_name = f.table_name)
SELECT t.table_name, r.file_id, r.id, r.dt, r.label,
       CASE WHEN list_contains(t.column_names, 'note') THEN r.note END AS note, r.event_ts
FROM landing_rows r JOIN t USING (file_id)
"""


# ---------------------------------------------------------------------------------------------
# Incremental, restartable load
# ---------------------------------------------------------------------------------------------

# Landing days loaded per batch, when the incremental load has as many to catch up on.
DAYS_PER_BATCH = 92
LOAD = ("load_id", "BIGINT")


def _incremental_specs(landing: Landing) -> list[TableSpec]:
    return [replace(s, columns=(*s.columns, LOAD)) for s in bronze_specs(landing.spark, landing)]


def _commit(files: DataFrame, load_id: int) -> None:
    """Record a batch's files as committed; one small append after the batch's rows are written."""
    append(files.select("file_id", F.lit(load_id).cast("long").alias("load_id"), F.localtimestamp().alias("committed_at")), COMMITTED_FILES)


def incremental_load(
    spark: SparkSession,
    folder: str,
    days_per_batch: int = DAYS_PER_BATCH,
    max_batches: int | None = None,
    commit: Callable[[DataFrame, int], None] = _commit,
) -> int:
    """Load uncommitted files into the bronze tables in landing order, whole landing days per batch; return
    batches done. Without a ledger of committed files the tables start empty.

    A batch appends its rows with a number of its own, and only then its files are recorded in the
    ledger. After a stop between the two, the next run finds rows of the number that is due, removes
    them and loads those files again. So each file's rows end up present exactly once, wherever and
    however often a run stopped, also if the next one takes batches of another size.
    """
    landing = Landing(spark, folder)
    ensure_namespace(spark, "bronze")
    specs = _incremental_specs(landing)
    resumed = table_exists(spark, COMMITTED_FILES)
    if not resumed:
        for spec in specs:
            ensure_namespace(spark, spec.name.split(".")[0])
            empty_table(spark, spec)
        create_table(spark, TableSpec(COMMITTED_FILES, (("file_id", "BIGINT"), LOAD, ("committed_at", "TIMESTAMP_NTZ"))))
    committed = read_table(spark, COMMITTED_FILES)
    load_id = (committed.agg(F.max("load_id")).first()[0] or 0) + 1
    unfinished = F.col("load_id") == load_id
    for spec in specs if resumed else ():
        if table_exists(spark, spec.name) and not read_table(spark, spec.name).where(unfinished).isEmpty():
            delete_rows(spark, spec.name, unfinished)
    files = first_deliveries(landing).withColumn("load_day", F.to_date("landed_at"))
    todo = files.join(committed.select("file_id"), "file_id", "left_anti")
    # Landing days are calendar-bounded, so their list is small whatever the data volume.
    days = [r["load_day"] for r in todo.select("load_day").distinct().orderBy("load_day").collect()]
    batches = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)][:max_batches]
    for batch_days in batches:
        batch = todo.where(F.col("load_day").isin(*batch_days))
        low, high = batch.agg(F.min("file_id"), F.max("file_id")).first()  # lets the scan leave out other files' rows
        rows = loadable_rows(landing, batch).where(F.col("file_id").between(low, high))
        staged = stage_by_table(rows.drop("landed_at").withColumn("load_id", F.lit(load_id).cast("long")))
        try:
            load_tables_from_stage(spark, staged, specs, replace=False)
            commit(batch, load_id)
        finally:
            drop_table(spark, staged)
        load_id += 1
    return len(batches)


def reset_incremental(spark: SparkSession) -> None:
    """Forget which files are loaded, so that the next incremental load starts from empty tables."""
    drop_table(spark, COMMITTED_FILES)


def committed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the bronze tables whose files are committed; rows that a stopped batch left behind stay
    invisible until a later run redoes that batch.

    A batch's files are committed at once, so its number tells, and rows needn't be moved to meet their files."""
    committed = read_table(spark, COMMITTED_FILES).select("load_id").distinct()
    rows = rows_of_tables(spark, _incremental_specs(Landing(spark, folder)), [*LOADED_COLUMNS, "load_id"])
    return rows.join(F.broadcast(committed), "load_id", "left_semi").select(*LOADED_COLUMNS)


def incremental_load_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental load from scratch to the end and return the committed rows."""
    reset_incremental(spark)
    incremental_load(spark, folder)
    return committed_rows(spark, folder)


# ---------------------------------------------------------------------------------------------
# Daily partition refresh
# ---------------------------------------------------------------------------------------------

DAY_ROWS = "bronze.rows_by_day"
DAY_ROWS_COLUMNS = (
    ("file_id", "BIGINT"), ("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"), ("note", "STRING"),
    ("event_ts", "TIMESTAMP_NTZ"), ("table_name", "STRING"), ("day", "DATE"),
)


def _valid_rows(landing: Landing) -> DataFrame:
    files = landing.files().select("file_id", "table_name", F.to_date("landed_at").alias("landing_day"))
    rows = landing.rows().withColumn("day", strict_day("dt")).where(F.col("day").isNotNull())
    return rows.join(files, "file_id")


def reopened_partitions(landing: Landing) -> DataFrame:
    """Per table and landing day: files landed, data days their rows touch, days more than one day
    before the landing day, and the oldest of them."""
    files = landing.files().select("file_id", "table_name", F.to_date("landed_at").alias("landing_day"))
    per_file_days = (
        landing.rows().select("file_id", strict_day("dt").alias("day")).where(F.col("day").isNotNull()).distinct()
    )
    joined = files.join(per_file_days, "file_id", "left")
    late = F.when(F.date_diff("landing_day", "day") > 1, F.col("day"))
    return joined.groupBy("table_name", "landing_day").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("day").alias("partitions"),
        F.count_distinct(late).alias("late_partitions"),
        F.min("day").alias("oldest_partition"),
    )


def refresh_reopened(spark: SparkSession, landing: Landing, landing_day) -> None:
    """Rewrite only the ``(table_name, day)`` partitions that files landed on ``landing_day`` reopen,
    from every row landed up to that day; other partitions are not touched."""
    rows = _valid_rows(landing).where(F.col("landing_day") <= F.lit(landing_day))
    touched = rows.where(F.col("landing_day") == F.lit(landing_day)).select("table_name", "day").distinct()
    fresh = rows.join(touched, ["table_name", "day"], "left_semi").drop("landing_day")
    insert(fresh, DAY_ROWS, overwrite=True, dynamic=True)


def daily_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Report the partitions each landing day reopens, and refresh the day table accordingly.

    The table is first built from everything landed before the newest landing day; the newest
    day's files then refresh only the partitions they reopen.
    """
    landing = Landing(spark, folder)
    ensure_namespace(spark, "bronze")
    empty_table(spark, TableSpec(DAY_ROWS, DAY_ROWS_COLUMNS, ("table_name", "day")))
    newest = landing.files().agg(F.max(F.to_date("landed_at")).alias("d")).collect()[0]["d"]
    before = _valid_rows(landing).where(F.col("landing_day") < F.lit(newest)).drop("landing_day")
    append(before, DAY_ROWS)
    refresh_reopened(spark, landing, newest)
    return reopened_partitions(landing)


REOPENED_PARTITIONS_SQL = """
WITH f AS (SELECT file_id, table_name, landed_at::DATE AS landing_day FROM landing_files),
d AS (SELECT DISTINCT file_id, try_strptime(dt, '%Y-%m-%d')::DATE AS day FROM landing_rows
      WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL)
SELECT f.table_name, f.landing_day, count(DISTINCT f.file_id) AS files, count(DISTINCT d.day) AS partitions,
       count(DISTINCT d.day) FILTER (WHERE f.landing_day - d.day > 1) AS late_partitions,
       min(d.day) AS oldest_partition
FROM f LEFT JOIN d USING (file_id) GROUP BY f.table_name, f.landing_day
"""


# ---------------------------------------------------------------------------------------------
# Partitioned appends
# ---------------------------------------------------------------------------------------------


def load_partitioned_tables(spark: SparkSession, folder: str, appends: int = 1) -> list[TableSpec]:
    """Replace every partitioned table with its landed rows, ``dt`` exactly as landed, in as many
    ``appends``; each writes all partitions of a table at once."""
    landing = Landing(spark, folder)
    ensure_namespace(spark, "bronze")
    defs = landing.defs().where(F.size("partition_cols") > 0)
    specs = specs_from_rows(defs.collect(), lakehouse_root(spark))
    names = F.broadcast(defs.select("table_name"))
    rows = landing.rows_with_table("inner").join(names, "table_name").select(
        "table_name", "file_id", "id", "dt", "label", "note"
    )
    staged = stage_by_table(rows)
    try:
        for turn in range(appends):
            mine = F.pmod(F.hash("file_id"), F.lit(appends)) == turn
            load_tables_from_stage(spark, staged, specs, replace=turn == 0, where=mine if appends > 1 else None)
    finally:
        drop_table(spark, staged)
    return specs


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed rows of every partitioned table in one write per table (all its partitions
    at once) and report rows per table and partition from the tables."""
    rows = rows_of_tables(spark, load_partitioned_tables(spark, folder), ["table_name", "dt"])
    return rows.groupBy("table_name", "dt").agg(F.count(F.lit(1)).alias("rows"))


PARTITION_COUNTS_OF_PARTITIONED_TABLES_SQL = """
SELECT f.table_name, r.dt, count(*) AS rows
FROM landing_rows r JOIN landing_files f USING (file_id) JOIN table_defs d ON d.table_name = f.table_name
WHERE len(d.partition_cols) > 0
GROUP BY f.table_name, r.dt
"""
