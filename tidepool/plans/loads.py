"""Table load scenarios: round trip, partitioned load with per-partition checks, schema evolution
around an added column, registration of existing files, partition overwrite, row rewrites, appends
by name and a reader in a second session.

Each job selects the landed rows of one target table (a filter pushed into the file-table scan and
a join on file id), writes them through the catalog operators and reads the table back by name.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import blank_text
from tidepool.operators import rewrite
from tidepool.operators.catalog import (
    TableSpec,
    add_column,
    append,
    create_table,
    drop_table,
    read_table,
    refresh,
    register_table,
    reset_table,
    table_location,
)
from tidepool.operators.checks import enforce, expect_group_counts, expect_row_count
from tidepool.plans.common import ensure_namespace, rows_for_table
from tidepool.sources import Landing

DEMO = "bronze.demo"
PARTITIONED_DEMO = "bronze.partitioned_demo"
SCHEMA_EVOLUTION = "bronze.schema_evolution"
METER_READINGS = "bronze.meter_readings"
INVOICE_LINES = "bronze.invoice_lines"

ID_LABEL = (("id", "BIGINT"), ("label", "STRING"))
ID_DT_LABEL = (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"))
ID_LABEL_NOTE = (("id", "BIGINT"), ("label", "STRING"), ("note", "STRING"))
ID_DT_LABEL_NOTE = (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"), ("note", "STRING"))

# Files landed before this instant form the first load of the partition-overwrite scenario.
OVERWRITE_CUTOFF = dt.datetime(2026, 3, 1)
# Files landed before this instant form the first append of the shared-reader scenario.
SHARED_CUTOFF = dt.datetime(2026, 2, 1)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def load_round_trip(spark: SparkSession, folder: str) -> int:
    """Replace ``bronze.demo`` (id, label) with every landed row for it; return the rows loaded.

    Fails unless the table read back by name holds exactly the loaded rows.
    """
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), DEMO).select("id", "label")
    observed, obs = _counted(rows, "round_trip")
    reset_table(observed, TableSpec(DEMO, ID_LABEL))
    loaded = obs.get["rows"]
    enforce(expect_row_count(read_table(spark, DEMO), loaded))
    return loaded


def round_trip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``bronze.demo`` and read it back through the catalog."""
    load_round_trip(spark, folder)
    return read_table(spark, DEMO)


def load_partitioned_demo(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Load ``bronze.partitioned_demo`` (id, dt, label) partitioned by dt in one insert.

    With ``check``: the total must equal the rows loaded and every partition's count must equal the
    input count of its dt, with no missing or extra partition. Returns the input rows.
    """
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), PARTITIONED_DEMO).select("id", "dt", "label")
    observed, obs = _counted(rows, "partitioned")
    reset_table(observed, TableSpec(PARTITIONED_DEMO, ID_DT_LABEL, ("dt",)))
    if check:
        table = read_table(spark, PARTITIONED_DEMO)
        enforce(expect_row_count(table, obs.get["rows"]))
        expected = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("c"))
        enforce(expect_group_counts(table, ["dt"], expected))
    return rows


def partition_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition of ``bronze.partitioned_demo`` counted from the table."""
    load_partitioned_demo(spark, folder)
    return read_table(spark, PARTITIONED_DEMO).groupBy("dt").agg(F.count(F.lit(1)).alias("c"))


def select_all_declared_order(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``bronze.partitioned_demo`` with columns in declared order (id, dt, label)."""
    load_partitioned_demo(spark, folder, check=False)
    return read_table(spark, PARTITIONED_DEMO)


def filter_partition(spark: SparkSession, folder: str, day: str = "2026-01-02") -> DataFrame:
    """One dt partition of ``bronze.partitioned_demo``; the scan lists only that partition."""
    load_partitioned_demo(spark, folder, check=False)
    return read_table(spark, PARTITIONED_DEMO).where(F.col("dt") == day)


def register_existing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the partition folders written for ``bronze.partitioned_demo`` under a new name from a
    second session, without copying, and count its rows per dt through the new name."""
    load_partitioned_demo(spark, folder)
    location = table_location(spark, PARTITIONED_DEMO)
    other = spark.newSession()
    name = "bronze.partitioned_demo_registered"
    drop_table(other, name)
    register_table(other, TableSpec(name, ID_DT_LABEL, ("dt",), location))
    return read_table(other, name).groupBy("dt").agg(F.count(F.lit(1)).alias("c"))


def load_schema_evolution(
    spark: SparkSession, name: str, first: DataFrame, second: DataFrame
) -> DataFrame:
    """Create ``name`` as (id, label), append ``first``, add ``note``, append ``second``.

    Fails unless the table holds both batches and no more notes than the second one brought, so that
    every older row reads a NULL note. The column is added without rewriting older files.
    """
    ensure_namespace(spark, name.split(".")[0])
    drop_table(spark, name)
    create_table(spark, TableSpec(name, ID_LABEL))
    first_obs, o1 = _counted(first.select("id", "label"), "first")
    append(first_obs, name)
    add_column(spark, name, "note", "STRING")
    o2 = Observation("second")
    second_obs = second.select("id", "label", "note").observe(o2, F.count(F.lit(1)).alias("rows"), F.count("note").alias("notes"))
    append(second_obs, name)
    refresh(spark, name)
    table = read_table(spark, name)
    enforce(expect_row_count(table, o1.get["rows"] + o2.get["rows"], check="rows"))
    enforce(expect_row_count(table.where(F.col("note").isNotNull()), o2.get["notes"], check="first_batch_note_null"))
    return table


def schema_evolution_load(spark: SparkSession, folder: str) -> DataFrame:
    """``bronze.schema_evolution`` built from version-1 files, then version-2 files after adding
    ``note``; read back ordered by id with NULL first."""
    rows = rows_for_table(Landing(spark, folder), SCHEMA_EVOLUTION)
    table = load_schema_evolution(
        spark,
        SCHEMA_EVOLUTION,
        rows.where(F.col("schema_version") == 1),
        rows.where(F.col("schema_version") == 2),
    )
    return table.orderBy(F.col("id").asc_nulls_first())


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files landed before the cutoff, then replace only the partitions present in the
    batch of later files; partitions absent from the batch keep their rows."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), PARTITIONED_DEMO)
    cutoff = F.lit(OVERWRITE_CUTOFF).cast("timestamp_ntz")
    first = rows.where(F.col("landed_at") < cutoff).select("id", "dt", "label")
    batch = rows.where(F.col("landed_at") >= cutoff).select("id", "dt", "label")
    reset_table(first, TableSpec(PARTITIONED_DEMO, ID_DT_LABEL, ("dt",)))
    rewrite.replace_partitions(spark, PARTITIONED_DEMO, batch)
    return read_table(spark, PARTITIONED_DEMO)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``bronze.demo`` as (id, label, note) and delete rows labelled 'default' or noted
    'duplicate suspected'; rows where the predicate is NULL stay."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), DEMO).select("id", "label", "note")
    reset_table(rows, TableSpec(DEMO, ID_LABEL_NOTE))
    rewrite.delete_rows(spark, DEMO, (F.col("label") == "default") | (F.col("note") == "duplicate suspected"))
    return read_table(spark, DEMO)


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``bronze.meter_readings`` and label blank labels 'unlabeled'."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), METER_READINGS).select("id", "dt", "label", "note")
    reset_table(rows, TableSpec(METER_READINGS, ID_DT_LABEL_NOTE, ("dt",)))
    rewrite.update_rows(spark, METER_READINGS, {"label": F.lit("unlabeled")}, blank_text("label"))
    return read_table(spark, METER_READINGS)


def alter_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``bronze.invoice_lines``, then rename label to title, drop note and widen id to
    DECIMAL(20,0) through a staged rewrite."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), INVOICE_LINES).select("id", "dt", "label", "note")
    reset_table(rows, TableSpec(INVOICE_LINES, ID_DT_LABEL_NOTE))
    rewrite.alter_columns(spark, INVOICE_LINES, rename={"label": "title"}, drop=["note"], cast={"id": "DECIMAL(20,0)"})
    return read_table(spark, INVOICE_LINES)


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Append version-1 batches (label, id, dt) and version-2 batches (note, dt, label, id) into
    ``bronze.meter_readings`` by column name."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), METER_READINGS)
    drop_table(spark, METER_READINGS)
    create_table(spark, TableSpec(METER_READINGS, ID_DT_LABEL_NOTE, ("dt",)))
    append(rows.where(F.col("schema_version") == 1).select("label", "id", "dt"), METER_READINGS)
    append(rows.where(F.col("schema_version") == 2).select("note", "dt", "label", "id"), METER_READINGS)
    return read_table(spark, METER_READINGS)


def scan_shared(spark: SparkSession, folder: str) -> DataFrame:
    """A writer appends to ``bronze.demo`` twice; a reader in another session counts it by name
    after each append and sees the latest rows."""
    ensure_namespace(spark, "bronze")
    rows = rows_for_table(Landing(spark, folder), DEMO)
    cutoff = F.lit(SHARED_CUTOFF).cast("timestamp_ntz")
    drop_table(spark, DEMO)
    create_table(spark, TableSpec(DEMO, ID_LABEL))
    append(rows.where(F.col("landed_at") < cutoff).select("id", "label"), DEMO)
    reader = spark.newSession()
    refresh(reader, DEMO)
    first = reader.table(DEMO).count()
    append(rows.where(F.col("landed_at") >= cutoff).select("id", "label"), DEMO)
    refresh(reader, DEMO)
    second = reader.table(DEMO).count()
    return spark.createDataFrame([(first, second)], "first_count bigint, second_count bigint")


def orchestrated_load_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Run the round-trip load as a job, wait for it (its failure fails this run), then count
    ``bronze.demo`` from a separate reader session and report the check."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        job = pool.submit(load_round_trip, spark, folder)
        job.result()
    expected = rows_for_table(Landing(spark, folder), DEMO).count()
    reader = spark.newSession()
    refresh(reader, DEMO)
    actual = reader.table(DEMO).count()
    report = spark.createDataFrame(
        [("row_count", expected, actual, expected == actual)],
        "check string, expected bigint, actual bigint, passed boolean",
    )
    return enforce(report)


def _rows_of(table: str) -> str:
    return (
        "SELECT r.*, f.landed_at, f.schema_version FROM landing_rows r JOIN landing_files f USING (file_id) "
        f"WHERE f.table_name = '{table}'"
    )


DEMO_ROWS_SQL = f"SELECT id, label FROM ({_rows_of(DEMO)})"

PARTITIONED_DEMO_COUNTS_SQL = f"SELECT dt, count(*) AS c FROM ({_rows_of(PARTITIONED_DEMO)}) GROUP BY dt"

PARTITIONED_DEMO_ROWS_SQL = f"SELECT id, dt, label FROM ({_rows_of(PARTITIONED_DEMO)})"

PARTITIONED_DEMO_DAY_SQL = f"SELECT id, dt, label FROM ({_rows_of(PARTITIONED_DEMO)}) WHERE dt = '2026-01-02'"

SCHEMA_EVOLUTION_ROWS_SQL = (
    f"SELECT id, label, CASE WHEN schema_version = 2 THEN note END AS note FROM ({_rows_of(SCHEMA_EVOLUTION)})"
)

OVERWRITTEN_PARTITIONS_SQL = f"""
WITH r AS ({_rows_of(PARTITIONED_DEMO)}),
b AS (SELECT id, dt, label FROM r WHERE landed_at >= TIMESTAMP '2026-03-01 00:00:00'),
a AS (SELECT id, dt, label FROM r WHERE landed_at < TIMESTAMP '2026-03-01 00:00:00')
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.dt IS NOT DISTINCT FROM a.dt)
"""

DEMO_AFTER_DELETE_SQL = f"""
SELECT id, label, note FROM ({_rows_of(DEMO)})
WHERE NOT coalesce(label = 'default' OR note = 'duplicate suspected', false)
"""

METER_READINGS_AFTER_UPDATE_SQL = f"""
SELECT id, dt,
       CASE WHEN label IS NULL OR regexp_replace(label, '[ \\t\\n]', '', 'g') = '' THEN 'unlabeled' ELSE label END
         AS label,
       note
FROM ({_rows_of(METER_READINGS)})
"""

INVOICE_LINES_AFTER_ALTER_SQL = f"SELECT id::DECIMAL(20,0) AS id, dt, label AS title FROM ({_rows_of(INVOICE_LINES)})"

METER_READINGS_BY_NAME_SQL = (
    f"SELECT id, dt, label, CASE WHEN schema_version = 2 THEN note END AS note FROM ({_rows_of(METER_READINGS)})"
)

SHARED_READER_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE landed_at < TIMESTAMP '2026-02-01 00:00:00') AS first_count, count(*) AS second_count
FROM ({_rows_of(DEMO)})
"""

DEMO_ROW_COUNT_CHECK_SQL = f"""
SELECT 'row_count' AS "check", count(*) AS expected, count(*) AS actual, true AS passed FROM ({_rows_of(DEMO)})
"""
