"""Publishing load runs to the bronze tables only after a check against the files' manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import TableSpec, drop_table, read_table
from tidepool.plans.common import store
from tidepool.plans.ingest import bronze_specs, first_deliveries, load_tables, rows_of_tables, stage_by_table
from tidepool.sources import Landing

RUN_CHECKS = "bronze.run_checks"
HELD_BACK = "bronze.held_back_rows"
# Parts of a landed file that are joined apart.
FILE_PARTS = 8
RECORD = (
    ("table_name", "STRING"), ("run_id", "BIGINT"), ("file_id", "BIGINT"), ("id", "BIGINT"), ("dt", "STRING"),
    ("label", "STRING"), ("note", "STRING"), ("event_ts", "TIMESTAMP_NTZ"),
)


def publish(spark: SparkSession, folder: str) -> list[TableSpec]:
    """Check the records of all load runs, stage them with the result, and load runs that pass into the
    bronze tables.

    A row that is repeated exactly within a file is one record. A run passes when each of its files has
    as many records as its manifest declares. ``bronze.run_checks`` reports every run, and
    ``bronze.held_back_rows`` keeps the records of those that fail. The bronze tables are replaced, so
    a rerun publishes nothing twice.

    Results reach the records through their files, on the shuffle that removes repeats. So records needn't be
    moved again to meet their runs, neither for the bronze tables nor for those held back.
    """
    landing = Landing(spark, folder)
    files = first_deliveries(landing).where(F.col("run_id").isNotNull())
    counts = landing.rows().distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    n = F.coalesce("records", F.lit(0))
    checks = files.join(counts, "file_id", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("declared_rows").cast("long").alias("expected"), F.sum(n).alias("actual"),
        F.every(F.coalesce(F.col("declared_rows") == n, F.lit(False))).alias("passed"),
    )
    checks = store(checks, RUN_CHECKS, (("run_id", "BIGINT"), ("files", "BIGINT"), ("expected", "BIGINT"),
                                        ("actual", "BIGINT"), ("passed", "BOOLEAN")))
    facts = files.join(checks.select("run_id", "passed"), "run_id").select(
        "file_id", "table_name", "run_id", "passed", F.array_contains("column_names", "note").alias("has_note"))
    staged = stage_by_table(_records(landing, facts))
    try:
        records = read_table(spark, staged)
        specs = [TableSpec(s.name, (*s.columns, ("run_id", "BIGINT")), s.partition_by, s.location) for s in bronze_specs(spark, landing)]
        store(records.where(~F.col("passed")).drop("passed"), HELD_BACK, RECORD)
        load_tables(records.where("passed"), specs)
    finally:
        drop_table(spark, staged)
    return specs


def _records(landing: Landing, facts: DataFrame) -> DataFrame:
    """The distinct rows of each file in ``facts``, with these. Equal rows meet in the same part of their file,
    and a large file's parts are dealt to several tasks."""
    rows = landing.rows()
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(FILE_PARTS)))
    parts = facts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FILE_PARTS - 1).cast("long"))))
    note = F.when(F.col("has_note"), F.col("note")).alias("note")
    return rows.join(parts, ["file_id", "part"]).distinct().select(*[note if c == "note" else c for c, _ in RECORD], "passed")


def publish_checked_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all load runs that pass their check; return the contents of the bronze tables."""
    return rows_of_tables(spark, publish(spark, folder), [c for c, _ in RECORD])


PUBLISHED_RECORDS_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS rn
                          FROM landing_files) JOIN table_defs USING (table_name)
           WHERE rn = 1 AND run_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM landing_rows),
n AS (SELECT file_id, count(*) AS n FROM r GROUP BY file_id),
ok AS (SELECT run_id FROM f LEFT JOIN n USING (file_id) GROUP BY run_id
       HAVING bool_and(coalesce(declared_rows = coalesce(n, 0), false)))
SELECT f.table_name, f.run_id, f.file_id, r.id, r.dt, r.label,
       CASE WHEN list_contains(f.column_names, 'note') THEN r.note END AS note, r.event_ts
FROM r JOIN f USING (file_id) JOIN ok USING (run_id)
"""
