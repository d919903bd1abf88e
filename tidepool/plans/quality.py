"""Data-quality jobs over the landing zone: row rules, referential integrity and manifest checks.

Per-row counts are reduced per file before they meet the file table, so the join that attaches
table names sees one row per file (or per file and partition text) instead of every landed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import blank_text, path_day_text, strict_day
from tidepool.sources import Landing

# Rule names of the row rules, in ascending order: a row's reasons list them in this order.
ROW_RULES = ("bad_dt", "empty_label", "null_id", "unknown_file", "unregistered_table")


def file_facts(landing: Landing, skip_paths: DataFrame | None = None) -> DataFrame:
    """One row per landed file: target, whether the target is registered (and its declared
    columns), and whether the file is the first delivery of its path.

    Everything a landed row needs from the file side, so the raw rows join file metadata once. A
    path's first delivery is the earliest ``(landed_at, file_id)``, picked by one ``min(struct)``
    per path; paths in ``skip_paths`` have no first delivery.
    """
    files = landing.files()
    first = files.groupBy("path").agg(F.min(F.struct("landed_at", "file_id")).alias("w")).select(
        F.col("w.file_id").alias("file_id"), F.lit(True).alias("_first")
    )
    facts = files.select("file_id", "table_name", "path", F.lit(True).alias("_known")).join(first, "file_id", "left")
    if skip_paths is not None:
        done = skip_paths.select("path", F.lit(True).alias("_done")).distinct()
        facts = facts.join(done, "path", "left").withColumn(
            "_first", F.col("_first") & F.col("_done").isNull()
        ).drop("_done")
    registered = landing.defs().select("table_name", "column_names", F.lit(True).alias("_registered"))
    return facts.join(F.broadcast(registered), "table_name", "left")


def classify_rows(landing: Landing, facts: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Landed rows, or those given as ``rows``, with the facts of their file and the sorted list of rules they break.

    Rules: ``null_id`` (id is NULL), ``bad_dt`` (dt not exactly a real ``yyyy-MM-dd``),
    ``empty_label`` (NULL or only white space), ``unknown_file`` (no such file),
    ``unregistered_table`` (the row's target is not a registered table name, exact text; a row of an
    unknown file has no target and so breaks this rule as well).
    """
    facts = facts if facts is not None else file_facts(landing)
    rows = (landing.rows() if rows is None else rows).join(facts, "file_id", "left")
    checks: list[tuple[str, Column]] = [
        ("bad_dt", strict_day("dt").isNull()),
        ("empty_label", blank_text("label")),
        ("null_id", F.col("id").isNull()),
        ("unknown_file", F.col("_known").isNull()),
        ("unregistered_table", F.col("_registered").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return rows.withColumn("reasons", reasons)


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows breaking at least one row rule, with their reasons; repeats stay repeated."""
    classified = classify_rows(Landing(spark, folder))
    return classified.where(F.size("reasons") > 0).select("file_id", "id", "dt", "label", "reasons")


# Landed rows with the rules they break.
RULE_VIOLATIONS_SQL_BODY = """
WITH c AS (
  SELECT r.*, f.table_name, f.file_id IS NOT NULL AS known,
         d.table_name IS NOT NULL AS registered,
         CASE WHEN regexp_full_match(r.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(r.dt, '%Y-%m-%d') END AS day
  FROM landing_rows r LEFT JOIN landing_files f USING (file_id)
  LEFT JOIN table_defs d ON d.table_name = f.table_name),
q AS (
  SELECT file_id, id, dt, label, table_name,
         list_filter([
           CASE WHEN day IS NULL THEN 'bad_dt' END,
           CASE WHEN label IS NULL OR regexp_replace(label, '[ \\t\\n]', '', 'g') = '' THEN 'empty_label' END,
           CASE WHEN id IS NULL THEN 'null_id' END,
           CASE WHEN NOT known THEN 'unknown_file' END,
           CASE WHEN NOT registered THEN 'unregistered_table' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
"""

QUARANTINED_ROWS_SQL = RULE_VIOLATIONS_SQL_BODY + """
SELECT file_id, id, dt, label, reasons FROM q WHERE len(reasons) > 0
"""


def row_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per target table and rule, with their share of that table's landed rows."""
    classified = classify_rows(Landing(spark, folder))
    per_reason = (
        classified.select("table_name", F.explode_outer("reasons").alias("reason"))
        .groupBy("table_name", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = classified.groupBy(F.col("table_name").alias("t_name")).agg(F.count(F.lit(1)).alias("total"))
    return (
        per_reason.where(F.col("reason").isNotNull())
        .join(totals, F.col("table_name").eqNullSafe(F.col("t_name")), "inner")
        .select(
            "table_name",
            "reason",
            F.col("n").alias("violations"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


RULE_VIOLATIONS_PER_TABLE_SQL = RULE_VIOLATIONS_SQL_BODY + """
, t AS (SELECT table_name, count(*) AS total FROM q GROUP BY table_name),
e AS (SELECT table_name, unnest(reasons) AS reason FROM q)
SELECT e.table_name, e.reason, count(*) AS violations, count(*) / any_value(t.total) AS share
FROM e JOIN t ON e.table_name IS NOT DISTINCT FROM t.table_name
GROUP BY e.table_name, e.reason
"""


def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references between rows, files, runs, changes and the catalog, one row per check."""
    landing = Landing(spark, folder)
    rows, files, runs, changes = landing.rows(), landing.files(), landing.runs(), landing.changes()
    registered = F.broadcast(landing.defs().select("table_name"))

    per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    row_file = per_file.join(files.select("file_id"), "file_id", "left_anti").agg(F.sum("n").alias("v"))
    file_run = (
        files.where(F.col("run_id").isNotNull())
        .join(runs.select("run_id").distinct(), "run_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    file_table = files.join(registered, "table_name", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    change_table = changes.join(registered, "table_name", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    per_change_id = changes.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    change_id_unknown = (
        per_change_id.join(rows.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_anti")
        .agg(F.sum("n").alias("v"))
    )
    parts = [
        ("row_file", row_file),
        ("file_run", file_run),
        ("file_table", file_table),
        ("change_table", change_table),
        ("change_id_unknown", change_id_unknown),
    ]
    out = None
    for name, df in parts:
        v = F.coalesce(F.col("v"), F.lit(0)).cast("bigint")
        one = df.select(F.lit(name).alias("check"), v.alias("violations"), (v == 0).alias("passed"))
        out = one if out is None else out.unionByName(one)
    return out


BROKEN_REFERENCES_SQL = """
SELECT 'row_file' AS "check", count(*) AS violations, count(*) = 0 AS passed
FROM landing_rows r WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.file_id = r.file_id)
UNION ALL
SELECT 'file_run', count(*), count(*) = 0 FROM landing_files f
WHERE f.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_runs l WHERE l.run_id = f.run_id)
UNION ALL
SELECT 'file_table', count(*), count(*) = 0 FROM landing_files f
WHERE NOT EXISTS (SELECT 1 FROM table_defs d WHERE d.table_name = f.table_name)
UNION ALL
SELECT 'change_table', count(*), count(*) = 0 FROM row_changes c
WHERE NOT EXISTS (SELECT 1 FROM table_defs d WHERE d.table_name = c.table_name)
UNION ALL
SELECT 'change_id_unknown', count(*), count(*) = 0 FROM row_changes c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM landing_rows r WHERE r.id = c.id)
"""


def expect_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: manifest row count against landed rows; missing, extra and NULL-count files fail."""
    landing = Landing(spark, folder)
    actual = landing.rows().groupBy("file_id").agg(F.count(F.lit(1)).alias("actual"))
    expected = landing.files().select("file_id", F.col("declared_rows").alias("expected"))
    joined = expected.join(actual, "file_id", "full")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        F.col("expected").cast("bigint").alias("expected"),
        act.alias("actual"),
        F.coalesce(F.col("expected") == act, F.lit(False)).alias("passed"),
    )


FILE_ROW_COUNTS_VS_MANIFEST_SQL = """
WITH a AS (SELECT file_id, count(*) AS actual FROM landing_rows GROUP BY file_id)
SELECT coalesce(f.file_id, a.file_id) AS file_id, f.declared_rows AS expected,
       coalesce(a.actual, 0) AS actual, coalesce(f.declared_rows = coalesce(a.actual, 0), false) AS passed
FROM landing_files f FULL JOIN a ON f.file_id = a.file_id
"""


def expect_null_before_add(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of files written before a table gained ``note`` must carry no note."""
    landing = Landing(spark, folder)
    tables = F.broadcast(
        landing.defs().where(F.array_contains("column_names", "note")).select("table_name")
    )
    old_files = landing.files().where(F.col("schema_version") == 1).select("file_id", "table_name")
    notes = (
        landing.rows()
        .where(F.col("note").isNotNull())
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(old_files, "file_id")
        .groupBy("table_name")
        .agg(F.sum("n").alias("n"))
    )
    actual = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return tables.join(notes, "table_name", "left").select(
        F.concat(F.lit("note_null:"), F.col("table_name")).alias("check"),
        F.lit(0).cast("bigint").alias("expected"),
        actual.alias("actual"),
        (actual == 0).alias("passed"),
    )


NOTES_BEFORE_ADD_SQL = """
SELECT 'note_null:' || d.table_name AS "check", 0::BIGINT AS expected,
       count(r.note) AS actual, count(r.note) = 0 AS passed
FROM table_defs d
LEFT JOIN landing_files f ON f.table_name = d.table_name AND f.schema_version = 1
LEFT JOIN landing_rows r ON r.file_id = f.file_id
WHERE list_contains(d.column_names, 'note')
GROUP BY d.table_name
"""


def expect_path_dt(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows whose dt differs from the ``dt=`` folder of the file's path; empty files fail."""
    landing = Landing(spark, folder)
    per_dt = landing.rows().groupBy("file_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    files = landing.files().select("file_id", path_day_text("path").alias("path_dt"))
    joined = files.join(per_dt, "file_id", "left")
    mismatch = F.col("dt").isNull() | ~F.col("dt").eqNullSafe(F.col("path_dt"))
    out = joined.groupBy("file_id", "path_dt").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("n").isNotNull() & mismatch, F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )
    return out.withColumn("passed", (F.col("rows") > 0) & (F.col("mismatched") == 0))


ROWS_OUTSIDE_PATH_DAY_SQL = """
WITH f AS (SELECT file_id, CASE WHEN contains(path, 'dt=') THEN regexp_extract(path, 'dt=([^/]*)', 1) END AS path_dt
           FROM landing_files)
SELECT f.file_id, f.path_dt, count(r.file_id) AS rows,
       count(r.file_id) FILTER (WHERE r.dt IS NULL OR r.dt IS DISTINCT FROM f.path_dt) AS mismatched,
       count(r.file_id) > 0 AND count(r.file_id) FILTER (WHERE r.dt IS NULL OR r.dt IS DISTINCT FROM f.path_dt) = 0 AS passed
FROM f LEFT JOIN landing_rows r ON r.file_id = f.file_id
GROUP BY f.file_id, f.path_dt
"""


def expect_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered table: landed rows against the sum of its files' manifest counts."""
    landing = Landing(spark, folder)
    per_file = landing.rows().groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = landing.files().select("file_id", "table_name", "declared_rows")
    per_table = (
        files.join(per_file, "file_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("declared_rows").alias("declared"),
            F.count_if(F.col("declared_rows").isNull()).alias("unknown"),
            F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("landed"),
        )
    )
    tables = F.broadcast(landing.defs().select("table_name"))
    joined = tables.join(per_table, "table_name", "left")
    expected = F.when(F.coalesce(F.col("unknown"), F.lit(0)) > 0, F.lit(None)).otherwise(
        F.coalesce(F.col("declared"), F.lit(0))
    ).cast("bigint")
    actual = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return joined.select(
        F.concat(F.lit("row_count:"), F.col("table_name")).alias("check"),
        expected.alias("expected"),
        actual.alias("actual"),
        F.coalesce(expected == actual, F.lit(False)).alias("passed"),
    )


TABLE_ROWS_VS_MANIFEST_SQL = """
WITH a AS (SELECT file_id, count(*) AS n FROM landing_rows GROUP BY file_id),
t AS (SELECT f.table_name,
             CASE WHEN count(*) FILTER (WHERE f.declared_rows IS NULL) > 0 THEN NULL
                  ELSE coalesce(sum(f.declared_rows), 0) END AS expected,
             coalesce(sum(a.n), 0) AS actual
      FROM landing_files f LEFT JOIN a USING (file_id) GROUP BY f.table_name)
SELECT 'row_count:' || d.table_name AS "check", e.expected::BIGINT AS expected,
       coalesce(t.actual, 0)::BIGINT AS actual,
       coalesce(e.expected = coalesce(t.actual, 0), false) AS passed
FROM table_defs d LEFT JOIN t USING (table_name),
LATERAL (SELECT CASE WHEN t.table_name IS NULL THEN 0 ELSE t.expected END AS expected) e
"""
