"""Profiles of the landing zone: what landed, per target table, partition text and file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import canonical_label, lenient_day
from tidepool.sources import Landing, read_input
from tidepool.sources.files import FORMATS

GROWING_TABLES = ("landing_rows", "landing_files", "load_runs", "row_changes")


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of each growing input table, repeated rows counted."""
    counts = [
        read_input(spark, folder, t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
        for t in GROWING_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


ROWS_PER_GROWING_TABLE_SQL = """
SELECT 'landing_rows' AS table_name, count(*) AS n FROM landing_rows
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'load_runs', count(*) FROM load_runs
UNION ALL SELECT 'row_changes', count(*) FROM row_changes
"""


def count_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per target table and raw partition text (NULL table for unknown files)."""
    counts = Landing(spark, folder).counts_with_table("left")
    return counts.groupBy("table_name", "dt").agg(F.sum("n").alias("c"))


ROWS_PER_TABLE_AND_RAW_DT_SQL = """
SELECT f.table_name, r.dt, count(*) AS c
FROM landing_rows r LEFT JOIN landing_files f USING (file_id)
GROUP BY f.table_name, r.dt
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row, NULL and distinct counts and the event-time range of landed rows per target table."""
    rows = Landing(spark, folder).rows_with_table("left")
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_distinct("id").alias("distinct_id"),
        F.count_if(F.col("dt").isNull()).alias("null_dt"),
        F.count_if(F.col("dt") == "").alias("empty_dt"),
        F.count_if(F.col("label").isNull()).alias("null_label"),
        F.count_distinct("label").alias("distinct_label"),
        F.count_if(F.col("note").isNull()).alias("null_note"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


PROFILE_PER_TABLE_SQL = """
SELECT f.table_name, count(*) AS rows,
       count(*) FILTER (WHERE r.id IS NULL) AS null_id,
       count(DISTINCT r.id) AS distinct_id,
       count(*) FILTER (WHERE r.dt IS NULL) AS null_dt,
       count(*) FILTER (WHERE r.dt = '') AS empty_dt,
       count(*) FILTER (WHERE r.label IS NULL) AS null_label,
       count(DISTINCT r.label) AS distinct_label,
       count(*) FILTER (WHERE r.note IS NULL) AS null_note,
       min(r.event_ts) AS min_event_ts, max(r.event_ts) AS max_event_ts
FROM landing_rows r LEFT JOIN landing_files f USING (file_id)
GROUP BY f.table_name
"""


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids landed more than once per target table: rows, files and distinct versions.

    Each row is counted with its file and named once more with its version, so that equal ones are added up
    before they are moved.
    """
    rows = Landing(spark, folder).rows_with_table("inner").where(F.col("id").isNotNull())
    # A struct is never NULL itself, so versions differing only in NULL fields compare equal.
    version = F.struct("dt", "label", "note", "event_ts")
    no_version = F.lit(None).cast(rows.select(version.alias("v")).schema["v"].dataType)
    no_file = F.lit(None).cast(rows.schema["file_id"].dataType)
    item = lambda file, of_version, n: F.struct(file.alias("file_id"), of_version.alias("version"), F.lit(n).cast("long").alias("n"))
    items = F.explode(F.array(item(F.col("file_id"), no_version, 1), item(no_file, version, 0)))
    different = rows.select("table_name", "id", items.alias("i")).groupBy("table_name", "id", "i.file_id", "i.version").agg(F.sum("i.n").alias("n"))
    return (
        different.groupBy("table_name", "id")
        .agg(F.sum("n").alias("rows"), F.count("file_id").alias("files"), F.count("version").alias("versions"))
        .where(F.col("rows") >= 2)
    )


REPEATED_IDS_SQL = """
SELECT f.table_name, r.id, count(*) AS rows, count(DISTINCT r.file_id) AS files,
       count(DISTINCT {'dt': r.dt, 'label': r.label, 'note': r.note, 'event_ts': r.event_ts}) AS versions
FROM landing_rows r JOIN landing_files f USING (file_id)
WHERE r.id IS NOT NULL
GROUP BY f.table_name, r.id
HAVING count(*) >= 2
"""


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct landed row over all six columns, NULL equal to NULL.

    ``dropDuplicates`` is an aggregate, so copies collapse map-side before the shuffle even when
    one row is repeated very often.
    """
    return Landing(spark, folder).rows().select("id", "dt", "label", "note", "event_ts", "file_id").dropDuplicates()


DISTINCT_LANDED_ROWS_SQL = """
SELECT DISTINCT id, dt, label, note, event_ts, file_id FROM landing_rows
"""


def filter_eq_in_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows labelled exactly 'default' or 'Default' and without a note, with renamed columns."""
    rows = Landing(spark, folder).rows()
    kept = rows.where(F.col("label").isin("default", "Default") & F.col("note").isNull())
    return kept.select(
        F.col("id").alias("record_id"), F.col("label"), F.col("file_id").alias("source_file")
    )


DEFAULT_LABEL_ROWS_WITHOUT_NOTE_SQL = """
SELECT id AS record_id, label, file_id AS source_file FROM landing_rows
WHERE label IN ('default', 'Default') AND note IS NULL
"""


def first_landed_file(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest-landed file, file id breaking ties.

    ``orderBy`` then ``limit(1)`` plans as a take-ordered: each task keeps its own first row and
    only those meet, so no global sort of all files happens.
    """
    files = Landing(spark, folder).files()
    return (
        files.orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_id").asc())
        .limit(1)
        .select("file_id", "table_name", "path", "landed_at")
    )


EARLIEST_FILE_SQL = """
SELECT file_id, table_name, path, landed_at FROM landing_files
ORDER BY landed_at ASC NULLS LAST, file_id ASC LIMIT 1
"""


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths delivered more than once, with their file ids and arrival span.

    The list of file ids is the report itself; its length is the number of deliveries of one path.
    """
    files = Landing(spark, folder).files()
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )


PATHS_DELIVERED_TWICE_SQL = """
SELECT path, count(*) AS copies, list(file_id ORDER BY file_id) AS file_ids,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landing_files GROUP BY path HAVING count(*) >= 2
"""


def normalize_dt(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw partition text with its leniently parsed date and its row count.

    Rows are counted per raw text first, so parsing runs once per distinct text.
    """
    counts = Landing(spark, folder).rows().groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.col("dt").alias("dt_raw"), lenient_day("dt").alias("dt_date"), "rows")


PARSED_DT_FORMS_SQL = """
WITH c AS (SELECT dt, count(*) AS rows FROM landing_rows GROUP BY dt),
t AS (SELECT dt, rows, trim(dt, ' ') AS s FROM c)
SELECT dt AS dt_raw,
       CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d')::DATE
       END AS dt_date,
       rows
FROM t
"""


def label_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw label with its canonical form and row count.

    The canonical form (trim, Unicode NFC, lower case) needs Python's Unicode tables; it runs as an
    Arrow-batched pandas UDF after the rows have been reduced to distinct labels.
    """
    counts = Landing(spark, folder).rows().groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col("label").alias("label_raw"), canonical_label(F.col("label")).alias("label_norm"), "rows"
    )


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table, its largest raw partition and that partition's share of the rows.

    Ties go to NULL first, then the smallest text; the winner is found with one ``min(struct)``
    aggregate over the per-partition counts rather than a window.
    """
    counts = Landing(spark, folder).counts_with_table()
    per_dt = counts.groupBy("table_name", "dt").agg(F.sum("n").alias("c"))
    ranked = per_dt.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("c").alias("rows"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("dt").isNotNull().alias("has_dt"), F.col("dt"))).alias("top"),
    )
    return ranked.select(
        "table_name",
        "partitions",
        "rows",
        F.col("top.dt").alias("top_dt"),
        (-F.col("top.neg")).alias("top_rows"),
        ((-F.col("top.neg")) / F.col("rows")).alias("top_share"),
    )


LARGEST_RAW_PARTITION_SQL = """
WITH g AS (
  SELECT f.table_name, r.dt, count(*) AS c
  FROM landing_rows r JOIN landing_files f USING (file_id) GROUP BY f.table_name, r.dt),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY c DESC, dt ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY table_name) AS partitions,
             sum(c) OVER (PARTITION BY table_name) AS rows FROM g)
SELECT table_name, partitions, rows::BIGINT AS rows, dt AS top_dt, c AS top_rows, c / rows AS top_share
FROM r WHERE rn = 1
"""


CANONICAL_LABELS_SQL = """
SELECT label AS label_raw,
       nullif(lower(nfc_normalize(trim(label, chr(32) || chr(9) || chr(10)))), '') AS label_norm,
       count(*) AS rows
FROM landing_rows GROUP BY label
"""


def landing_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table and landing day: files, bytes, manifest rows (NULL counts left out of the
    sum, and counted), and rows actually landed — the daily intake a capacity plan starts from.

    Landed rows are counted per file before they meet the file table.
    """
    landing = Landing(spark, folder)
    per_file = landing.rows().groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = landing.files().join(per_file, "file_id", "left")
    return files.groupBy("table_name", F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum("declared_rows").alias("declared_rows"),
        F.count_if(F.col("declared_rows").isNull()).alias("files_without_count"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("landed_rows"),
    )


DAILY_INTAKE_SQL = """
WITH n AS (SELECT file_id, count(*) AS n FROM landing_rows GROUP BY file_id)
SELECT f.table_name, f.landed_at::DATE AS landing_day, count(*) AS files, sum(f.size_bytes) AS bytes,
       sum(f.declared_rows) AS declared_rows, count(*) FILTER (WHERE f.declared_rows IS NULL) AS files_without_count,
       coalesce(sum(n.n), 0)::BIGINT AS landed_rows
FROM landing_files f LEFT JOIN n USING (file_id)
GROUP BY f.table_name, f.landed_at::DATE
"""


def file_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table and reader format: files and the declared spellings they arrived under.

    Declared formats are free text (``PARQUET``, ``json.gz``); each maps to the reader that loads it,
    or to NULL when no reader accepts it. The spelling list per group is bounded by the handful of
    spellings in use.
    """
    files = Landing(spark, folder).files()
    spelled = F.lower(F.trim(F.col("file_format")))
    reader = F.coalesce(*[F.when(spelled == k, F.lit(v)) for k, v in FORMATS.items()])
    return files.groupBy("table_name", reader.alias("reader_format")).agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_set("file_format")).alias("spellings"),
    )


FORMATS_PER_TABLE_SQL = """
SELECT table_name,
       CASE lower(trim(file_format)) WHEN 'parquet' THEN 'parquet' WHEN 'json' THEN 'json' WHEN 'json.gz' THEN 'json'
            WHEN 'jsonl' THEN 'json' WHEN 'csv' THEN 'csv' WHEN 'csv.gz' THEN 'csv' END AS reader_format,
       count(*) AS files, list_sort(list_distinct(list(file_format))) AS spellings
FROM landing_files GROUP BY 1, 2
"""
