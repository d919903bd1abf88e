"""Change-feed jobs: newest landed version per record, applying the feed (with and without
deletes), point-in-time state and version history.

The feed is delivered at least once (copies share a ``change_id``) and partly out of time order;
``change_id`` is the log position and always decides. Winners per record are picked with one
``max(struct(change_id, ...))`` aggregate, which combines map-side, so a record changed very often
never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_op, lenient_day
from tidepool.functions.states import DELETE_OP, UPSERT_OPS
from tidepool.functions.text import canonical_label
from tidepool.operators.aggregates import latest_by, next_in_order
from tidepool.operators.catalog import read_table
from tidepool.operators.rewrite import merge_rows as merge_into
from tidepool.plans.common import ensure_namespace, store
from tidepool.sources import Landing

RECORD_COLUMNS = (
    ("table_name", "STRING"),
    ("id", "BIGINT"),
    ("dt", "STRING"),
    ("label", "STRING"),
    ("note", "STRING"),
    ("event_ts", "TIMESTAMP_NTZ"),
)
RECORD_NAMES = [c for c, _ in RECORD_COLUMNS]
# Point in time of the state reconstruction.
STATE_AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0)


def latest_records(landing: Landing) -> DataFrame:
    """Per ``(table_name, id)`` the newest landed version.

    Order: greatest event time, then later landing of its file, greater file id, greater label,
    greater note (NULL lowest in each; text by code point). Rows of unknown files and NULL ids are
    dropped.
    """
    rows = landing.rows_with_table("inner").where(F.col("id").isNotNull())
    win = latest_by(
        rows,
        ["table_name", "id"],
        ["event_ts", "landed_at", "file_id", "label", "note", "dt"],
        ["dt", "label", "note", "event_ts"],
    )
    return win.select(*RECORD_NAMES)


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed version of each record per target table."""
    return latest_records(Landing(spark, folder))


LATEST_RECORD_SQL_BODY = """
WITH lr AS (
  SELECT table_name, id, dt, label, note, event_ts FROM (
    SELECT f.table_name, r.*, row_number() OVER (
      PARTITION BY f.table_name, r.id
      ORDER BY r.event_ts DESC NULLS LAST, f.landed_at DESC NULLS LAST, r.file_id DESC NULLS LAST,
               r.label DESC NULLS LAST, r.note DESC NULLS LAST, r.dt DESC NULLS LAST) AS rn
    FROM landing_rows r JOIN landing_files f USING (file_id) WHERE r.id IS NOT NULL) WHERE rn = 1)
"""

LATEST_RECORD_SQL = LATEST_RECORD_SQL_BODY + "SELECT * FROM lr"


def valid_changes(landing: Landing, ops: tuple[str, ...] = (*UPSERT_OPS, DELETE_OP)) -> DataFrame:
    """Changes with an id and a known operation (trimmed, lower-cased) among ``ops``."""
    changes = landing.changes().withColumn("op", clean_op("op"))
    return changes.where(F.col("id").isNotNull() & F.col("op").isin(*ops))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per record, the change with the greatest ``change_id``."""
    return latest_by(changes, ["table_name", "id"], ["change_id"], ["op", "dt", "label", "note", "changed_at"])


def apply_changes(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Final state: a winning delete removes the record, any other winner sets dt, label and note
    (NULLs included) and keeps the target's event time; records without changes stay."""
    w = winners.select(
        "table_name", "id", F.col("op").alias("_op"), F.col("dt").alias("_dt"),
        F.col("label").alias("_label"), F.col("note").alias("_note"), F.lit(True).alias("_changed"),
    )
    joined = target.join(w, ["table_name", "id"], "full")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return joined.where(~changed | (F.col("_op") != DELETE_OP)).select(
        "table_name",
        "id",
        F.when(changed, F.col("_dt")).otherwise(F.col("dt")).alias("dt"),
        F.when(changed, F.col("_label")).otherwise(F.col("label")).alias("label"),
        F.when(changed, F.col("_note")).otherwise(F.col("note")).alias("note"),
        F.col("event_ts"),
    )


def apply_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every valid change in log order to the newest landed records; write and return the table."""
    landing = Landing(spark, folder)
    result = apply_changes(latest_records(landing), winning_changes(valid_changes(landing)))
    return store(result, "bronze.current_records", RECORD_COLUMNS, ["table_name"]).select(*RECORD_NAMES)


CHANGE_WINNERS_SQL_BODY = """
, vc AS (SELECT change_id, table_name, id, lower(trim(op)) AS op, changed_at, dt, label, note
         FROM (SELECT DISTINCT * FROM row_changes)
         WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) AS rn
                     FROM vc) WHERE rn = 1)
"""

APPLIED_FEED_SQL = LATEST_RECORD_SQL_BODY + CHANGE_WINNERS_SQL_BODY + """
SELECT coalesce(w.table_name, lr.table_name) AS table_name, coalesce(w.id, lr.id) AS id,
       CASE WHEN w.id IS NOT NULL THEN w.dt ELSE lr.dt END AS dt,
       CASE WHEN w.id IS NOT NULL THEN w.label ELSE lr.label END AS label,
       CASE WHEN w.id IS NOT NULL THEN w.note ELSE lr.note END AS note,
       lr.event_ts
FROM lr FULL JOIN w ON lr.table_name = w.table_name AND lr.id = w.id
WHERE w.id IS NULL OR w.op <> 'delete'
"""


def build_curated_records(spark: SparkSession, folder: str) -> DataFrame:
    """The table for analysts: the current state of every record with a real date and a canonical label,
    partitioned by day. A record whose day or label can't be told has NULL there."""
    state = apply_change_feed(spark, folder)
    curated = state.select(
        "table_name", "id", lenient_day("dt").alias("day"), canonical_label(F.col("label")).alias("label"), "note", "event_ts"
    )
    columns = [("day", "DATE") if c == "dt" else (c, t) for c, t in RECORD_COLUMNS]
    return store(curated, "bronze.curated_records", columns, ["day"])


CURATED_RECORDS_SQL = f"""
SELECT table_name, id,
       CASE WHEN regexp_full_match(trim(dt, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(dt, ' '), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(trim(dt, ' '), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(trim(dt, ' '), '%Y/%m/%d')::DATE
       END AS day,
       nullif(lower(nfc_normalize(trim(label, chr(32) || chr(9) || chr(10)))), '') AS label, note, event_ts
FROM ({APPLIED_FEED_SQL})
"""


def merge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest after-image per record (deletes not applied) into the deduplicated records.

    The newest landed records are stored as ``bronze.latest_records``; the winning upserts are then
    merged into that table by ``(table_name, id)`` and the merged table is returned.
    """
    landing = Landing(spark, folder)
    ensure_namespace(spark, "bronze")
    # Soon read again and replaced, so the rows aren't moved to be written in few files.
    store(latest_records(landing), "bronze.latest_records", RECORD_COLUMNS, ["table_name"], gather=False)
    source = winning_changes(valid_changes(landing, UPSERT_OPS)).select("table_name", "id", "dt", "label", "note")
    merge_into(spark, "bronze.latest_records", source, ["table_name", "id"], ["dt", "label", "note"])
    return read_table(spark, "bronze.latest_records").select(*RECORD_NAMES)


MERGED_UPSERTS_SQL = LATEST_RECORD_SQL_BODY + """
, vc AS (SELECT change_id, table_name, id, dt, label, note FROM (SELECT DISTINCT * FROM row_changes)
         WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'upsert')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) AS rn
                     FROM vc) WHERE rn = 1)
SELECT coalesce(w.table_name, lr.table_name) AS table_name, coalesce(w.id, lr.id) AS id,
       CASE WHEN w.id IS NOT NULL THEN w.dt ELSE lr.dt END AS dt,
       CASE WHEN w.id IS NOT NULL THEN w.label ELSE lr.label END AS label,
       CASE WHEN w.id IS NOT NULL THEN w.note ELSE lr.note END AS note,
       lr.event_ts
FROM lr FULL JOIN w ON lr.table_name = w.table_name AND lr.id = w.id
"""


def state_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = STATE_AS_OF) -> DataFrame:
    """Each changed record's state at ``as_of`` from the change feed alone; deleted records are absent."""
    changes = valid_changes(Landing(spark, folder)).where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    winners = winning_changes(changes)
    return winners.where(F.col("op") != DELETE_OP).select("table_name", "id", "dt", "label", "note")


STATE_AT_CUTOFF_SQL = """
WITH vc AS (SELECT change_id, table_name, id, lower(trim(op)) AS op, dt, label, note
            FROM (SELECT DISTINCT * FROM row_changes)
            WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')
              AND changed_at <= TIMESTAMP '2026-02-15 00:00:00'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) AS rn
                     FROM vc) WHERE rn = 1)
SELECT table_name, id, dt, label, note FROM w WHERE op <> 'delete'
"""


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals per record, one row per version opened by a non-delete change.

    A version is valid from its change time until the next valid change of the same record (any
    operation). Copies of a change are removed first (an aggregate that combines map-side); the
    successor of each change is then found by range partitioning, so a record changed very often is
    spread over many tasks instead of sorted in one.
    """
    changes = valid_changes(Landing(spark, folder)).dropDuplicates(["change_id"])
    versions = next_in_order(changes, ["table_name", "id"], ["change_id"], ["changed_at"]).withColumnRenamed(
        "next_changed_at", "valid_to"
    )
    return versions.where(F.col("op") != DELETE_OP).select(
        "table_name",
        "id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "dt",
        "label",
        "note",
        F.col("valid_to").isNull().alias("is_current"),
    )


VERSION_INTERVALS_SQL = """
WITH vc AS (SELECT change_id, table_name, id, lower(trim(op)) AS op, changed_at, dt, label, note
            FROM (SELECT DISTINCT * FROM row_changes)
            WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete')),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY table_name, id ORDER BY change_id) AS valid_to FROM vc)
SELECT table_name, id, change_id, changed_at AS valid_from, valid_to, dt, label, note, valid_to IS NULL AS is_current
FROM v WHERE op <> 'delete'
"""


def expect_labels_of_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Check per table whether the newest landed records hold the labels that the change feed last gave
    them. Records that the feed deletes last aren't looked at; a record that never landed fails."""
    landing = Landing(spark, folder)
    asked = winning_changes(valid_changes(landing)).where(F.col("op") != DELETE_OP)
    asked = asked.select("table_name", "id", F.col("label").alias("asked"))
    stored = latest_records(landing).select("table_name", "id", "label", F.lit(True).alias("stored"))
    holds = F.col("stored") & F.col("label").eqNullSafe(F.col("asked"))
    counts = asked.join(stored, ["table_name", "id"], "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(holds).alias("actual"))
    return counts.select(
        F.concat(F.lit("label:"), "table_name").alias("check"), "expected", "actual",
        (F.col("actual") == F.col("expected")).alias("passed"))


LABELS_OF_FEED_SQL = LATEST_RECORD_SQL_BODY + """,
w AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) AS rn
  FROM row_changes WHERE id IS NOT NULL AND lower(trim(op)) IN ('insert', 'update', 'upsert', 'delete'))
  WHERE rn = 1 AND lower(trim(op)) <> 'delete')
SELECT 'label:' || w.table_name AS "check", count(*) AS expected,
       count(*) FILTER (WHERE lr.id IS NOT NULL AND lr.label IS NOT DISTINCT FROM w.label) AS actual,
       actual = expected AS passed
FROM w LEFT JOIN lr ON lr.table_name = w.table_name AND lr.id = w.id GROUP BY w.table_name
"""
