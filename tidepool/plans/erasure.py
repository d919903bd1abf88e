"""Erasing all that is stored of deleted records, as a deletion request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.states import DELETE_OP
from tidepool.operators.catalog import drop_table, read_table
from tidepool.operators.parallel import run_all
from tidepool.operators.rewrite import delete_matching
from tidepool.plans.changes import CHANGE_WINNERS_SQL_BODY, valid_changes, winning_changes
from tidepool.plans.common import store
from tidepool.plans.ingest import INGEST_BATCH, QUARANTINE, ingest
from tidepool.sources import Landing

DELETED = "bronze.deleted_records"


def erase(spark: SparkSession, name: str, keys: DataFrame) -> tuple[int, int, int]:
    """Erase the rows of table ``name`` whose ``id`` is in ``keys``; return their different ids and their
    number, and how many rows are left."""
    gone = read_table(spark, name).join(keys, "id", "left_semi").agg(F.count_distinct("id"), F.count("*")).first()
    delete_matching(spark, name, keys)
    return gone[0], gone[1], read_table(spark, name).count()


def erase_deleted(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Erase the records in ``bronze.deleted_records`` from their ``tables``, whatever the age of a row, and
    from the quarantine every row with an id of theirs, as its table may be written wrongly."""
    deleted = read_table(spark, DELETED)
    places = {name: (name, deleted.where(F.col("table_name") == name).select("id").distinct()) for name in tables}
    places["quarantine"] = (QUARANTINE, deleted.select("id").distinct())
    counts = run_all([lambda place=place: erase(spark, *place) for place in places.values()])
    return spark.createDataFrame(
        [(label, *n) for label, n in zip(places, counts)], "table_name string, erased_ids bigint, erased_rows bigint, kept_rows bigint")


def erase_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tables, then erase the records whose last change is a delete."""
    landing = Landing(spark, folder)
    specs = ingest(spark, folder)
    drop_table(spark, INGEST_BATCH)  # holds a copy of every row
    deleted = winning_changes(valid_changes(landing)).where(F.col("op") == DELETE_OP)
    store(deleted.select("table_name", "id"), DELETED, (("table_name", "STRING"), ("id", "BIGINT")))
    return erase_deleted(spark, [spec.name for spec in specs])


ERASED_ROWS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) = 1 AS first FROM landing_files),
r AS (SELECT CASE WHEN d.table_name IS NULL THEN 'quarantine' ELSE d.table_name END AS table_name, r.id
      FROM landing_rows r LEFT JOIN f USING (file_id) LEFT JOIN table_defs d ON d.table_name = f.table_name
      WHERE d.table_name IS NULL OR f.first)
""" + CHANGE_WINNERS_SQL_BODY + """
, g AS (SELECT table_name, id FROM w WHERE op = 'delete' UNION SELECT 'quarantine', id FROM w WHERE op = 'delete'),
n AS (SELECT r.table_name, count(DISTINCT g.id) AS ids, count(g.id) AS gone, count(*) - count(g.id) AS kept
      FROM r LEFT JOIN g ON g.table_name = r.table_name AND g.id = r.id GROUP BY r.table_name)
SELECT t.table_name, coalesce(ids, 0) AS erased_ids, coalesce(gone, 0) AS erased_rows, coalesce(kept, 0) AS kept_rows
FROM (SELECT table_name FROM table_defs UNION ALL SELECT 'quarantine') t LEFT JOIN n USING (table_name)
"""
