"""Following a current record back to the change, file and load run that it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.states import DELETE_OP
from tidepool.plans.changes import CHANGE_WINNERS_SQL_BODY, valid_changes
from tidepool.plans.orchestration import RUN_SUCCESS_SQL_BODY, run_success
from tidepool.sources import Landing

KEY = ["table_name", "id"]


def trace_record_origin(spark: SparkSession, folder: str) -> DataFrame:
    """For each current record what decided on it, and the file that brought its newest landed version, with
    the load run of that file. Rows and changes are added up before they are joined.

    Of versions with the same time and file any will do, as only their file is told; so rows come without
    their texts."""
    landing = Landing(spark, folder)
    order = [F.col(c) for c in ("event_ts", "landed_at", "file_id")]
    rows = landing.rows_with_table("inner").where("id IS NOT NULL")
    landed = rows.groupBy(*KEY).agg(
        F.max(F.struct(*order, "path", "run_id")).alias("newest"), F.count("*").alias("landed_rows"))
    distinct = valid_changes(landing).groupBy(*KEY, "change_id").agg(F.max("op").alias("op"))
    changed = distinct.groupBy(*KEY).agg(F.max(F.struct("change_id", "op")).alias("winner"), F.count("*").alias("changes"))
    records = landed.join(changed, KEY, "full").where(F.coalesce(F.col("winner.op") != DELETE_OP, F.lit(True)))
    runs = run_success(landing.runs()).select("run_id", "succeeded")
    found = records.select(
        *KEY, F.when(F.col("winner").isNull(), "file").otherwise("change").alias("origin"), "winner.change_id",
        "newest.file_id", "newest.path", "newest.run_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("landed_rows", "changes")])
    succeeded = F.when(F.col("run_id").isNotNull(), F.coalesce("succeeded", F.lit(False)))
    return found.join(runs, "run_id", "left").select(
        *KEY, "origin", "change_id", "file_id", "path", "run_id", succeeded.alias("run_succeeded"), "landed_rows", "changes")


ORIGIN_OF_RECORDS_SQL = RUN_SUCCESS_SQL_BODY + """
, lr AS (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS landed_rows, row_number() OVER (
           PARTITION BY table_name, id
           ORDER BY event_ts DESC NULLS LAST, landed_at DESC NULLS LAST, file_id DESC NULLS LAST,
                    label DESC NULLS LAST, note DESC NULLS LAST, dt DESC NULLS LAST) AS place
         FROM landing_rows JOIN landing_files USING (file_id) WHERE id IS NOT NULL)
""" + CHANGE_WINNERS_SQL_BODY + """
, n AS (SELECT table_name, id, count(DISTINCT change_id) AS changes FROM vc GROUP BY ALL)
SELECT coalesce(w.table_name, lr.table_name) AS table_name, coalesce(w.id, lr.id) AS id,
       CASE WHEN w.id IS NULL THEN 'file' ELSE 'change' END AS origin, w.change_id, lr.file_id, lr.path, lr.run_id,
       CASE WHEN lr.run_id IS NOT NULL THEN coalesce(ok.succeeded, false) END AS run_succeeded,
       coalesce(lr.landed_rows, 0) AS landed_rows, coalesce(n.changes, 0) AS changes
FROM (FROM lr WHERE place = 1) lr FULL JOIN w ON lr.table_name = w.table_name AND lr.id = w.id
LEFT JOIN ok ON ok.run_id = lr.run_id LEFT JOIN n ON n.table_name = w.table_name AND n.id = w.id
WHERE w.id IS NULL OR w.op <> 'delete'
"""
