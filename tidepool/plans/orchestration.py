"""Jobs over the orchestrator's task log: final task states, run outcomes, durations and retries,
and how load runs relate to the files they picked up.

The log is exported at least once: rows equal in ``(run_id, task_id, try_number)`` are copies.
Aggregates that are insensitive to copies (max, min, distinct counts) read the log as is; counts
of tries deduplicate first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_state
from tidepool.functions.days import seconds_between
from tidepool.functions.states import FAILED_STATES
from tidepool.sources import Landing

CHECK_TASK = "check_row_count"
SUBMIT_TASK = "submit_spark_job"


def final_task_states(runs: DataFrame) -> DataFrame:
    """Per ``(run_id, task_id)``: number of tries, the last try and its cleaned state and times."""
    last = F.max(F.struct("try_number", "state", "started_at", "ended_at")).alias("last")
    per_task = runs.groupBy("run_id", "task_id").agg(
        F.count_distinct("try_number").cast("int").alias("tries"), last
    )
    return per_task.select(
        "run_id",
        "task_id",
        "tries",
        F.col("last.try_number").cast("int").alias("final_try"),
        clean_state(F.col("last.state")).alias("final_state"),
        F.col("last.started_at").alias("started_at"),
        F.col("last.ended_at").alias("ended_at"),
    )


def latest_task_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each task's final try and state in every DAG run."""
    return final_task_states(Landing(spark, folder).runs())


FINAL_TRY_PER_TASK_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY try_number DESC) AS rn,
             count(DISTINCT try_number) OVER (PARTITION BY run_id, task_id) AS tries FROM d)
SELECT run_id, task_id, tries::INT AS tries, try_number::INT AS final_try, lower(trim(state)) AS final_state,
       started_at, ended_at
FROM r WHERE rn = 1
"""


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each DAG run classified as success, failed or incomplete from its tasks' final states."""
    runs = Landing(spark, folder).runs()
    tasks = final_task_states(runs)
    per_run_times = runs.groupBy("run_id").agg(
        F.min("dag_id").alias("dag_id"),
        F.min("table_name").alias("table_name"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    per_run_states = tasks.groupBy("run_id").agg(
        F.max((F.col("task_id") == CHECK_TASK) & (F.col("final_state") == "success")).alias("checked"),
        F.max(F.col("final_state").isin(*FAILED_STATES)).alias("failed"),
    )
    outcome = (
        F.when(F.coalesce(F.col("checked"), F.lit(False)), "success")
        .when(F.coalesce(F.col("failed"), F.lit(False)), "failed")
        .otherwise("incomplete")
    )
    return (
        per_run_times.join(per_run_states, "run_id")
        .withColumn("outcome", outcome)
        .select(
            "run_id",
            "dag_id",
            "table_name",
            "outcome",
            "started_at",
            F.when(F.col("outcome") != "incomplete", F.col("ended_at")).alias("ended_at"),
        )
    )


RUN_OUTCOME_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_runs),
f AS (SELECT run_id, task_id, lower(trim(arg_max(state, try_number))) AS st FROM d GROUP BY run_id, task_id),
s AS (SELECT run_id,
             bool_or(task_id = 'check_row_count' AND st IS NOT DISTINCT FROM 'success') AS checked,
             bool_or(st IN ('failed', 'upstream_failed', 'killed')) AS failed
      FROM f GROUP BY run_id),
t AS (SELECT run_id, min(dag_id) AS dag_id, min(table_name) AS table_name,
             min(started_at) AS started_at, max(ended_at) AS ended_at FROM d GROUP BY run_id)
SELECT t.run_id, t.dag_id, t.table_name,
       CASE WHEN s.checked THEN 'success' WHEN s.failed THEN 'failed' ELSE 'incomplete' END AS outcome,
       t.started_at,
       CASE WHEN s.checked OR s.failed THEN t.ended_at END AS ended_at
FROM t JOIN s USING (run_id)
"""


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics of finished task tries per DAG and task, with failure counts."""
    runs = Landing(spark, folder).runs()
    # Copies are identical in every column, so a full-row distinct removes them with a hash
    # aggregate (a subset key would need a sort-based aggregate to keep the other columns).
    tries = (
        runs.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
        .select("run_id", "task_id", "try_number", "dag_id", "state", "started_at", "ended_at")
        .distinct()
    )
    secs = seconds_between("started_at", "ended_at")
    return tries.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.avg(secs).alias("mean_s"),
        F.min(secs).alias("min_s"),
        F.max(secs).alias("max_s"),
        F.count_if(clean_state("state") == "failed").alias("failed_tries"),
    )


TRY_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
s AS (SELECT *, epoch_us(ended_at) / 1e6 - epoch_us(started_at) / 1e6 AS secs FROM d)
SELECT dag_id, task_id, count(*) AS tries, avg(secs) AS mean_s, min(secs) AS min_s, max(secs) AS max_s,
       count(*) FILTER (WHERE lower(trim(state)) = 'failed') AS failed_tries
FROM s GROUP BY dag_id, task_id
"""


def retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG and day: runs, runs that needed a retry, and their share."""
    runs = Landing(spark, folder).runs()
    per_run = runs.groupBy("run_id").agg(
        F.min("dag_id").alias("dag_id"),
        F.to_date(F.min("started_at")).alias("day"),
        (F.max("try_number") > 1).alias("retried"),
    )
    return (
        per_run.where(F.col("day").isNotNull())
        .groupBy("dag_id", "day")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if("retried").alias("retried_runs"))
        .withColumn("retry_share", F.col("retried_runs") / F.col("runs"))
    )


RETRIED_RUNS_PER_DAY_SQL = """
WITH r AS (SELECT run_id, min(dag_id) AS dag_id, min(started_at)::DATE AS day, max(try_number) > 1 AS retried
           FROM load_runs GROUP BY run_id)
SELECT dag_id, day, count(*) AS runs, count(*) FILTER (WHERE retried) AS retried_runs,
       count(*) FILTER (WHERE retried) / count(*) AS retry_share
FROM r WHERE day IS NOT NULL GROUP BY dag_id, day
"""


def run_success(runs: DataFrame) -> DataFrame:
    """Per run: its table and whether the last try of its row-count check succeeded."""
    check = F.max(F.when(F.col("task_id") == CHECK_TASK, F.struct("try_number", "state"))).alias("check")
    per_run = runs.groupBy("run_id").agg(F.min("table_name").alias("table_name"), check)
    ok = F.coalesce(clean_state(F.col("check.state")) == "success", F.lit(False))
    return per_run.select("run_id", "table_name", ok.alias("succeeded"))


def rows_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: files it picked up, their landed rows and whether the run succeeded."""
    landing = Landing(spark, folder)
    per_file = landing.rows().groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    per_run_files = (
        landing.files()
        .where(F.col("run_id").isNotNull())
        .select("file_id", "run_id")
        .join(per_file, "file_id", "left")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("files"), F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("rows"))
    )
    return (
        run_success(landing.runs())
        .join(per_run_files, "run_id", "left")
        .select(
            "run_id",
            "table_name",
            F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "succeeded",
        )
    )


RUN_SUCCESS_SQL_BODY = """
WITH ok AS (
  SELECT run_id, min(table_name) AS table_name,
         coalesce(lower(trim(arg_max(state, try_number) FILTER (WHERE task_id = 'check_row_count'))) = 'success', false)
           AS succeeded
  FROM load_runs GROUP BY run_id)
"""

FILES_AND_ROWS_PER_RUN_SQL = RUN_SUCCESS_SQL_BODY + """
, n AS (SELECT file_id, count(*) AS n FROM landing_rows GROUP BY file_id),
fr AS (SELECT f.run_id, count(*) AS files, coalesce(sum(n.n), 0) AS rows
       FROM landing_files f LEFT JOIN n USING (file_id) WHERE f.run_id IS NOT NULL GROUP BY f.run_id)
SELECT ok.run_id, ok.table_name, coalesce(fr.files, 0)::BIGINT AS files, coalesce(fr.rows, 0)::BIGINT AS rows,
       ok.succeeded
FROM ok LEFT JOIN fr USING (run_id)
"""


def files_never_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that no successful load run picked up."""
    landing = Landing(spark, folder)
    good = run_success(landing.runs()).where("succeeded").select("run_id")
    files = landing.files()
    return (
        files.join(good, "run_id", "left_anti")
        .select("file_id", "table_name", "path", "landed_at", "run_id")
    )


FILES_WITHOUT_SUCCESSFUL_RUN_SQL = RUN_SUCCESS_SQL_BODY + """
SELECT f.file_id, f.table_name, f.path, f.landed_at, f.run_id
FROM landing_files f
WHERE f.run_id IS NULL OR f.run_id NOT IN (SELECT run_id FROM ok WHERE succeeded)
"""

# Width of the time buckets of the interval join, in hours.
INTERVAL_BUCKET_HOURS = 1
_EPOCH = dt.datetime(1970, 1, 1)


def files_landed_during_run(spark: SparkSession, folder: str, bucket_hours: int = INTERVAL_BUCKET_HOURS) -> DataFrame:
    """Each landed file paired with the submit tries of its table that were running when it landed.

    A plain join on table name would pair every file with every try of its table before filtering.
    Instead each try is expanded to the hour buckets its interval touches and each file falls in
    exactly one bucket, so the equi-join on ``(table_name, bucket)`` only meets candidates that
    share an hour, and every matching pair is produced once.
    """
    landing = Landing(spark, folder)
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")

    def bucket(ts):
        return F.floor(F.timestamp_diff("HOUR", epoch, ts) / F.lit(bucket_hours))

    tries = (
        landing.runs()
        .where(
            (F.col("task_id") == SUBMIT_TASK) & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        )
        .select("run_id", "try_number", "table_name", "started_at", "ended_at")
        .distinct()
        .where(F.col("started_at") <= F.col("ended_at"))
        .withColumn("bucket", F.explode(F.sequence(bucket(F.col("started_at")), bucket(F.col("ended_at")))))
    )
    files = landing.files().select("file_id", "table_name", "landed_at").withColumn("bucket", bucket(F.col("landed_at")))
    pairs = files.join(tries, ["table_name", "bucket"]).where(
        (F.col("started_at") <= F.col("landed_at")) & (F.col("landed_at") <= F.col("ended_at"))
    )
    return pairs.select(
        "file_id", "run_id", F.col("try_number").cast("int").alias("try_number"), "landed_at", "started_at", "ended_at"
    )


FILES_DURING_SUBMIT_TRIES_SQL = """
WITH t AS (SELECT DISTINCT run_id, try_number, table_name, started_at, ended_at FROM load_runs
           WHERE task_id = 'submit_spark_job' AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT f.file_id, t.run_id, t.try_number::INT AS try_number, f.landed_at, t.started_at, t.ended_at
FROM landing_files f JOIN t ON f.table_name = t.table_name
 AND t.started_at <= f.landed_at AND f.landed_at <= t.ended_at
"""
