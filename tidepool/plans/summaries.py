"""Summaries of record ids by table and day, from which any period can be estimated.

A summary is a sketch of a few kilobytes at most, however many rows its day has. Sketches can be merged,
and an id that several of them saw counts once. So the summaries of late or repeated rows are simply
stored beside the earlier ones of the same day, and rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.operators.catalog import TableSpec, append, empty_table, read_table
from tidepool.plans.common import ensure_namespace
from tidepool.plans.daily import VALID_DAY_SQL, rows_by_valid_day
from tidepool.sources import Landing

ID_SUMMARIES = "bronze.id_summaries"
# 2 to this power counters a sketch: the estimate is off by 0.8% in the mean.
SKETCH_SIZE = 14


def reset_summaries(spark: SparkSession) -> None:
    ensure_namespace(spark, "bronze")
    empty_table(spark, TableSpec(ID_SUMMARIES, (("table_name", "STRING"), ("day", "DATE"), ("ids", "BINARY"))))


def add_to_summaries(rows: DataFrame) -> None:
    """Store a summary of ``rows`` (table_name, day, id) for each of their tables and days. Rows without id
    don't count; adding rows again changes no estimate."""
    sketches = rows.where("id IS NOT NULL").groupBy("table_name", "day").agg(F.hll_sketch_agg("id", F.lit(SKETCH_SIZE)).alias("ids"))
    append(sketches, ID_SUMMARIES)


def distinct_ids(spark: SparkSession, first_day, last_day) -> DataFrame:
    """Estimated distinct ids of each table from ``first_day`` to ``last_day``, both included."""
    period = read_table(spark, ID_SUMMARIES).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return period.groupBy("table_name").agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"))


def distinct_ids_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all landed rows, then estimate for each day the distinct ids of the 7 and 30 days up to it."""
    reset_summaries(spark)
    add_to_summaries(rows_by_valid_day(Landing(spark, folder)).select("table_name", "day", "id"))
    days = read_table(spark, ID_SUMMARIES).groupBy("table_name", "day").agg(F.hll_union_agg("ids").alias("ids"))
    number = F.unix_date("day")  # a table has as many summaries as days
    up_to = lambda n: Window.partitionBy("table_name").orderBy(number).rangeBetween(1 - n, 0)
    return days.select("table_name", "day", *[
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(up_to(n))).alias(f"approx_ids_{n}d") for n in (7, 30)])


# Exact counts, from which the estimates may differ by 5%.
EXACT_IDS_BY_PERIOD_SQL = f"""
WITH v AS (SELECT DISTINCT f.table_name, r.id, {VALID_DAY_SQL} AS day
           FROM landing_rows r JOIN landing_files f USING (file_id) WHERE r.id IS NOT NULL),
d AS (SELECT DISTINCT table_name, day FROM v WHERE day IS NOT NULL)
SELECT d.table_name, d.day, count(DISTINCT v.id) FILTER (WHERE v.day > d.day - 7) AS approx_ids_7d,
       count(DISTINCT v.id) AS approx_ids_30d
FROM d JOIN v ON v.table_name = d.table_name AND v.day <= d.day AND v.day > d.day - 30 GROUP BY d.table_name, d.day
"""
