"""Checking the tables that load runs filled against a copy rebuilt from the landed files."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import TableSpec, drop_table, read_table, specs_from_rows
from tidepool.operators.compare import compare_groups, count_differences
from tidepool.plans.common import ensure_namespace
from tidepool.plans.ingest import first_deliveries, load_tables, loadable_rows, rows_of_tables, stage_by_table
from tidepool.session import lakehouse_root
from tidepool.sources import Landing

COLUMNS = ("id", "dt", "label", "note")


def _load_copies(rows: DataFrame, specs: list[TableSpec], namespaces: tuple[str, ...]) -> dict[str, list[TableSpec]]:
    """Load ``rows`` into copies of the tables ``specs`` in namespaces of their own. A row goes to each one whose
    column of that name is true, and is staged once for all."""
    spark, copies = rows.sparkSession, {}
    staged = stage_by_table(rows)
    try:
        for namespace in namespaces:
            copies[namespace] = [replace(s, name=f"{namespace}.{s.name.replace('.', '__')}", location=None) for s in specs]
            ensure_namespace(spark, namespace)
            place = F.concat(F.lit(f"{namespace}."), F.replace("table_name", F.lit("."), F.lit("__")))
            load_tables(read_table(spark, staged).where(namespace).withColumn("table_name", place), copies[namespace])
    finally:
        drop_table(spark, staged)
    return copies


def compare_rebuilt_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store what load runs delivered and what the landed files hold, and count for each table and day what
    is missing or too much. Rows are compared only in partitions whose fingerprints differ."""
    landing = Landing(spark, folder)
    specs = specs_from_rows(landing.defs().collect(), lakehouse_root(spark))
    first = first_deliveries(landing).select("file_id", F.lit(True).alias("rebuilt"))
    files = landing.files().join(F.broadcast(landing.defs().select("table_name", "column_names")), "table_name")
    files = files.join(first, "file_id", "left").withColumn("live", F.col("run_id").isNotNull()).where("live OR rebuilt")
    rows = loadable_rows(landing, files, ("live", "rebuilt"))
    copies = _load_copies(rows.select("table_name", *COLUMNS, "live", "rebuilt"), specs, ("live", "rebuilt"))

    def rows_of(side: str, i: int) -> DataFrame:
        return rows_of_tables(spark, [copies[side][i]], [c for c, _ in specs[i].columns if c in COLUMNS])

    groups = reduce(DataFrame.unionByName, [
        compare_groups(rows_of("live", i), rows_of("rebuilt", i), ["dt"]).withColumn("table_name", F.lit(s.name))
        for i, s in enumerate(specs)])
    different: dict[str, list] = {}
    for row in groups.where("NOT same").select("table_name", "dt").collect():  # as many as tables have partitions
        different.setdefault(row.table_name, []).append(row)
    found = spark.createDataFrame([], "table_name string, dt string, missing bigint, extra bigint")
    for i, s in enumerate(specs):
        if s.name in different:
            counts = count_differences(rows_of("live", i), rows_of("rebuilt", i), ["dt"], different[s.name])
            found = found.unionByName(counts.withColumn("table_name", F.lit(s.name)))
    same_place = (F.col("g.table_name") == F.col("f.table_name")) & F.col("g.dt").eqNullSafe(F.col("f.dt"))
    count = lambda c: F.coalesce(F.col(f"f.{c}"), F.lit(0)).cast("long").alias(c)
    return groups.alias("g").join(found.alias("f"), same_place, "left").select(
        "g.table_name", "g.dt", F.col("left_rows").alias("live_rows"), F.col("right_rows").alias("rebuilt_rows"),
        count("missing"), count("extra"), "same")


# Live rows come from files of any load run, rebuilt ones from the first delivery of each path.
LIVE_AGAINST_REBUILT_SQL = """
WITH f AS (SELECT f.*, d.column_names, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) = 1 AS first
           FROM landing_files f LEFT JOIN table_defs d USING (table_name)),
n AS (SELECT f.table_name, r.dt, r.id, r.label, CASE WHEN list_contains(f.column_names, 'note') THEN r.note END AS note,
             count(*) FILTER (WHERE f.run_id IS NOT NULL) AS live, count(*) FILTER (WHERE f.first) AS rebuilt
      FROM landing_rows r JOIN f USING (file_id) WHERE f.column_names IS NOT NULL AND (f.first OR f.run_id IS NOT NULL)
      GROUP BY ALL)
SELECT table_name, dt, sum(live)::BIGINT AS live_rows, sum(rebuilt)::BIGINT AS rebuilt_rows,
       sum(greatest(rebuilt - live, 0))::BIGINT AS missing, sum(greatest(live - rebuilt, 0))::BIGINT AS extra,
       bool_and(live = rebuilt) AS same
FROM n GROUP BY table_name, dt
"""
