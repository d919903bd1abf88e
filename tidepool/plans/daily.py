"""Daily statistics of landed rows per target table and valid data day, with rollups, running
totals, top labels, set comparisons, timeliness and approximate counts.

A *valid day* is a ``dt`` that is exactly ``yyyy-MM-dd`` and a real date; other rows and rows of
unknown files are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import canonical_label, clean_state, hours_between, path_real_day, strict_day
from tidepool.operators.aggregates import moving_sum, top_n_per_group
from tidepool.sources import Landing

VALID_DAY_SQL = """CASE WHEN regexp_full_match(r.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN try_strptime(r.dt, '%Y-%m-%d')::DATE END"""


def rows_by_valid_day(landing: Landing) -> DataFrame:
    """Landed rows of known files with a valid day, with the file's table name and landing time."""
    rows = landing.rows_with_table("inner").withColumn("day", strict_day("dt"))
    return rows.where(F.col("day").isNotNull())


def counts_by_valid_day(landing: Landing) -> DataFrame:
    """Like :func:`rows_by_valid_day`, but with rows counted per file and day as ``n`` before they meet
    the file table."""
    counts = landing.counts_with_table().withColumn("day", strict_day("dt"))
    return counts.where(F.col("day").isNotNull())


def daily_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table and valid day: rows, distinct ids and labels, NULL notes, event-time range."""
    rows = rows_by_valid_day(Landing(spark, folder))
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("label").alias("distinct_labels"),
        F.count_if(F.col("note").isNull()).alias("null_notes"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


DAILY_STATS_SQL = f"""
WITH v AS (SELECT r.*, f.table_name, {VALID_DAY_SQL} AS day
           FROM landing_rows r JOIN landing_files f USING (file_id))
SELECT table_name, day, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT label) AS distinct_labels, count(*) FILTER (WHERE note IS NULL) AS null_notes,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM v WHERE day IS NOT NULL GROUP BY table_name, day
"""


def rows_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed rows by namespace, table and month with subtotals and a grand total.

    ``level`` counts the rolled-up columns: 0 per month, 1 per table, 2 per namespace, 3 overall.
    The subtotals add up the counts of table and month, so raw rows aren't repeated for each level.
    """
    months = counts_by_valid_day(Landing(spark, folder)).groupBy(
        F.substring_index("table_name", ".", 1).alias("namespace"),
        "table_name",
        F.trunc("day", "month").alias("month"),
    ).agg(F.sum("n").alias("n"))
    # With no rows at all the grand total is 0, as a count would give.
    return months.rollup("namespace", "table_name", "month").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")
    ).select("level", "namespace", "table_name", "month", "rows")


ROLLUP_BY_NAMESPACE_TABLE_MONTH_SQL = f"""
WITH v AS (SELECT split_part(f.table_name, '.', 1) AS namespace, f.table_name,
                  date_trunc('month', {VALID_DAY_SQL})::DATE AS month
           FROM landing_rows r JOIN landing_files f USING (file_id)
           WHERE {VALID_DAY_SQL} IS NOT NULL)
SELECT (grouping(namespace) + grouping(table_name) + grouping(month))::INT AS level,
       namespace, table_name, month, count(*) AS rows
FROM v GROUP BY ROLLUP (namespace, table_name, month)
"""


def cumulative_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows per table over every calendar day of its span, with a running total and a
    trailing seven-day average (days before the first count as 0).

    Windows run over one row per table and day after aggregation, so their groups are calendars,
    not raw rows.
    """
    daily = counts_by_valid_day(Landing(spark, folder)).groupBy("table_name", "day").agg(F.sum("n").alias("rows"))
    spans = daily.groupBy("table_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select(
        "table_name", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    dense = calendar.join(daily, ["table_name", "day"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    )
    by_day = Window.partitionBy("table_name").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = by_day.rowsBetween(-6, Window.currentRow)
    return dense.select(
        "table_name",
        "day",
        "rows",
        F.sum("rows").over(running).cast("bigint").alias("running_rows"),
        (F.sum("rows").over(week) / F.lit(7.0)).alias("avg_7d"),
    )


RUNNING_DAILY_ROWS_SQL = f"""
WITH d AS (SELECT f.table_name, {VALID_DAY_SQL} AS day, count(*) AS rows
           FROM landing_rows r JOIN landing_files f USING (file_id)
           WHERE {VALID_DAY_SQL} IS NOT NULL GROUP BY 1, 2),
s AS (SELECT table_name, min(day) AS a, max(day) AS b FROM d GROUP BY table_name),
c AS (SELECT s.table_name, unnest(generate_series(s.a, s.b, INTERVAL 1 DAY))::DATE AS day FROM s),
x AS (SELECT c.table_name, c.day, coalesce(d.rows, 0) AS rows FROM c LEFT JOIN d USING (table_name, day))
SELECT table_name, day, rows::BIGINT AS rows,
       sum(rows) OVER (PARTITION BY table_name ORDER BY day ROWS UNBOUNDED PRECEDING)::BIGINT AS running_rows,
       sum(rows) OVER (PARTITION BY table_name ORDER BY day ROWS 6 PRECEDING) / 7.0 AS avg_7d
FROM x
"""


def top_labels_per_table(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` canonical labels per target table by landed rows, ties by label text.

    Rows are counted per raw label first; the canonical form runs once per distinct raw label of a
    table, and the ranking is exact but bucketed so a table with very many labels is not ranked in
    one task.
    """
    raw = (
        Landing(spark, folder)
        .rows_with_table("inner")
        .where(F.col("label").isNotNull())
        .groupBy("table_name", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    canon = (
        raw.withColumn("label", canonical_label(F.col("label")))
        .where(F.col("label").isNotNull())
        .groupBy("table_name", "label")
        .agg(F.sum("rows").alias("rows"))
    )
    top = top_n_per_group(
        canon, ["table_name"], [F.col("rows").desc(), F.col("label").asc()], n, spread=F.xxhash64("label")
    )
    return top.select("table_name", F.col("rank").cast("int").alias("rank"), "label", F.col("rows").cast("bigint"))


BURST_MINUTES = 60


def label_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """For each table and canonical label the 60 minutes with the most records, by when they were produced.

    Records that were sent again, in the same file or another one, count once.
    """
    rows = Landing(spark, folder).rows_with_table("inner").where("event_ts IS NOT NULL AND label IS NOT NULL")
    records = rows.select("table_name", "id", "dt", "label", "note", "event_ts").distinct()
    times = records.groupBy("table_name", "label", "event_ts").agg(F.count("*").alias("n"))
    times = times.withColumn("label", canonical_label(F.col("label"))).where("label IS NOT NULL")
    totals = times.groupBy("table_name", "label").agg(F.sum("n").alias("rows"))
    counts = moving_sum(times, ["table_name", "label"], "event_ts", "n", BURST_MINUTES)
    end = F.lit("9999-12-31").cast("timestamp_ntz")  # the earliest peak is the farthest from it
    peaks = counts.groupBy("table_name", "label").agg(F.max(F.struct("total", (end - F.col("event_ts")).alias("left"))).alias("peak"))
    return totals.join(peaks, ["table_name", "label"]).select(
        "table_name", "label", "rows", F.col("peak.total").alias("peak_rows"), (end - F.col("peak.left")).alias("peak_at"))


BUSIEST_HOURS_SQL = """
WITH c AS (SELECT DISTINCT f.table_name, r.id, r.dt, r.label, r.note, r.event_ts
           FROM landing_rows r JOIN landing_files f USING (file_id) WHERE r.event_ts IS NOT NULL),
n AS (SELECT table_name, event_ts, nullif(lower(nfc_normalize(trim(label, chr(32) || chr(9) || chr(10)))), '') AS label FROM c),
w AS (SELECT *, count(*) OVER (PARTITION BY table_name, label ORDER BY event_ts
                               RANGE BETWEEN INTERVAL '3599.999999 seconds' PRECEDING AND CURRENT ROW) AS n
      FROM n WHERE label IS NOT NULL)
SELECT table_name, label, count(*) AS rows, max(n) AS peak_rows, arg_max(event_ts, (n, -epoch_us(event_ts))) AS peak_at
FROM w GROUP BY table_name, label
"""


TOP_CANONICAL_LABELS_SQL = """
WITH c AS (SELECT f.table_name,
                  nullif(lower(nfc_normalize(trim(r.label, chr(32) || chr(9) || chr(10)))), '') AS label
           FROM landing_rows r JOIN landing_files f USING (file_id)),
g AS (SELECT table_name, label, count(*) AS rows FROM c WHERE label IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, label ASC) AS rank FROM g)
SELECT table_name, rank::INT AS rank, label, rows FROM r WHERE rank <= 10
"""


def id_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: record ids both landed and changed, only landed, and only changed.

    Both sides are tagged and unioned, then reduced per ``(table_name, id)`` with map-side
    combining, which replaces a full outer join of two distinct sets.
    """
    landing = Landing(spark, folder)
    landed = landing.rows_with_table("inner").where(F.col("id").isNotNull()).select(
        "table_name", "id", F.lit(1).alias("l"), F.lit(0).alias("c")
    )
    changed = landing.changes().where(F.col("id").isNotNull()).select(
        "table_name", "id", F.lit(0).alias("l"), F.lit(1).alias("c")
    )
    per_id = landed.unionByName(changed).groupBy("table_name", "id").agg(
        F.max("l").alias("l"), F.max("c").alias("c")
    )
    return per_id.groupBy("table_name").agg(
        F.count_if((F.col("l") == 1) & (F.col("c") == 1)).alias("both"),
        F.count_if((F.col("l") == 1) & (F.col("c") == 0)).alias("only_landing"),
        F.count_if((F.col("l") == 0) & (F.col("c") == 1)).alias("only_changes"),
    )


LANDED_VS_CHANGED_IDS_SQL = """
WITH l AS (SELECT DISTINCT f.table_name, r.id FROM landing_rows r JOIN landing_files f USING (file_id)
           WHERE r.id IS NOT NULL),
c AS (SELECT DISTINCT table_name, id FROM row_changes WHERE id IS NOT NULL),
j AS (SELECT coalesce(l.table_name, c.table_name) AS table_name, l.id IS NOT NULL AS inl, c.id IS NOT NULL AS inc
      FROM l FULL JOIN c ON l.table_name = c.table_name AND l.id = c.id)
SELECT table_name, count(*) FILTER (WHERE inl AND inc) AS both,
       count(*) FILTER (WHERE inl AND NOT inc) AS only_landing,
       count(*) FILTER (WHERE inc AND NOT inl) AS only_changes
FROM j GROUP BY table_name
"""

# Relative standard deviation of the distinct-count sketches; results stay well inside 5%.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct record ids per valid day across all tables, one sketch per day."""
    rows = Landing(spark, folder).rows().select("id", strict_day("dt").alias("day"))
    return (
        rows.where(F.col("day").isNotNull() & F.col("id").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("id", DISTINCT_SKETCH_RSD).alias("approx_ids"))
    )


EXACT_DISTINCT_IDS_PER_DAY_SQL = """
SELECT try_strptime(dt, '%Y-%m-%d')::DATE AS day, count(DISTINCT id) AS approx_ids
FROM landing_rows
WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
  AND id IS NOT NULL
GROUP BY 1
"""


def approx_distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw labels per target table in one pass with mergeable sketches."""
    rows = Landing(spark, folder).rows_with_table("inner")
    return (
        rows.where(F.col("label").isNotNull())
        .groupBy("table_name")
        .agg(F.approx_count_distinct("label", DISTINCT_SKETCH_RSD).alias("approx_labels"))
    )


EXACT_DISTINCT_LABELS_SQL = """
SELECT f.table_name, count(DISTINCT r.label) AS approx_labels
FROM landing_rows r JOIN landing_files f USING (file_id) WHERE r.label IS NOT NULL GROUP BY 1
"""

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: approximate median, 90th and 99th percentile of landing delay in hours.

    The delay of a file is its arrival minus midnight of the ``dt=`` day in its path.
    """
    files = Landing(spark, folder).files().withColumn("day", path_real_day("path"))
    delays = files.where(F.col("day").isNotNull()).select(
        "table_name", hours_between(F.col("day"), F.col("landed_at")).alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("table_name").agg(q.alias("q")).select(
        "table_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def late_arrivals(spark: SparkSession, folder: str, late_after_hours: float = 48.0) -> DataFrame:
    """Per target table and valid day: rows, rows that arrived more than 48 hours after the day
    began, and the largest delay in hours."""
    counts = counts_by_valid_day(Landing(spark, folder))
    delay = hours_between(F.col("day"), F.col("landed_at"))
    return counts.groupBy("table_name", "day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(delay > late_after_hours, F.col("n")).otherwise(0)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


LATE_ROWS_SQL = f"""
WITH v AS (SELECT f.table_name, {VALID_DAY_SQL} AS day, f.landed_at
           FROM landing_rows r JOIN landing_files f USING (file_id)),
d AS (SELECT *, (epoch_us(landed_at) - epoch_us(day::TIMESTAMP)) / 3600e6 AS delay FROM v WHERE day IS NOT NULL)
SELECT table_name, day, count(*) AS rows, count(*) FILTER (WHERE delay > 48) AS late_rows,
       max(delay) AS max_delay_hours
FROM d GROUP BY table_name, day
"""


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered table: newest valid data day, newest landing and newest successful check."""
    landing = Landing(spark, folder)
    files = landing.files().select("file_id", "table_name", "landed_at")
    per_file_day = (
        landing.rows()
        .select("file_id", strict_day("dt").alias("day"))
        .groupBy("file_id")
        .agg(F.max("day").alias("day"))
    )
    per_table = files.join(per_file_day, "file_id", "left").groupBy("table_name").agg(
        F.max("day").alias("max_day"), F.max("landed_at").alias("last_landed_at")
    )
    checks = (
        landing.runs()
        .where((F.col("task_id") == "check_row_count") & (clean_state("state") == "success"))
        .groupBy("table_name")
        .agg(F.max("ended_at").alias("last_success_at"))
    )
    tables = F.broadcast(landing.defs().select("table_name"))
    return tables.join(per_table, "table_name", "left").join(checks, "table_name", "left").select(
        "table_name", "max_day", "last_landed_at", "last_success_at"
    )


FRESHNESS_SQL = f"""
WITH d AS (SELECT f.table_name, max({VALID_DAY_SQL}) AS max_day
           FROM landing_rows r JOIN landing_files f USING (file_id) GROUP BY 1),
l AS (SELECT table_name, max(landed_at) AS last_landed_at FROM landing_files GROUP BY 1),
c AS (SELECT table_name, max(ended_at) AS last_success_at FROM load_runs
      WHERE task_id = 'check_row_count' AND lower(trim(state)) = 'success' GROUP BY 1)
SELECT t.table_name, d.max_day, l.last_landed_at, c.last_success_at
FROM table_defs t LEFT JOIN d USING (table_name) LEFT JOIN l USING (table_name) LEFT JOIN c USING (table_name)
"""
