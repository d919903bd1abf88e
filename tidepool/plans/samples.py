"""Scenarios on the shared sample tables: catalog registration, round trip, day-partitioned events
and schema evolution on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import TableSpec, quote, read_table, reset_table, sql_string
from tidepool.plans.common import ensure_namespace, store
from tidepool.plans.loads import ID_DT_LABEL, ID_LABEL, load_schema_evolution
from tidepool.sources import read_input
from tidepool.sources.tables import SAMPLE_TABLES

SAMPLES_NAMESPACE = "samples"
CUSTOMERS = "bronze.customers"
EVENTS_BY_DAY = "bronze.events_by_day"
ORDERS_EVOLUTION = "bronze.orders_evolution"


def register_sample_tables(spark: SparkSession, folder: str, namespace: str = SAMPLES_NAMESPACE) -> list[str]:
    """Register the sample Parquet tables as external catalog tables ``<namespace>.<name>``.

    Registration only records locations; no data is copied or read.
    """
    ensure_namespace(spark, namespace)
    names = []
    for t in SAMPLE_TABLES:
        name = f"{namespace}.{t}"
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
        location = f"{folder.rstrip('/')}/{t}.parquet"
        spark.sql(f"CREATE TABLE {quote(name)} USING parquet LOCATION {sql_string(location)}")
        names.append(name)
    return names


def sample_catalog_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nation sample table through its catalog name."""
    register_sample_tables(spark, folder)
    return spark.sql(f"SELECT count(*) AS n FROM {SAMPLES_NAMESPACE}.nation")


def customer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a table from customer twice and read it back; the second load replaces the first."""
    ensure_namespace(spark, "bronze")
    rows = read_input(spark, folder, "customer").select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("label")
    )
    for _ in range(2):
        reset_table(rows, TableSpec(CUSTOMERS, ID_LABEL))
    return read_table(spark, CUSTOMERS)


def load_events_by_day(spark: SparkSession, folder: str) -> None:
    """Load events as (id, dt, label) partitioned by the day text of their timestamp."""
    ensure_namespace(spark, "bronze")
    events = read_input(spark, folder, "events").select(
        F.col("event_id").alias("id"),
        F.date_format("ts", "yyyy-MM-dd").alias("dt"),
        F.col("event_type").alias("label"),
    )
    reset_table(events, TableSpec(EVENTS_BY_DAY, ID_DT_LABEL, ("dt",)))


def events_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day counted from the day-partitioned table."""
    load_events_by_day(spark, folder)
    return read_table(spark, EVENTS_BY_DAY).groupBy("dt").agg(F.count(F.lit(1)).alias("c"))


def events_pruned_day(spark: SparkSession, folder: str, day: str = "2024-01-02") -> DataFrame:
    """One day of the day-partitioned events table; only that partition is listed and read."""
    load_events_by_day(spark, folder)
    return read_table(spark, EVENTS_BY_DAY).where(F.col("dt") == day)


def orders_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with even keys loaded as (id, label), then odd keys with a note after adding it."""
    orders = read_input(spark, folder, "orders").select(
        F.col("o_orderkey").alias("id"),
        F.col("o_orderstatus").alias("label"),
        F.col("o_orderpriority").alias("note"),
    )
    even = orders.where(F.col("id") % 2 == 0)
    odd = orders.where(F.col("id") % 2 != 0)
    return load_schema_evolution(spark, ORDERS_EVOLUTION, even, odd)


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by customer region and nation as a stored table.

    Lines are summed per order before they meet any other table. Lines without an order, customer,
    nation or date count under NULL.
    """
    lines = read_input(spark, folder, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )
    orders = read_input(spark, folder, "orders").select("o_orderkey", "o_custkey", F.trunc("o_orderdate", "month").alias("month"))
    customers = read_input(spark, folder, "customer").select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey"))
    nations = read_input(spark, folder, "nation").select("n_nationkey", F.col("n_regionkey").alias("r_regionkey"), F.col("n_name").alias("nation"))
    regions = read_input(spark, folder, "region").select("r_regionkey", F.col("r_name").alias("region"))
    sales = lines.join(orders, "o_orderkey", "left").join(customers, "o_custkey", "left")
    sales = sales.join(nations, "n_nationkey", "left").join(regions, "r_regionkey", "left").groupBy("month", "region", "nation").agg(
        F.count("o_orderkey").alias("orders"), F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    columns = (("month", "DATE"), ("region", "STRING"), ("nation", "STRING"), ("orders", "BIGINT"), ("lines", "BIGINT"), ("revenue", "DOUBLE"))
    return store(sales, "bronze.monthly_sales", columns)


MONTHLY_SALES_SQL = """
SELECT date_trunc('month', o_orderdate)::DATE AS month, r_name AS region, n_name AS nation,
       count(DISTINCT l_orderkey) AS orders, count(*) AS lines,
       coalesce(sum(l_extendedprice * (1 - l_discount)), 0)::DOUBLE AS revenue
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY 1, 2, 3
"""

NATION_COUNT_SQL = "SELECT count(*) AS n FROM nation"

CUSTOMER_ROWS_SQL = "SELECT c_custkey AS id, c_name AS label FROM customer"

EVENTS_PER_DAY_SQL = "SELECT strftime(ts, '%Y-%m-%d') AS dt, count(*) AS c FROM events GROUP BY 1"

EVENTS_ON_DAY_SQL = """
SELECT event_id AS id, strftime(ts, '%Y-%m-%d') AS dt, event_type AS label FROM events
WHERE strftime(ts, '%Y-%m-%d') = '2024-01-02'
"""

ORDERS_EVOLVED_SQL = """
SELECT o_orderkey AS id, o_orderstatus AS label, CASE WHEN o_orderkey % 2 <> 0 THEN o_orderpriority END AS note
FROM orders
"""
