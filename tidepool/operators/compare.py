"""Comparing two large tables: by fingerprints first, and by rows only where these differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidepool.operators.rewrite import within_partitions


def fingerprints(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number of ``rows`` and a ``print`` of them for each value of ``by``.

    The print is a sum over the rows, so their order doesn't matter, while a repeated row does. A NULL
    is told from any value and keeps its place.
    """
    cells = [cell for c in sorted(rows.columns) for cell in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(*by).agg(F.count("*").alias("rows"), F.struct(*sums).alias("print"))


def compare_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each value of ``by`` on either side: ``left_rows``, ``right_rows``, and whether the rows are the
    ``same``. Both sides have the same columns."""
    on = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in by]
    both = fingerprints(left, by).alias("l").join(fingerprints(right, by).alias("r"), on, "full")
    keys = [F.when(F.col("l.rows").isNotNull(), F.col(f"l.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in by]
    n = lambda side: F.coalesce(F.col(f"{side}.rows"), F.lit(0)).alias("left_rows" if side == "l" else "right_rows")
    return both.select(*keys, n("l"), n("r"), F.col("l.print").eqNullSafe(F.col("r.print")).alias("same"))


def count_differences(left: DataFrame, right: DataFrame, by: Sequence[str], groups: Sequence[Row]) -> DataFrame:
    """Rows that ``left`` has ``missing`` and ``extra`` against ``right``, for each value of ``by`` among
    ``groups``. Repeated rows count as often as they occur. Other groups aren't read if tables are
    partitioned by them."""
    sides = [within_partitions(df, groups, by).withColumn("_n", F.lit(n)) for df, n in ((left, 1), (right, -1))]
    over = sides[0].unionByName(sides[1]).groupBy(*left.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return over.groupBy(*by).agg(
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("missing"), F.sum(F.greatest(F.col("_n"), F.lit(0))).alias("extra"))
