"""Data checks as distributed jobs.

Each check returns a small report ``DataFrame`` (one row per check or per key) computed by
aggregates on the executors; only the report ever reaches the driver. :func:`enforce` fails a run
when any report row did not pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidepool.operators.catalog import insert, refresh, table_exists

REPORT_COLUMNS = ("check", "expected", "actual", "passed")


class CheckFailed(AssertionError):
    """Raised by :func:`enforce` with the failing report rows."""


def enforce(report: DataFrame, passed: str = "passed", show: int = 20) -> DataFrame:
    """Raise :class:`CheckFailed` when a report row has ``passed`` false or NULL; return the report.

    Counting failures is one aggregate; at most ``show`` failing rows are fetched for the message.
    """
    bad = report.where(~F.coalesce(F.col(passed), F.lit(False)))
    failures = bad.count()
    if failures:
        sample = [r.asDict() for r in bad.limit(show).collect()]
        raise CheckFailed(f"{failures} check row(s) failed, e.g. {sample}")
    return report


def expect_row_count(df: DataFrame, expected: int | Column, check: str = "row_count") -> DataFrame:
    """One report row: the number of rows of ``df`` against ``expected``."""
    actual = df.agg(F.count(F.lit(1)).alias("actual"))
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return actual.select(
        F.lit(check).alias("check"),
        exp.cast("bigint").alias("expected"),
        F.col("actual"),
        F.coalesce(exp.cast("bigint") == F.col("actual"), F.lit(False)).alias("passed"),
    )


def expect_group_counts(
    df: DataFrame, keys: Sequence[str], expected: DataFrame, count_col: str = "c"
) -> DataFrame:
    """Per key: expected count (from ``expected``) against the count in ``df``.

    Keys compare NULL-safely; a key missing on either side fails (expected NULL or actual 0).
    """
    actual = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_actual"))
    exp = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col(count_col).alias("_expected"))
    cond = None
    for k in keys:
        c = actual[k].eqNullSafe(exp[f"_e_{k}"])
        cond = c if cond is None else cond & c
    joined = actual.join(exp, cond, "full")
    key_cols = [F.when(F.col("_actual").isNotNull(), actual[k]).otherwise(exp[f"_e_{k}"]).alias(k) for k in keys]
    act = F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint")
    return joined.select(
        *key_cols,
        F.col("_expected").cast("bigint").alias("expected"),
        act.alias("actual"),
        F.coalesce(F.col("_expected").cast("bigint") == act, F.lit(False)).alias("passed"),
    )


def expect_null(df: DataFrame, column: str, where: Column | None = None, check: str | None = None) -> DataFrame:
    """One report row: selected rows whose ``column`` is not NULL must number 0. No selected row passes."""
    sel = df if where is None else df.where(where)
    actual = sel.agg(F.count_if(F.col(column).isNotNull()).alias("actual"))
    return actual.select(
        F.lit(check or f"null:{column}").alias("check"),
        F.lit(0).cast("bigint").alias("expected"),
        F.col("actual"),
        (F.col("actual") == 0).alias("passed"),
    )


def expect_value(df: DataFrame, column: str, value, where: Column | None = None, check: str | None = None) -> DataFrame:
    """One report row: every selected row holds ``value`` (NULL-safe) and at least one row is selected."""
    sel = df if where is None else df.where(where)
    agg = sel.agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(~F.col(column).eqNullSafe(F.lit(value))).alias("actual"),
    )
    return agg.select(
        F.lit(check or f"value:{column}").alias("check"),
        F.lit(0).cast("bigint").alias("expected"),
        F.col("actual"),
        ((F.col("actual") == 0) & (F.col("selected") > 0)).alias("passed"),
    )


def write_and_verify(df: DataFrame, name: str, expected: int | None = None) -> DataFrame:
    """Replace table ``name`` with ``df``, then count it from a separate reader session by name.

    ``expected`` defaults to the number of rows written, observed during the write itself. Returns
    the enforced one-row report.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        raise ValueError(f"{name} must exist; create it with its declared schema first")
    obs = Observation("written")
    insert(df.observe(obs, F.count(F.lit(1)).alias("rows")), name, overwrite=True)
    want = obs.get["rows"] if expected is None else expected
    reader = spark.newSession()
    refresh(reader, name)
    actual = reader.table(name).count()
    report = spark.createDataFrame(
        [("row_count", want, actual, want == actual)], "check string, expected bigint, actual bigint, passed boolean"
    )
    return enforce(report)
