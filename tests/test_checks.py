"""Each check passes on good data and fails on bad data; enforce raises on any failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.operators import checks


def test_row_count_and_enforce(spark):
    df = spark.range(3)
    assert checks.expect_row_count(df, 3).first()["passed"] is True
    bad = checks.expect_row_count(df, 4)
    assert bad.first()["passed"] is False
    with pytest.raises(checks.CheckFailed):
        checks.enforce(bad)


def test_group_counts_missing_extra_and_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string")
    expected = spark.createDataFrame([("a", 2), (None, 1), ("b", 1)], "k string, c long")
    report = {r["k"]: (r["expected"], r["actual"], r["passed"]) for r in checks.expect_group_counts(df, ["k"], expected).collect()}
    assert report == {"a": (2, 2, True), None: (1, 1, True), "b": (1, 0, False), "c": (None, 1, False)}


def test_null_and_value_checks(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "evolved")], "id long, note string")
    assert checks.expect_null(df, "note", F.col("id").isin(1, 2)).first()["passed"] is True
    assert checks.expect_null(df, "note").first()["passed"] is False
    assert checks.expect_null(df, "note", F.col("id") > 10).first()["passed"] is True
    assert checks.expect_value(df, "note", "evolved", F.col("id") == 3).first()["passed"] is True
    assert checks.expect_value(df, "note", "evolved", F.col("id") == 2).first()["passed"] is False
    assert checks.expect_value(df, "note", "evolved", F.col("id") == 9).first()["passed"] is False
