"""Comparing tables by fingerprints and rows."""

from __future__ import annotations

from tidepool.operators.catalog import TableSpec, drop_table, read_table
from tidepool.operators import compare
from tidepool.plans import ingest, rebuilt

SCHEMA = "dt string, id long, label string"


def test_differences_by_group(spark):
    left = [("a", 1, "x"), ("a", 2, None), ("b", 1, "x"), ("b", 1, "x"), (None, 3, "y"), ("", 3, "y"), ("only", 1, "x"), ("n", None, "z")]
    right = [("a", 2, None), ("a", 1, "x"), ("b", 1, "x"), ("b", 2, "x"), (None, 3, "y"), ("", 3, "z"), ("other", 1, "x"), ("n", None, "z")]
    left, right = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    groups = compare.compare_groups(left, right, ["dt"])
    assert {r.dt: (r.left_rows, r.right_rows, r.same) for r in groups.collect()} == {
        "a": (2, 2, True), "b": (2, 2, False), None: (1, 1, True), "": (1, 1, False), "only": (1, 0, False), "other": (0, 1, False), "n": (1, 1, True)}
    different = groups.where("NOT same").select("dt").collect()
    counts = compare.count_differences(left, right, ["dt"], different)
    assert {r.dt: (r.missing, r.extra) for r in counts.collect()} == {"b": (1, 1), "": (1, 1), "only": (0, 1), "other": (1, 0)}


def test_a_null_keeps_its_place(spark):
    sides = [spark.createDataFrame([row], "dt string, a string, b string") for row in (("d", None, "x"), ("d", "x", None))]
    assert not compare.compare_groups(*sides, ["dt"]).first().same


def test_rows_are_staged_once_and_where_they_are(spark):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "'a.b' AS table_name", "id < 20 AS live", "id >= 10 AS rebuilt")
    staged = ingest.stage_by_table(rows)
    assert len(spark.table(staged).inputFiles()) == 3  # a file for each task that had rows
    drop_table(spark, staged)
    specs = [TableSpec("a.b", (("id", "BIGINT"),))]
    copies = rebuilt._load_copies(rows, specs, ("live", "rebuilt"))
    found = {side: sorted(r.id for r in read_table(spark, copies[side][0].name).collect()) for side in copies}
    assert found == {"live": list(range(20)), "rebuilt": list(range(10, 30))}
