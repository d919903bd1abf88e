"""Skew-safe aggregate helpers against plain windows, on data where one key holds most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.aggregates import latest_by, moving_sum, next_in_order, top_n_per_group


def skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.randint(0, 5), i, rnd.choice(["x", "y", None]), rnd.random()))
    return spark.createDataFrame(rows, "k string, j int, o long, v string, w double")


def test_next_in_order_equals_window_lead(spark):
    df = skewed(spark)
    got = next_in_order(df, ["k", "j"], ["o"], ["w", "v"], partitions=7)
    w = Window.partitionBy("k", "j").orderBy("o")
    want = df.select("*", F.lead("w").over(w).alias("next_w"), F.lead("v").over(w).alias("next_v"))
    cols = ["k", "j", "o", "v", "w", "next_w", "next_v"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_latest_by_equals_window_first(spark):
    df = skewed(spark)
    got = latest_by(df, ["k"], ["j", "o"], ["v"])
    w = Window.partitionBy("k").orderBy(F.col("j").desc(), F.col("o").desc())
    want = df.withColumn("r", F.row_number().over(w)).where("r = 1").select("k", "j", "o", "v")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_top_n_per_group_is_exact(spark):
    df = skewed(spark).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("s"))
    order = [F.col("s").desc(), F.col("v").asc_nulls_first()]
    got = top_n_per_group(df, ["k"], order, 2, buckets=3)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 2")
    cols = ["k", "v", "n", "rank"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_moving_sum_equals_window_over_time(spark):
    df = skewed(spark).selectExpr(
        "k", "j AS n", "timestamp_ntz'2026-03-29 00:00:00' + make_dt_interval(0, 0, 0, cast(o * o % 20000 AS int) + j / 4) AS t")
    got = moving_sum(df.unionByName(df.selectExpr("k", "n", "cast(NULL AS timestamp_ntz) AS t").limit(3)), ["k"], "t", "n", 60)
    times: dict = {}
    for k, n, t in df.collect():
        times.setdefault(k, {}).setdefault(t, []).append(n)
    want = {(k, t): sum(sum(n) for s, n in at.items() if t - dt.timedelta(hours=1) < s <= t) for k, at in times.items() for t in at}
    assert {(r.k, r.t): r.total for r in got.collect()} == want and got.count() == len(want)


def test_moving_sum_moves_rows_once(spark):
    df = spark.sql("SELECT id % 3 AS k, 1L AS n, timestamp_ntz'2026-03-29 00:00:00' + make_dt_interval(0, 0, cast(id AS int)) AS t FROM range(500)")
    plan = moving_sum(df, ["k"], "t", "n", 60)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
