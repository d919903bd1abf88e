"""Skew-safe aggregate building blocks.

All helpers avoid a window over a raw group key: a key that holds a third of all rows would put
all of them into one task. Aggregates combine map-side first, so a hot key costs one partial row
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row that is greatest by ``order`` (compared left to right, NULL lowest).

    Returns ``keys`` plus ``order`` and ``values`` of the winning row. Implemented as one
    ``max(struct(order..., values...))`` aggregate: struct comparison is lexicographic with NULL
    lowest, and ``values`` only break ties left after ``order``.
    """
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *[v for v in values if v not in order]]])).alias("_w")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in dict.fromkeys([*order, *values])])


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    spread: Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Exact top ``n`` rows per ``group`` by ``order``, numbered 1..n in ``rank_col``.

    Rows are first ranked inside ``(group, bucket)`` where the bucket is a hash of ``spread``
    (default: all columns), keeping the top ``n`` of every bucket; the final ranking then sees at
    most ``n * buckets`` rows per group. The global top ``n`` is always among the bucket winners,
    so the result is exact while no task has to sort a whole hot group.
    """
    spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    bucketed = df.withColumn("_bucket", F.pmod(spread, F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    firsts = bucketed.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        firsts.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= n)
        .drop("_bucket", "_local")
    )


def _minute(time: Column) -> Column:
    return F.unix_date(time.cast("date")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)


def moving_sum(df: DataFrame, keys: Sequence[str], time: str, value: str, minutes: int) -> DataFrame:
    """For each key and ``time`` of a row, the sum ``total`` of the whole numbers ``value`` of that key in the
    ``minutes`` up to then, the start excluded. Rows without a time are left out.

    A value counts from its own time until ``minutes`` later, so the total at any time is a sum of what was
    added and taken away before. Time is cut into slices of ``minutes``: a value is added in its own slice,
    and the next slice starts with it and takes it away again. Each slice of a key is thus summed up by
    itself, a hot key is dealt to many tasks, and rows are moved between machines once.
    """
    change = lambda on, at, n, row: F.struct(on.alias("slice"), at.alias("at"), n.alias("n"), F.lit(row).alias("row"))
    own, later = F.floor(_minute(F.col(time)) / minutes), F.col(time) + F.make_dt_interval(mins=F.lit(minutes))
    start = F.lit(None).cast(df.schema[time].dataType)  # sorts before all times
    changes = F.array(change(own, F.col(time), F.col(value), True), change(own + 1, start, F.col(value), False),
                      change(own + 1, later, -F.col(value), False))
    steps = df.where(F.col(time).isNotNull()).select(*keys, F.explode(changes).alias("_c"))
    steps = steps.select(*keys, F.col("_c.slice").alias("_slice"), F.col("_c.at").alias(time), F.col("_c.n").alias("_n"), F.col("_c.row").alias("_row"))
    steps = steps.repartition(*keys, "_slice").groupBy(*keys, "_slice", time).agg(F.sum("_n").alias("_n"), F.max("_row").alias("_row"))
    within = Window.partitionBy(*keys, "_slice").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("total", F.sum("_n").over(within)).where("_row").select(*keys, time, "total")


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the value in the following row of the same key
    by ``order`` (NULL for a key's last row). ``order`` must be unique within a key.

    A window partitioned by the key would sort a hot key's rows in one task. Instead rows are
    range-partitioned on ``(keys, order)``, so a hot key is cut into contiguous slices spread over
    many partitions; the lead is taken inside each slice and the last row of a slice takes its
    successor from the first row of the next non-empty slice, found among one row per partition.
    The sliced rows are checkpointed to the session's shared checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    # Range bounds come from a sample; the sliced rows are checkpointed once so that the lead and
    # the per-slice first rows below see the very same slices, also after a lost executor.
    ranged = cut_lineage(df.repartitionByRange(n, *cols).withColumn("_slice", F.spark_partition_id()))
    within = Window.partitionBy("_slice").orderBy(*cols)
    row = F.struct(*[F.col(c) for c in [*keys, *carry]])
    led = ranged.withColumn("_next", F.lead(row).over(within))
    firsts = ranged.groupBy("_slice").agg(F.min(F.struct(*[F.col(c) for c in [*cols, *carry]])).alias("_first"))
    # One row per non-empty partition: a bounded set, ordered in a single task.
    successor = firsts.select(
        "_slice", F.lead("_first").over(Window.orderBy("_slice")).alias("_following")
    )
    joined = led.join(F.broadcast(successor), "_slice", "left")

    def same_key(s: str):
        cond = None
        for k in keys:
            c = F.col(f"{s}.{k}").eqNullSafe(F.col(k))
            cond = c if cond is None else cond & c
        return cond

    out = joined
    for c in carry:
        inside = F.when(F.col("_next").isNotNull() & same_key("_next"), F.col(f"_next.{c}"))
        across = F.when(F.col("_next").isNull() & F.col("_following").isNotNull() & same_key("_following"),
                        F.col(f"_following.{c}"))
        out = out.withColumn(f"next_{c}", F.when(F.col("_next").isNotNull(), inside).otherwise(across))
    return out.drop("_slice", "_next", "_following")
