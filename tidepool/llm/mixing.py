"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, its documents in shuffled order, lie on a line that is cut into blocks of
equal size; small sources have smaller blocks. A schedule of slots says which source gives the next
block: the golden-ratio point of each slot falls into one source's share of all blocks that the
targets ask for, so every stretch of the mix, not only the whole, is close to the target weights. The
n-th slot of a source takes its n-th block, and starts over when the source is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.scratch import stored
from tidepool.sources.tables import read_input

# Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
# The mix holds so many times the words of the documents, and no source more often than MAX_PASSES.
SHARE = 1.5
MAX_PASSES = 2
# Slots that large sources share. Their blocks grow with the input, but no source has larger blocks
# than give it SOURCE_SLOTS slots of its own, down to single words: the schedule is a few slots off at
# most, so a source meets its target however small a part of the input it is.
SLOTS = 1 << 20
SOURCE_SLOTS = 10_000
GOLDEN = 0.6180339887498949
CELLS = 4096
_DOCS_PER_STRETCH = 5_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to the mix: one row a source with ``source_size`` and ``target``.

    A source gets its share by weight, but ``MAX_PASSES`` times its size at most; what it can't take
    goes to the others by weight. Sources are sorted by the ratio of limit to weight: those that
    reach their limit come first, and the level that the rest shares is the largest one found behind.
    The table has one row a source, so its windows need no partitions.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(float(MAX_PASSES))
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(SHARE) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(onward))
    full = limit <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return table.select("source", "source_size", F.when(full, limit).otherwise(level * F.col("weight")).alias("target"))


def _numbered(df: DataFrame, stretch: str, order: list[Column], amount: Column, into: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of the same source, by stretch and order.

    Sums run inside each stretch of a source, and over the totals of its stretches: no task gets all
    rows of a large source.
    """
    inside = Window.partitionBy("place", stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("place").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("place", stretch).agg(F.sum(amount).alias("_total"))
    offsets = totals.select("place", stretch, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    local = df.withColumn("_local", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return local.join(offsets, ["place", stretch]).withColumn(into, F.col("_local") + F.col("_offset")).drop("_local", "_offset")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The slots of a mix in order: ``slot``, the ``place`` of its source, the ``block`` of that source
    that it takes, and which ``turn`` of the source this is.

    ``targets`` has ``place``, ``source_size``, the ``block_words`` of the source, and its share of the
    unit line, from ``low`` up to ``high``.
    """
    spark = targets.sparkSession
    cell = lambda x: F.floor(x * CELLS)
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    shares = targets.where(F.col("high") > F.col("low")).withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    taken = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where("point >= low and point < high")
    taken = taken.select("slot", "place", "source_size", "block_words", F.floor(F.col("slot") / 4096).alias("stretch"))
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    ranked = _numbered(taken, "stretch", [F.col("slot")], F.lit(1), "rank")
    return ranked.select("slot", "place", (F.col("rank") % blocks).alias("block"), F.floor(F.col("rank") / blocks).alias("turn"))


def mix(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): ``doc_id``, ``size`` in words, ``source_size``, the
    ``target`` of its source, and ``taken``, the words that the mix takes of it, repeats counted.

    Documents are shuffled by a hash of their id and text, so reruns agree. A NULL source is a
    source like others; empty and NULL texts have size 0 and nothing is taken; repeated rows are
    documents of their own. An empty table gives an empty mix.
    """
    sizes = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw"),
    ), "sizes")
    total, n = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    largest = max(1, -(-int(total * SHARE) // slots))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    block_words = F.greatest(F.lit(1), F.least(F.lit(largest), F.floor(F.col("target") / SOURCE_SLOTS))).cast("long")
    targets = source_targets(sizes).withColumn("place", F.row_number().over(by_name)).withColumn("block_words", block_words)
    targets = targets.withColumn("slots", F.col("target") / F.col("block_words"))
    targets = targets.withColumn("high", F.sum("slots").over(by_name) / F.sum("slots").over(Window.partitionBy()))
    # the table of sources is computed once: sums of doubles may differ from run to run
    targets = stored(targets.withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0))), "targets")

    all_slots = math.ceil(targets.agg(F.sum("slots")).first()[0] or 0)
    plan = schedule(targets, all_slots).where(F.col("turn") < MAX_PASSES)
    times = plan.groupBy("place", "block").agg(F.count("*").alias("times"))

    stretches = max(1, n // _DOCS_PER_STRETCH)
    facts = targets.select(F.col("source").alias("name"), "source_size", "target", "place", "block_words")
    lines = sizes.join(facts, sizes["source"].eqNullSafe(facts["name"])).drop("name")
    lines = lines.withColumn("stretch", F.pmod("draw", F.lit(stretches)))
    order = [F.col("draw"), F.col("doc_id"), F.col("size")]
    lines = _numbered(lines, "stretch", order, F.col("size"), "start")
    lines = lines.withColumn("end", F.col("start") + F.col("size"))
    # documents without words are in no block
    pieces = lines.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / F.col("block_words")), F.floor((F.col("end") - 1) / F.col("block_words")))))
    inside = F.least("end", (F.col("block") + 1) * F.col("block_words")) - F.greatest("start", F.col("block") * F.col("block_words"))
    keys = ["doc_id", "size", "source_size", "target", "place", "start"]
    taken = pieces.join(times, ["place", "block"], "left").groupBy(*keys).agg(
        F.sum(inside * F.coalesce("times", F.lit(0))).alias("taken"))
    none = lines.where("size = 0").select(*keys, F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(none).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the target weights of their sources."""
    return mix(read_input(spark, folder, "documents"))
