"""Link embeddings that point in nearly the same direction, by cross-polytope hashing.

A vector is turned at random: signs are flipped and a fast Hadamard transform applied, three times.
Its hash is then the axis, with its sign, to which it lies closest. Near vectors mostly share it. Two
such hashes together name a bucket, and each vector also probes buckets in which its runner-up axes
would put it. Several tables with turns of their own find what one misses. All vectors that meet in a
bucket are compared by their cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components, roots_of
from tidepool.llm.scratch import stored
from tidepool.sources.tables import read_input

COSINE = 0.95
TABLES = 10
PROBES = 3  # buckets of a vector in each table: its own, and one for the runner-up of either hash
BLOCK = 250


@cache
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, 2, 3, size))


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row; the length of a row is a power of 2."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(x.shape[1])


def buckets_of(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each row of unit vectors: ``TABLES * PROBES`` numbers, different for each table and
    each length of vectors."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    rows, out = np.arange(len(vectors)), []
    for table, turns in enumerate(_signs(size)):
        axes = []
        for signs in turns:
            turned = padded
            for flips in signs:
                turned = _hadamard(turned * flips)
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            lengths = np.abs(turned[rows[:, None], order])
            order = np.where((lengths[:, :1] < lengths[:, 1:]), order[:, ::-1], order)
            axes.append(2 * order + (turned[rows[:, None], order] < 0))
        (a, a2), (b, b2) = (x.T for x in axes)
        out += [(table * 2 * size + x) * 2 * size + y for x, y in ((a, b), (a2, b), (a, b2))]
    return np.stack(out, axis=1) + (vectors.shape[1] << 44)


def _place(batches):
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            vectors, lengths = part.column("vector"), part.column("vector").value_lengths().to_numpy()
            buckets = np.zeros((len(part), TABLES * PROBES), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                buckets[rows] = buckets_of(np.array(vectors.take(pa.array(rows)).to_pylist(), float))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * buckets.shape[1]), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("copies"), part.column("vector"), lists], ["key", "copies", "vector", "buckets"])


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Lists as rows, filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), lengths.max(initial=0)), kind)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _compare(cosine: float):
    """Links between the two sides of each meeting in a table: how many each vector has, and the
    vector that stands for all it is connected to there."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        meeting, side, bucket, keys, copies = (table.column(c).to_numpy() for c in ("meeting", "side", "bucket", "key", "copies"))
        vectors, buckets = _matrix(table.column("vector"), float), _matrix(table.column("buckets"), np.int64)
        starts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
            here = slice(start, end)
            near = vectors[here] @ vectors[here].T >= cosine
            np.fill_diagonal(near, False)
            if side[here].any():  # each side has met itself elsewhere
                near &= side[here][:, None] != side[here][None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            # Pairs that meet in several buckets count in the first of them.
            own, first = buckets[here], np.full(len(a), np.iinfo(np.int64).max)
            for i in range(own.shape[1]):
                for j in range(i - i % PROBES, i - i % PROBES + PROBES):
                    same = own[a, i] == own[b, j]
                    first[same] = np.minimum(first[same], own[a[same], i])
            new = first == bucket[start]
            number = np.bincount(a[new], copies[here][b[new]], end - start)
            linked = near.any(axis=1)
            found.append((keys[here][linked], number[linked].astype(np.int64), keys[here][roots_of(near)][linked]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "n", "b"), columns)))

    return compare


def link_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Links between vectors whose cosine is ``cosine`` or more, for those that have any: ``key``,
    ``n_links`` and the ``root`` of all that links connect.

    ``vectors`` has a unique ``key``, the unit ``vector`` as doubles, and the number of
    ``copies`` for which each counts. Only vectors of one length are compared. The vectors of a large bucket are dealt to blocks, and each pair of
    blocks meets on its own.
    """
    spark = vectors.sparkSession
    placed = stored(vectors.mapInArrow(_place, "key bigint, copies bigint, vector array<double>, buckets array<bigint>"), "buckets")
    entries = placed.select("key", F.explode("buckets").alias("bucket"))
    sizes = stored(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    parts = F.ceil(F.col("size") / block)
    entries = entries.join(sizes, "bucket").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("key"), parts))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("bucket", F.least("part", other), F.greatest("part", other)).alias("meeting"), (F.col("part") > other).cast("int").alias("side")))
    meetings = entries.withColumn("meet", F.explode(meets)).select("key", "bucket", "meet.*")
    rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slots = F.lit(rows // 4_000 + int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = meetings.join(placed, "key").groupBy(F.pmod("meeting", slots)).applyInArrow(_compare(cosine), "a bigint, n bigint, b bigint")
    links = stored(found, "links")
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    classes = components(links).withColumnRenamed("id", "key")
    return counts.join(classes, "key")


def group_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of every row of ``embeddings`` (vec_id, embedding): ``vec_id``, ``n_links`` to other rows,
    ``component_id``, the least vec_id that links lead to, itself included, and whether it is ``kept``.

    Vectors that are NULL, zero, or hold NULL or non-finite components link with nothing, and
    vectors of different lengths not with each other. Repeated rows are linked with each other.
    """
    v = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    wrong = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(~wrong & (length > 0), F.lit(False))
    unit = F.when(good, F.transform(v, lambda x: x / length))
    rows = embeddings.select("vec_id", unit.alias("vector")).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    vectors = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    vectors = stored(vectors.select("key", "copies", "vector"), "vectors")
    links = stored(vectors.select("key", "copies").join(link_vectors(vectors, cosine), "key", "left"), "classes")
    root = F.when(F.col("key").isNull(), F.xxhash64("vec_id")).otherwise(F.coalesce("root", "key"))
    rows = rows.select("vec_id", "key").join(links, "key", "left").withColumn("root", root).withColumn("alone", F.col("key").isNull())
    least = stored(rows.groupBy("alone", "root").agg(F.min("vec_id").alias("component_id")), "least")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("n_links", F.lit(0)), F.lit(0)).cast("long")
    return rows.join(least, ["alone", "root"]).select(
        "vec_id", n_links.alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings."""
    return group_vectors(read_input(spark, folder, "embeddings"))
