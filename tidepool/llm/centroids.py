"""Group vectors around centroids without measuring every distance in every round.

After a vector was measured it is known how much nearer its own centroid is than any other. That gap can
shrink in a round by no more than its centroid and the farthest moved of the others have moved. So each
centroid keeps a heap of its vectors by gap, and adds up how far gaps may have shrunk. Only vectors at
the top whose gap is used up are taken out and measured again; all others stay without being looked at.

Vectors are dealt to blocks, which stay where they are stored: a round reads the heaps of each block and its
vectors side by side, and only sums for each centroid leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.scratch import bucketed, stored
from tidepool.sources.tables import read_input

BLOCK = 20_000  # vectors
LIMIT = 1 << 27  # greater components would give distances beyond a long
# Gaps are rounded numbers, and a tie goes to the smaller number of a centroid: closer calls are measured again.
MARGIN = 1e-3

_KEPT = ("block", "cluster", "gaps", "places")
_HEAPS = "block long, cluster int, gaps array<double>, places array<int>, gained long, change array<long>"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance from each row of whole numbers to each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = float if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # floats are exact up to there
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and how much farther away the second nearest is."""
    squares = distances(vectors, centroids)
    own, rows = squares.argmin(axis=1), np.arange(len(squares))
    least = np.sqrt(squares[rows, own])
    if len(centroids) == 1:
        return own, np.full(len(own), np.inf)
    others = squares.copy()
    others[rows, own] = np.iinfo(np.int64).max
    return own, np.sqrt(others.min(axis=1)) - least


def _block_of(table: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray]:
    """The vectors of a block, one per row, always in the same order, and their ids."""
    table = table.sort_by("row")
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1), table.column("vec_id")


def reassign(centroids: np.ndarray, shrunk: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A round for one block: its heaps after every vector whose gap is used up was measured again.

    ``shrunk`` tells for each centroid how far the gaps in its heap may have shrunk since the first
    round. A block without heaps, as in the first round, is measured as a whole. ``gained`` and
    ``change`` are what the number and the sum of a centroid's vectors grew by.
    """

    def run(block: pa.Table, heaps: pa.Table) -> pa.Table:
        vectors, _ = _block_of(block)
        heap: list[list[tuple[float, int]]] = [[] for _ in centroids]
        for row in heaps.select(["cluster", "gaps", "places"]).to_pylist():
            heap[row["cluster"]] = list(zip(row["gaps"], row["places"]))
        out: list[tuple[int, int]] = []
        if len(heaps):
            for cluster, entries in enumerate(heap):
                while entries and entries[0][0] <= shrunk[cluster] + MARGIN:
                    out.append((heappop(entries)[1], cluster))
            places, old = np.array(out, np.int64).reshape(-1, 2).T
        else:
            places, old = np.arange(len(vectors)), None
        new, gaps = nearest(vectors[places], centroids)
        for entry in zip((gaps + shrunk[new]).tolist(), places.tolist(), new.tolist()):
            heappush(heap[entry[2]], entry[:2])
        gained, change = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for clusters, sign in ((new, 1), (old, -1)):
            if clusters is not None:
                np.add.at(gained, clusters, sign)
                np.add.at(change, clusters, sign * vectors[places])
        return pa.table({
            "block": pa.array([block.column("block")[0].as_py()] * len(heap), pa.int64()),
            "cluster": pa.array(range(len(heap)), pa.int32()),
            "gaps": pa.array([[g for g, _ in h] for h in heap], pa.list_(pa.float64())),
            "places": pa.array([[p for _, p in h] for h in heap], pa.list_(pa.int32())),
            "gained": gained, "change": pa.array(change.tolist(), pa.list_(pa.int64())),
        })

    return run


def _members(centroids: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, heaps: pa.Table) -> pa.Table:
        vectors, ids = _block_of(block)
        cluster = np.zeros(len(vectors), np.int32)
        for row in heaps.select(["cluster", "places"]).to_pylist():
            cluster[row["places"]] = row["cluster"]
        apart = vectors - centroids[cluster]
        return pa.table({"vec_id": ids, "cluster": cluster, "distance": (apart * apart).sum(axis=1)})

    return run


def whole_vectors(embeddings: DataFrame, size: int, scale: float) -> DataFrame:
    """Those rows of ``embeddings`` (vec_id, embedding) that have ``size`` components, all finite, as
    ``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Components beyond ``LIMIT`` count as ``LIMIT``.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * scale))).cast("long"))
    return embeddings.where((F.size(v) == size) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in their order; repeated rows count as they come."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return np.array([r.vector for r in vectors.orderBy(digest, "vector").limit(clusters).collect()], np.int64)


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Assign the vectors of ``embeddings`` to centroids that move to the mean of their vectors, rounded
    down, in each of ``rounds``. Returns ``vec_id``, ``cluster`` and the squared ``distance``, and the centroids.

    Vectors of another size than ``size``, and those that are NULL or hold NULL or non-finite
    components, are left out. Repeated rows count each, and a vector at equal distances goes to the
    centroid of the smaller number. With fewer vectors than ``clusters``, each starts a cluster;
    without any, there are no rows and no centroids. A centroid without vectors stays where it is.
    """
    spark = embeddings.sparkSession
    vectors = stored(whole_vectors(embeddings, size, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    blocks = F.lit(vectors.count() // BLOCK + 1)
    dealt = bucketed(vectors.withColumn("block", F.pmod(F.xxhash64("row"), blocks)), "vector_blocks", "block").groupBy("block")
    heaps, shrunk = spark.createDataFrame([], _HEAPS), np.zeros(len(centroids))
    numbers, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for turn in range(rounds + 1):
        last = heaps.select(*_KEPT).groupBy("block")
        heaps = stored(dealt.cogroup(last).applyInArrow(reassign(centroids, shrunk), _HEAPS), "heaps")
        if turn == rounds:
            break
        change = F.array(*[F.sum(F.col("change")[i]) for i in range(size)])
        for row in heaps.groupBy("cluster").agg(F.sum("gained").alias("gained"), change.alias("change")).collect():
            numbers[row.cluster] += row.gained
            sums[row.cluster] += np.array(row.change, np.int64)
        moved = np.where(numbers[:, None] > 0, sums // np.maximum(numbers, 1)[:, None], centroids)
        drift = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        farthest = np.array([np.delete(drift, i).max(initial=0) for i in range(len(drift))])
        centroids, shrunk = moved, shrunk + drift + farthest
    members = dealt.cogroup(heaps.select(*_KEPT).groupBy("block")).applyInArrow(_members(centroids), "vec_id long, cluster int, distance long")
    return members, centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings, and add how far the vectors of each cluster, and all together, are from
    their centroids."""
    members, centroids = cluster_vectors(read_input(spark, folder, "embeddings"))
    members = stored(members, "members")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    of_cluster = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = of_cluster.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    totals = totals.crossJoin(F.broadcast(members.agg(F.sum("distance").alias("inertia"))))
    return members.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
