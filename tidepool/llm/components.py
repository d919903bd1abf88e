"""Connected components of a graph that is as large as the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) the ``root`` of its component, one of its nodes: ``id``, ``root``.

    In each round every node joins that neighbour which has the least random draw, if less than its
    own, and edges are kept between the joined nodes only. A part of the nodes that is the same on
    average in any graph disappears with each new draw, so rounds grow with the logarithm of the size,
    for long chains too. Each draw serves two rounds: the first moves the centre of a star to its least
    node, and the second moves all others there, however many they are.

    Edges only get fewer, and the least draw is taken before rows are moved, so a node with very many
    neighbours costs one row for each task in the sums, and the joins on stored tables can split it.
    The tables joined grow with the graph, so they are merged and never broadcast: Spark judges them by
    their stored size, which says little of what many repeated ids take in the driver's memory.
    """
    edges, labels, turn = stored(edges.where("a <> b").select("a", "b"), "edges"), None, 0
    while True:
        draw = lambda node: F.xxhash64(F.lit(turn // 2), F.col(node))
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(F.struct(draw("b").alias("draw"), F.col("b").alias("node"))).alias("best")
        joined = near.groupBy(F.col("a").alias("id")).agg(best).select(
            "id", F.when(F.col("best.draw") < draw("id"), F.col("best.node")).otherwise(F.col("id")).alias("to"))
        joined = stored(joined, "joined")
        if labels is None:
            labels = joined.withColumnRenamed("to", "root")
        else:
            step = joined.withColumnRenamed("id", "root")
            labels = stored(labels.join(step.hint("merge"), "root", "left").select("id", F.coalesce("to", "root").alias("root")), "labels")
        left, right = (joined.select(F.col("id").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        moved = edges.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        edges = stored(moved.where("a <> b"), "edges")
        turn += 1
        if edges.isEmpty():
            return labels


def with_more_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """What ``components`` gave as ``labels`` for a graph, after it got more ``edges`` (a, b)."""
    ends = [labels.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
    known = edges.join(ends[0].hint("merge"), "a", "left").join(ends[1].hint("merge"), "b", "left")
    step = components(known.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
    moved = labels.join(step.select(F.col("id").alias("root"), F.col("root").alias("to")).hint("merge"), "root", "left")
    new = step.join(labels.select("id").hint("merge"), "id", "left_anti")
    return moved.select("id", F.coalesce("to", "root").alias("root")).unionByName(new)


def roots_of(links: np.ndarray) -> np.ndarray:
    """For each node of a small graph, given as a symmetric matrix, the least node it is connected to."""
    links = links | np.eye(len(links), dtype=bool)
    root = np.arange(len(links))
    while True:
        least = np.where(links, root[None, :], len(root)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least
