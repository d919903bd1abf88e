"""Group documents that are nearly the same, by weighted minimum hashes of their word shingles.

A document is a bag of shingles: a shingle that occurs three times has weight 3. BagMinHash thinks
of each shingle's weight as a line on which points of a Poisson process fall as time goes by. Each
point belongs to one of the components of the signature, which takes the first point that falls
below the weight. Two documents agree in a component with the probability of their weighted Jaccard
similarity. The line is divided into stretches that double in length, each with its own process, so
a large weight costs a few stretches and not one process for each unit.

Texts whose signatures agree in a band of components may be similar. Such texts form families, in
which the exact similarity decides who is linked. A large family is compared block by block, with its
best connected texts in every block; texts that are then still apart from the bulk of their family are
compared with all of it. So every link counts, and no task gets more than two blocks.

Tables with a row for each text or band are merged in joins, so that none passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components, roots_of, with_more_edges
from tidepool.llm.fingerprints import shingles, spread
from tidepool.llm.scratch import stored
from tidepool.operators.aggregates import top_n_per_group
from tidepool.sources.tables import read_input

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 4
COMPONENTS = BANDS * ROWS
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bag_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of a text, ascending, and how often each occurs."""
    return np.unique(shingles(text, SHINGLE_WORDS), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures of bags that aren't empty: one row each, ``COMPONENTS`` times of points."""
    out = np.full((len(bags), COMPONENTS), np.inf)
    totals = np.array([counts.sum() for _, counts in bags], float)
    open_bags, patience = np.arange(len(bags)), np.log(COMPONENTS) + 2
    while len(open_bags):
        # until this time each component most likely has a point
        limits = patience * COMPONENTS / totals[open_bags]
        owner = np.repeat(open_bags, [len(bags[i][0]) for i in open_bags])
        limit = np.repeat(limits, [len(bags[i][0]) for i in open_bags])
        items = np.concatenate([bags[i][0] for i in open_bags])
        weights = np.concatenate([bags[i][1] for i in open_bags]).astype(np.int64)
        low, high = 0, 1
        while len(items):
            _throw(out, owner, items, weights, limit, low, high)
            more = weights > high
            owner, items, weights, limit = owner[more], items[more], weights[more], limit[more]
            low, high = high, 2 * high
        open_bags = open_bags[np.isinf(out[open_bags]).any(axis=1)]
        patience *= 2
    return out


def _throw(out: np.ndarray, owner: np.ndarray, items: np.ndarray, weights: np.ndarray, limit: np.ndarray, low: int, high: int) -> None:
    """Let points fall between weights ``low`` and ``high`` of each item until its time limit."""
    state = spread(items + np.array(high, np.uint64) * _GOLDEN)
    time = np.zeros(len(items))
    while len(items):
        state = spread(state + _GOLDEN)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (high - low)
        on = time <= limit
        owner, items, weights, limit, state, time = (x[on] for x in (owner, items, weights, limit, state, time))
        mark = spread(state ^ _GOLDEN)
        hit = low + (mark >> np.uint64(32)).astype(np.int64) % (high - low) < weights
        component = (mark[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS
        np.minimum.at(out, (owner[hit], component), time[hit])


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One fingerprint for each band of each signature."""
    parts = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)[None, :] * _GOLDEN
    for i in range(ROWS):
        out = spread(out + parts[:, :, i])
    return out


BLOCK = 250
HUBS = 10
_COLUMNS = 4096


def linked_in(bags: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """For each bag the least index among the bags that links connect it to."""
    # A shingle that occurs three times is three items, so that bags are compared as sets.
    items = [spread(np.repeat(s, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.uint64) * _GOLDEN) for s, n in bags]
    sizes = np.array([len(i) for i in items], np.float32)
    owner = np.repeat(np.arange(len(items)), sizes.astype(int))
    _, column, count = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(items), len(items)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        part = np.zeros((len(items), _COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return roots_of(common >= np.float32(similarity - 1e-6) * (sizes[:, None] + sizes[None, :] - common))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            bags = [bag_of(t.as_py()) for t in part.column("text")]
            filled = np.array([i for i, b in enumerate(bags) if len(b[0])], np.int64)
            if len(filled):
                bands = band_hashes(signatures([bags[i] for i in filled])).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(filled)), lists], ["key", "bands"])


def _link(table: pa.Table) -> pa.Table:
    """Links of all blocks in a table, each text with the first that it is connected to."""
    table = table.sort_by("block")
    keys, blocks = table.column("key").to_numpy(), table.column("block").to_numpy()
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    a, b = [], []
    for start, end in zip(starts, np.r_[starts[1:], len(blocks)]):
        own = keys[start:end]
        root = linked_in([bag_of(t.as_py()) for t in table.column("text").slice(start, end - start)])
        moved = root != np.arange(len(root))
        a.append(own[moved])
        b.append(own[root[moved]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _links_of(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within the blocks of ``placed`` (key, block)."""
    slots = F.lit(placed.count() // 2_000 + int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.join(texts.hint("merge"), "key").groupBy(F.pmod(F.xxhash64("block"), slots)).applyInArrow(lambda t: _link(t), "a bigint, b bigint")


def link_texts(texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Classes of texts that links of ``SIMILARITY`` or more connect: ``key``, ``root``, for those with links.

    ``texts`` has the fingerprint ``key`` of each text and its bytes ``text``; copies may repeat.
    """
    bands = stored(texts.mapInArrow(_sign, "key bigint, bands array<bigint>"), "bands").select("key", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("n"))
    buckets = stored(buckets.where("first <> last").select("band", "first", "n"), "buckets")
    near = stored(bands.join(buckets.hint("merge"), "band").groupBy("key", "first").agg(F.sum("n").alias("weight")), "candidates")
    families = components(near.select(F.col("key").alias("a"), F.col("first").alias("b")))
    weights = near.groupBy("key").agg(F.sum("weight").alias("weight"))
    sizes = stored(families.groupBy("root").agg(F.count("*").alias("size")), "families")
    members = stored(families.withColumnRenamed("id", "key").join(weights.hint("merge"), "key").join(sizes.hint("merge"), "root"), "members")

    part = lambda n: F.pmod(F.xxhash64("key"), F.ceil(F.col("size") / n))
    place = lambda *more: F.xxhash64("root", *more).alias("block")
    large = members.where(F.col("size") > block)
    hubs = top_n_per_group(large, ["root"], [F.col("weight").desc(), F.col("key")], HUBS, spread=F.xxhash64("key"))
    everywhere = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / block) - 1)))
    placed = members.withColumn("part", part(block)).select("key", place("part")).unionByName(everywhere.select("key", place("part"))).distinct()
    # only texts that may have links are moved again, once each
    one = stored(texts.join(members.select("key").hint("merge"), "key").dropDuplicates(["key"]), "texts")
    linked = components(_links_of(placed, one))
    if large.isEmpty():
        return linked.withColumnRenamed("id", "key")

    # Texts that the blocks left apart from the largest class of their family meet all its members.
    classes = linked.select(F.col("id").alias("key"), F.col("root").alias("class"))
    classes = stored(large.join(classes.hint("merge"), "key", "left").withColumn("class", F.coalesce("class", "key")), "classes")
    bulk = classes.groupBy("root", "class").agg(F.count("*").alias("n")).groupBy("root").agg(F.max(F.struct("n", "class")).alias("bulk"))
    apart = classes.join(bulk, "root").where(F.col("class") != F.col("bulk.class")).select("root", "key", "size")
    chunks = apart.groupBy("root").agg(F.ceil(F.count("*") / block).alias("chunks"))
    apart = stored(apart.join(chunks, "root").withColumn("chunk", F.pmod(F.xxhash64("key", F.lit(1)), F.col("chunks"))), "apart")
    all_parts = apart.withColumn("part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / block) - 1)))
    all_chunks = large.join(chunks, "root").withColumn("part", part(block)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    again = all_parts.select("key", place("part", "chunk")).unionByName(all_chunks.select("key", place("part", "chunk"))).distinct()
    return with_more_edges(linked, _links_of(again, one)).withColumnRenamed("id", "key")


def group_documents(docs: DataFrame, into: str = "duplicates") -> DataFrame:
    """Add the struct ``into`` to ``docs`` (doc_id, text): ``class_id``, the least doc_id of all documents that
    are copies or nearly so, directly or through others, and the ``group`` that it names.

    Texts are compared by their words with A-Z in lower case. A document without words, such as an empty
    or NULL text, is like no other. Rows without doc_id take part; a class of them alone has no class_id.
    """
    own = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), own.alias("text"), F.xxhash64(own).alias("key"))
    classes = stored(link_texts(keyed.select("key", "text")), "near_duplicates")
    worded = F.octet_length(F.trim(F.col("text").cast("string"), F.lit(" \t\n\r\f\x0b"))) > 0
    # Each different text is named once, so that the rows with their texts are moved a single time.
    first = keyed.where(worded).groupBy("key").agg(F.min("doc").alias("doc"))
    first = first.join(classes.hint("merge"), "key", "left").select("key", "doc", F.coalesce("root", "key").alias("group"))
    first = stored(first, "first_documents")
    least = first.groupBy("group").agg(F.min("doc").alias("class_id"))
    named = stored(first.join(least.hint("merge"), "group").select("key", "group", "class_id"), "classes")
    alone = F.struct(F.col("doc").alias("class_id"), F.xxhash64("doc", "key").alias("group"))
    found = F.when(F.col("group").isNull(), alone).otherwise(F.struct("class_id", "group"))
    return keyed.join(named.hint("merge"), "key", "left").select("row.*", found.alias(into))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that with the least doc_id."""
    found = group_documents(docs, "_duplicates")
    first = found.where(F.col("doc_id").eqNullSafe(F.col("_duplicates.class_id")))
    return first.withColumn("_group", F.col("_duplicates.group")).dropDuplicates(["_group"]).drop("_group", "_duplicates")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document, and whether it is the one of its class to keep."""
    found = group_documents(read_input(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "duplicates.class_id", F.col("doc_id").eqNullSafe(F.col("duplicates.class_id")).alias("kept"))
