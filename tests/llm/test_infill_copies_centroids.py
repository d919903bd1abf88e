"""Infilling, exact copies and centroids against brute-force versions, over small rows made up here."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import centroids, digest_index, infill
from tidepool.llm.scratch import scratch_folder

DOCS = "doc_id long, text string, infill int, digest string"
TEXTS = [
    None, "", " ", "one", " one", "one ", "a b\tc\n\nd  ", "é ü x 語 <x> <", "has <S> inside", "<P", "P> <", "< S> <M",
    "word " * 30_000, "a b c d e f g", "a b c d e f g", "a  b c d e f g", "\x0b\x0c", "\x85 \xa0", "🙂 🙂🙂 🙂",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS * 8)] + [(3, "one", 1, "x"), (None, "no id here", 1, "x"), (None, "one", 1, "x")]
    return spark.createDataFrame(rows, DOCS)


def rearranged(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if draws[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


def test_infill(docs):
    found = infill.add_infill(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.withColumn("back", infill.restored("infill.output", "infill.form")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row.infill) == rearranged(row.doc_id, row.text or "")
        assert row.back == (row.text or "")
    assert {row.infill.form for row in rows} == {"plain", "psm", "spm"}
    assert infill.add_infill(docs.limit(0)).count() == 0


def test_blocks_change_places():
    buffer = bytearray(b"..abcXY..")
    infill.exchange(buffer, 2, 5, 7)
    assert buffer == b"..XYabc.."
    infill.exchange(buffer, 2, 4, 7)
    assert buffer == b"..abcXY.."


def dense(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_of_all_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    sizes = Counter(dense(text) for _, text in rows)
    best: dict[str, tuple] = {}
    for doc_id, text in rows:
        entry = (-len(text), doc_id is None, doc_id or 0)
        best[dense(text)] = min(best.get(dense(text), entry), entry)
    expected = Counter()
    for doc_id, text in rows:
        _, without, keep = best[dense(text)]
        keep = None if without else keep
        expected[doc_id, keep, sizes[dense(text)], doc_id == keep, hashlib.sha256(dense(text).encode()).hexdigest()] += 1
    assert Counter(map(tuple, digest_index.exact_copies(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("frequent", [1, 1000])
def test_frequent_and_rare_texts_are_found_alike(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(digest_index, "FREQUENT", frequent)
    index = digest_index.DigestIndex.open(spark, scratch_folder(spark, "index"))
    rows = digest_index.text_digests(docs)
    index.add(rows)
    found = digest_index.find_copies(rows, index)
    assert found.count() == docs.count()
    assert found.where("kept").select("digest").distinct().count() == len({dense(t) for t in TEXTS}) + 1


def test_later_loads_lose_what_the_index_has(spark):
    root = scratch_folder(spark, "index")
    load = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    first = digest_index.DigestIndex.open(spark, root, buckets=5)
    batch = load((5, "a b", "x"), (4, "ab", "x"), (6, "c", "x"), (7, None, "x"), (8, "", "x"))
    assert {r.doc_id for r in digest_index.drop_copies(batch, first).collect()} == {5, 6, 7}
    again = digest_index.DigestIndex.open(spark, root)  # as another process finds it
    assert again.buckets == 5
    kept = digest_index.drop_copies(load((1, "a   b", "x"), (2, "new", "x"), (3, "c", "x"), (None, "ne w ", "x"), (None, "c", "x")), again)
    assert kept.columns == batch.columns
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(None, "ne w ")]
    assert {r.doc_id for r in digest_index.drop_copies(batch, again).collect()} == {5, 6, 7}
    assert again.entries().count() == 4
    assert digest_index.drop_copies(batch.limit(0), again).count() == 0


def test_index_is_joined_where_it_lies(spark):
    index = digest_index.DigestIndex.open(spark, scratch_folder(spark, "index"))
    rows = digest_index.text_digests(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    index.add(rows)
    plan = rows.join(index.entries().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, size: int) -> tuple[list[tuple], list[list[int]]]:
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    key = lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    middle = [v for _, v in sorted(whole, key=key)[:clusters]]
    for turn in range(rounds + 1):
        found = []
        for i, v in whole:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in middle]
            found.append((i, apart.index(min(apart)), min(apart)))
        for c in range(len(middle) if turn < rounds else 0):
            own = [v for (_, v), (_, cluster, _) in zip(whole, found) if cluster == c]
            if own:
                middle[c] = [sum(x) // len(own) for x in zip(*own)]
    return found, middle


@pytest.mark.parametrize("scale", [1, 1e5])
def test_clusters(spark, monkeypatch, scale):
    monkeypatch.setattr(centroids, "BLOCK", 100)
    draw = np.random.default_rng(3)
    rows = [(i, (scale * draw.choice([-0.3, 0, 0.2, 0.7], 6)).tolist()) for i in range(400)]  # many ties
    rows += [(400 + i, (scale * draw.normal(size=6)).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("-inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    members, middle = centroids.cluster_vectors(vectors, clusters=9, rounds=6, size=6)
    expected, expected_middle = plain_clusters(rows, 9, 6, 6)
    assert sorted(map(tuple, members.collect())) == sorted(expected)
    assert middle.tolist() == expected_middle


def test_only_vectors_with_used_up_gaps_are_measured_again(monkeypatch):
    import pyarrow as pa
    draw = np.random.default_rng(4)
    middle = np.array([[0, 0], [1000, 0], [0, 1000]])
    vectors = middle[draw.integers(0, 3, 500)] + draw.integers(-100, 100, (500, 2))
    block = pa.table({"block": np.zeros(500, np.int64), "row": np.arange(500), "vec_id": np.arange(500), "vector": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    none = pa.table({"block": [], "cluster": [], "gaps": [], "places": []})
    heaps = centroids.reassign(middle, np.zeros(3))(block, none)
    measured = []
    nearest = centroids.nearest
    monkeypatch.setattr(centroids, "nearest", lambda v, c: measured.append(len(v)) or nearest(v, c))
    centroids.reassign(middle + 5, np.full(3, 15.0))(block, heaps)
    assert measured == [0]
    centroids.reassign(middle + 300, np.full(3, 850.0))(block, heaps)
    assert 0 < measured[1] < 500


def test_few_and_no_vectors(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [0.5] * 64, 3), (2, [-1e300] * 64, 3)], "vec_id long, embedding array<double>, cluster int")
    members, middle = centroids.cluster_vectors(vectors)
    assert len(middle) == 2 and {(r.vec_id, r.distance) for r in members.collect()} == {(1, 0), (2, 0)}
    vectors.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroids.clustered_vectors(spark, str(tmp_path)).count() == 0


def test_clusters_of_all_embeddings(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected, middle = plain_clusters(rows, 40, 5, 64)
    total, sums = sum(d for *_, d in expected), Counter()
    for _, cluster, distance in expected:
        sums[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    assert sorted(map(tuple, centroids.clustered_vectors(spark, small).collect())) == sorted(
        (i, c, d, sums[c], total, digests[c]) for i, c, d in expected)
