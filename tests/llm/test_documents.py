"""Operators on documents against brute-force versions, over small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import components, decontaminate, language_model, mixing, near_duplicates, repeats, toxicity

DOCS = "doc_id long, text string, source string, digest int, size int"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, and odd rows: NULLs, empty and very long texts, repeats."""
    passage, base = words(60, 1), words(150, 2)
    rows = [(i, words(80, 100 + i)) for i in range(12)]
    rows += [(20 + i, f"{words(20, 200 + i)} {passage} {words(30, 300 + i)}") for i in range(6)]
    rows += [(40 + i, " ".join(w if k != 20 + 9 * i else "changed" for k, w in enumerate(base.split()))) for i in range(8)]
    rows += [(60, base), (61, base), (62, base), (62, base), (63, None), (64, ""), (65, " \n "), (None, words(50, 9)), (66, "ab " * 9000)]
    return [(i, t, (None, "a", "b", "c")[(i or 0) % 4], 1, 2) for i, t in rows]


def test_repeated_passages(spark, texts):
    length, counts = repeats.LENGTH, Counter()
    data = [(row[0], (row[1] or "").encode()) for row in texts]
    for _, text in data:
        counts.update(text[i:i + length] for i in range(len(text) - length + 1))
    expected = Counter()
    for doc, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        expected[doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    docs = spark.createDataFrame(texts, DOCS)
    found = repeats.remove_repeats(docs, "digest_").select("doc_id", "digest_.*").drop("kept_text")
    assert Counter(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("group", [2, 1000])
def test_strings_of_large_groups_are_compared_too(spark, texts, group):
    rows = [(i, 0, (row[1] or "").encode()) for i, row in enumerate(texts)]
    runs = repeats.repeated_strings(spark.createDataFrame(rows, "doc long, check int, text binary"), group)
    found = {(r.doc, r.start + i) for r in runs.collect() for i in range(r.strings)}
    counts = Counter(t[i:i + repeats.LENGTH] for _, _, t in rows for i in range(len(t) - repeats.LENGTH + 1))
    assert found == {(d, i) for d, _, t in rows for i in range(len(t) - repeats.LENGTH + 1) if counts[t[i:i + repeats.LENGTH]] > 1}


def test_near_duplicates(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    found = {r.doc_id: r.class_id for r in near_duplicates.group_documents(docs).select("doc_id", "duplicates.class_id").collect()}
    assert {found[i] for i in (*range(40, 48), 60, 61, 62)} == {40}
    assert all(found[i] == i for i in (*range(12), *range(20, 26), 63, 64, 65, 66))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id between 40 and 62").count() == 1
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def test_near_duplicates_send_no_table_through_the_driver(spark, texts, monkeypatch):
    plans, stored = [], near_duplicates.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", noted)
    monkeypatch.setattr(components, "stored", noted)
    found = near_duplicates.group_documents(spark.createDataFrame(texts, DOCS))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_contamination(spark):
    passage = words(30, 5).replace("é", "f")
    rows = [(1, f"{words(40, 6)} {passage.upper()} {words(40, 7)}"), (2, words(50, 8)), (3, None), (4, ""), (5, "Short, item! " + words(100, 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, "short item"), (9, "..."), (None, None)], "item_id long, text string")
    for max_chars in (decontaminate.MAX_CHARS, 100):
        found = decontaminate.find_passages(docs, items, "f", max_chars=max_chars, cut=True).select("doc_id", "f.*")
        found = {r.doc_id: r for r in found.collect()}
        assert [(found[i].n_hit, found[i].items, found[i].contaminated) for i in range(1, 6)] == [
            (30, [7], True), (0, [], False), (0, [], False), (0, [], False), (2, [8], False)]
        assert passage.upper().split()[3] not in found[1].kept_text
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_passages(docs, items.limit(0)).where("passages.n_hit > 0").count() == 0


def test_language_model_is_a_distribution_and_beats_single_words(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    scores = language_model.text_scores(spark, medium).where("held_out and n_tokens > 0")
    total = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert total.model > total.base
    model = language_model.train(docs, order=3)
    words, ngrams = [bytes(r.token) for r in model.counts.collect()], model.ngrams.toArrow()
    text = docs.where("n_chars > 200").orderBy("doc_id").first().text.lower().encode().split()
    for state in (text[:0], text[:1], text[:2], text[5:7]):
        texts = [b" ".join([*state, w]) for w in (*words, b"neverseen")]  # the end of a text is a word too
        found = language_model.Ngrams.of(texts, 3, language_model._Keys())
        chances, _ = model.probabilities(found, ngrams)
        assert chances[found.place == len(state) + 1].sum() == pytest.approx(1, abs=1e-6)


def test_language_model_keeps_rare_ngrams_of_a_large_corpus(spark):
    common = [(i, "so it goes " * 20_000) for i in range(10)]
    docs = spark.createDataFrame([*common, *((20 + i, "a rare phrase") for i in range(3)), (30, "phrase"), (31, "rare")], "doc_id long, text string")
    model = language_model.train(docs)
    found = {r.doc_id: r.score for r in language_model.score(docs.where("doc_id >= 20"), model).collect()}
    # 3 of 15 texts start with "a", then each word and the end are all but certain
    assert found[20] > -1.5
    assert found[30] < found[20]


def test_language_model_scores_as_counted_by_hand(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).where("doc_id is not null").dropDuplicates(["doc_id"])
    model, counts = language_model.train(docs, order=3), Counter()
    lines = {r.doc_id: ["\n", *(r.text or "").split(), "\n"] for r in docs.collect()}
    for line in lines.values():
        counts.update((w,) for w in line[1:])
        counts.update(tuple(line[i:i + n]) for n in (2, 3) for i in range(len(line) - n + 1))
    followers: dict[tuple, list[int]] = {}
    for ngram, n in counts.items():
        if len(ngram) > 1 and n > 1:
            followers.setdefault(ngram[:-1], []).append(n)

    def chance(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] - model.discount) / model.tokens
        shorter, state = chance(ngram[1:]), ngram[:-1]
        if counts[state] < 2:
            return shorter
        arcs = followers.get(state, [])
        own = counts[ngram] - model.discount if counts[ngram] > 1 else 0
        return (own + (counts[state] - sum(arcs) + model.discount * len(arcs)) * shorter) / counts[state]

    for row in language_model.score(docs, model).collect():
        line = lines[row.doc_id]
        expected = sum(math.log10(chance(tuple(line[max(0, i - 2):i + 1]))) for i in range(1, len(line)))
        assert row.score == pytest.approx(expected, abs=1e-6)


def test_language_model_tells_words_apart_wherever_they_stand(monkeypatch):
    words = [b"a", b"a\0", b"a\0\0", b"abcdefgh", b"abcdefghi", b"ibcdefgha", b"x" * 16, b"x" * 24, b"12345678abcdefgh",
             b"abcdefgh12345678", *(b"%d" % i for i in range(100_000))]
    keys = language_model._Keys().of(pa.array(words))
    assert len(set(keys.tolist())) == len(words)
    assert language_model._Keys().of(pa.array(words[::-1]).slice(3)).tolist() == keys[::-1][3:].tolist()
    monkeypatch.setattr(language_model, "_WORDS_AT_ONCE", 7)
    assert language_model._Keys().of(pa.array(words[:50])).tolist() == keys[:50].tolist()
    assert language_model._Keys().of(pa.array([], pa.binary())).tolist() == []


def test_language_model_takes_large_corpora_in_rounds(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, DOCS).where("doc_id is not null").dropDuplicates(["doc_id"])
    batch = pa.RecordBatch.from_pydict({"text": [(r.text or "").encode() for r in docs.collect()]})
    counts = lambda turn, rounds: [k for b in language_model._count_ngrams(3, turn, rounds)([batch]) for k in b.column("key").to_pylist()]
    shares = [counts(turn, 4) for turn in range(4)]
    assert sorted(k for share in shares for k in share) == sorted(counts(0, 1))
    assert max(map(len, shares)) < len(counts(0, 1)) / 2
    scores = lambda: sorted(map(tuple, language_model.score(docs, language_model.train(docs)).collect()))
    at_once = scores()
    monkeypatch.setattr(language_model, "ROUND_BYTES", 1)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    assert scores() == at_once


def test_language_model_keeps_the_ngrams_of_a_slice_in_one_row(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, DOCS).where("doc_id is not null").dropDuplicates(["doc_id"])
    ngrams = lambda model: sorted(map(tuple, model.ngrams.collect()))
    at_once = language_model.train(docs)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 5_000)
    model = language_model.train(docs)
    slices = [language_model._joined([pa.scalar(bytes(r.key))]) for r in model.table.orderBy("slice").collect()]
    assert at_once.table.count() == 1 and len(slices) == model.slices > 5
    keys = [k for keys in slices for k in keys.tolist()]
    assert keys == sorted(set(keys))
    assert max(map(len, slices)) < len(keys) / 2
    assert ngrams(model) == ngrams(at_once)


def test_language_model_without_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    scores = language_model.score(docs, language_model.train(docs.limit(0))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.score, r.base_score) for r in scores] == [(1, 0, 0.0, 0.0), (3, 0, 0.0, 0.0)]


def test_toxicity_on_held_out_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    found = toxicity.toxicity_scores(spark, medium).join(labels, "doc_id").where("held_out")
    right = found.where("predicted = toxic").count()
    assert right >= 0.95 * found.count()


def test_disguised_words_are_restored(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    restorer = toxicity.Restorer(toxicity.character_counts(docs), {"moron": 3.0, "stupid": 3.0})
    # disguises made up for the test
    assert [restorer.read(w) for w in ("m0r0n", "$tupid", "mooooron", "plain", "")] == ["moron", "stupid", "moron", "plain", ""]
    assert restorer.words("so m o r o n it") == ["so", "moron", "it"]
    assert restorer.words("you are a m o r o n") == ["you", "are", "a", "moron"]
    assert restorer.words("s t u p i d m o r o n") == ["stupid", "moron"]
    assert restorer.read("m0r0n" + "-" * 50 + "s") == "morons"


def test_short_and_rare_words_mark_a_text(spark):
    # invented words stand for insults
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=9)) for _ in range(20))
    rows = [(i, f"{text()} {'zug' if i % 150 else 'quxxol'}", 1) for i in range(1, 901)]
    rows += [(1000 + i, text(), 0) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    stems = toxicity.train(docs, docs.select("doc_id", "toxic")).stems
    assert "zug" in stems and "quxx" in stems


def test_mix_meets_targets(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    sizes = Counter()
    for _, text, source, *_ in texts:
        sizes[source] += len((text or "").split())
    totals = {r.source_size: (r.target, r.taken) for r in mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    assert set(totals) == set(sizes.values())
    assert sum(t for t, _ in totals.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken - target) <= 5 + 0.01 * target for target, taken in totals.values())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    rows = [(i, words(3000, i), "large") for i in range(60)] + [(100 + i, words(60, i), None) for i in range(5)] + [(200, words(900, 7), "b")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=500)
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source_size for r in totals} == {180_000, 300, 900}
    assert all(abs(r.taken - r.target) <= 5 + 0.01 * r.target for r in totals)
