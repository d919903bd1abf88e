"""Score texts for toxicity after undoing disguises such as digits for letters.

Words are read as the output of a noisy channel. A disguised word (``1d10t``, ``i d i o t``,
``idiooot``) spans a lattice of readings: each sign may stand for a letter or for nothing, repeated
letters for one or two, and a gap between letters that stand alone for the end of a word or for
nothing. The Viterbi path through the lattice is the likeliest reading under a
language model of characters. Words are scored as restored.

What is learned: the character model from all texts, word beginnings that mark toxic texts from a
sample of labelled rows, and from the same sample how the marks of a text make up its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidepool.sources.tables import read_input

# Letters that the character model tells apart: ASCII and Latin-1. Anything else parts words.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, (*range(0xDF, 0xF7), *range(0xF8, 0x100))))
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
# Costs of the channel, as negative logarithms.
_DISGUISED, _DROPPED, _SHORTENED = 1.0, 2.0, 0.7
SAMPLE_ROWS = 30_000
STEMS = range(4, 9)
# Cached words of a task; beyond that it starts anew. Longer words hardly come again.
_CACHED, _CACHED_LENGTH = 400_000, 100

_WIDTH = 64
_CLASS = np.zeros(256, np.int64)
for _i, _c in enumerate(LETTERS, 1):
    _CLASS[ord(_c)] = _i
    if len(_c.upper()) == 1 and ord(_c.upper()) < 256:
        _CLASS[ord(_c.upper())] = _i
_NUMBER = {c: i for i, c in enumerate(LETTERS, 1)}

_SPACED = re.compile(r"(?<!\w)(?:[^\W_][ .\-_*]{1,2})+[^\W_](?!\w)")
_ODD = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|\d|(.)\1\1|^[@$(|!+€£¡]")
_ENDS = re.compile(r"^[^\w@$(|!+€£¡]+|[\W_]+$")


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three characters in a row, as one number, over all texts of a task."""
    counts = np.zeros(_WIDTH**3, np.int64)
    for batch in batches:
        for text in batch.column(0):
            if text.as_py():
                codes = np.frombuffer(f"  {text.as_py()} ".encode("utf-32-le", "replace"), np.uint32)
                kinds = np.where(codes < 256, _CLASS[np.minimum(codes, 255)], 0)
                triples = (kinds[:-2] * _WIDTH + kinds[1:-1]) * _WIDTH + kinds[2:]
                if len(triples) > 20_000:
                    counts += np.bincount(triples, minlength=len(counts))
                else:
                    np.add.at(counts, triples, 1)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["triple", "n"])


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each triple of characters occurs in the column ``text`` of all rows."""
    counts = np.zeros((_WIDTH,) * 3)
    rows = texts.select("text").mapInArrow(_count_characters, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # as many rows as there are triples of letters, at most
        counts.flat[row.triple] = row.n
    return counts


class Restorer:
    """Reads disguised words by the character model, in which the ``stems`` weigh as much as all else."""

    def __init__(self, counts: np.ndarray, stems: dict[str, float]) -> None:
        counts = counts.copy()
        totals = counts.sum(axis=2)
        for stem in stems:
            kinds = [0, 0, *(_NUMBER.get(c, 0) for c in stem)]
            for a, b, c in zip(kinds, kinds[1:], kinds[2:]):
                counts[a, b, c] += totals[a, b] + 1
        self.cost = -np.log((counts + 0.1) / (counts.sum(axis=2, keepdims=True) + 0.1 * _WIDTH))

    def read(self, word: str) -> str:
        """Likeliest reading of a lower-case word; what isn't disguised stays as it is."""
        word = _ENDS.sub("", word)
        return self._likeliest(word) if _ODD.search(word) else word

    def words(self, text: str) -> list[str]:
        """Words of a text in lower case; of letters that stand alone in a row, the likeliest words."""
        return _SPACED.sub(lambda m: self._likeliest(re.sub(r"[\W_]+", " ", m[0])), text.lower()).split()

    def _likeliest(self, signs: str) -> str:
        """The Viterbi path; a space among the signs may end a word or not."""
        # The letters of a path are linked from the last to the first.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        run, last = 0, ""
        for sign in signs:
            if sign != " ":
                run, last = run + 1 if sign == last else 0, sign
            choices = [(c, _DISGUISED) for c in READINGS.get(sign, "")]
            if sign == " ":
                choices = [("", 0.0), (" ", 0.0)]
            elif sign in _NUMBER:
                choices = [(sign, 0.0)] if run < 2 else []
                choices += [("", _SHORTENED)] if run else []
            elif not sign.isalnum() or run:
                choices.append(("", _DROPPED if run < 1 else 0.0))
            elif not choices:
                choices = [(sign, 0.0)]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, read) in paths.items():
                for letter, price in choices:
                    c = _NUMBER.get(letter, 0)
                    state = (b, c) if letter else (a, b)
                    total = cost + price + (self.cost[a, b, c] if letter else 0.0)
                    if state not in after or total < after[state][0]:
                        after[state] = (total, (read, letter) if letter else read)
            paths = after or paths
        read = min(((cost + self.cost[a, b, 0], read) for (a, b), (cost, read) in paths.items()), key=lambda p: p[0])[1]
        letters = []
        while read:
            read, letter = read
            letters.append(letter)
        return "".join(reversed(letters))


def stems_of(word: str) -> list[str]:
    """Beginnings of a word that may mark it; a word shorter than these only as a whole."""
    return [word[:n] for n in STEMS if n <= len(word)] or [word] * bool(word)


class Marks(dict):
    """What each word says for toxicity, computed when first asked for; 0 for most words."""

    def __init__(self, restorer: Restorer, stems: dict[str, float]) -> None:
        super().__init__()
        self.restorer, self.stems = restorer, stems

    def __missing__(self, word: str) -> float:
        if len(self) > _CACHED:
            self.clear()
        stems = stems_of(self.restorer.read(word))
        found = max(map(self.stems.get, stems, [0.0] * len(stems)), default=0.0)
        if len(word) <= _CACHED_LENGTH:
            self[word] = found
        return found

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The strongest mark of a text, how many different marks it has, and their part of its words."""
        words = set(self.restorer.words(text or ""))
        found = [m for m in map(self.__getitem__, words) if m]
        return max(found, default=0.0), math.log1p(len(found)), len(found) / (len(words) + 10)


def _count_stems(restorer: Restorer):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {_ENDS.sub("", w) for w in restorer.words(text)}
                counts[toxic].update({s for w in words for s in stems_of(w)})
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([counts[k][n] for n in names], pa.int64()) for k in (1, 0))], ["stem", "toxic", "clean"])

    return count


def _learn_stems(sample: DataFrame, toxic: int, clean: int, restorer: Restorer) -> dict[str, float]:
    """Word beginnings that surely occur more often in toxic texts, with the log of how much more."""
    counts = sample.mapInArrow(_count_stems(restorer), "stem string, toxic bigint, clean bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    more = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    return {r.stem: r.more for r in counts.where(more - 1.5 * doubt > 1.5).select("stem", more.alias("more")).collect()}


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a little shrinkage, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01, *[0.1] * features.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-9))
    return weights


class Classifier:
    """What scoring needs: the character model, marked stems and the weights of the features."""

    def __init__(self, counts: np.ndarray, stems: dict[str, float], weights: np.ndarray) -> None:
        self.counts, self.stems, self.weights = counts, stems, weights
        self._marks: Marks | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_marks": None}

    @property
    def marks(self) -> Marks:
        if self._marks is None:
            self._marks = Marks(Restorer(self.counts, self.stems), self.stems)
        return self._marks

    def score(self, text: str | None) -> float:
        total = float(self.weights[0] + np.dot(self.weights[1:], self.marks.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The character model takes all texts. Of the labelled rows it takes ``sample_rows``, drawn by a
    hash of their id; rows without id or label don't count, and of texts that are nearly the same one
    does. Without toxic rows every text gets the same low score.
    """
    spark = docs.sparkSession
    counts = character_counts(docs)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    # the least of all word hashes is the same for most copies of a text
    sketch = F.array_min(F.transform(F.split("text", r"\s+"), lambda w: F.xxhash64(w)))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")
    sample = sample.withColumn("sketch", sketch).dropDuplicates(["sketch", "toxic"]).select("text", "toxic").persist()
    toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    stems = _learn_stems(sample, toxic, total - toxic, Restorer(counts, {})) if toxic else {}
    marks = spark.sparkContext.broadcast(Classifier(counts, stems, np.zeros(4)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marks.value.marks.features(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], pa.float64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("toxic")], ["a", "b", "c", "toxic"])

    rows = np.array(sample.mapInArrow(features, "a double, b double, c double, toxic int").collect(), float).reshape(-1, 4)
    sample.unpersist()
    weights = _fit(rows[:, :3], rows[:, 3]) if toxic else np.array([-3.0, 0, 0, 0])
    return Classifier(counts, stems, weights)


def score(docs: DataFrame, classifier: Classifier, into: str = "score") -> DataFrame:
    """Add the toxicity of the column ``text`` to ``docs``, from 0 to 1. Empty and NULL texts have no
    marks and get the score of such texts."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(into, scores(F.col("text")))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, folder: str, docs: DataFrame) -> Classifier:
    """Learn from ``docs`` and the labels in ``folder``, save those of the fifth that is held out."""
    return train(docs, read_input(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, train_on_folder(spark, folder, docs))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
