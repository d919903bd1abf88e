"""Score texts under an n-gram model, run as a weighted automaton with failure arcs.

States are contexts: the n-grams that the training texts hold at least ``MIN_ARC_COUNT`` times. A word
follows an arc of its state if the model knows it there; else the failure arc leads to the next shorter
context at the price of its backoff weight. At the root every word of the training texts has its own
probability, and all unseen words share what the discount has left. The state after a word is the
longest known n-gram that ends with it, so all words of many texts take their arcs at once.

The automaton grows with the corpus and is a table, never held as a whole. Texts are put in blocks of
bounded size, and each block gets the arcs and backoff weights of the n-grams in it through a join.

The keys of n-grams are cut into slices, ranges of about equal size. N-grams are counted, stored and
looked up slice by slice, and travel as sorted arrays of a slice's keys and not as rows of their own,
which would take several times as long.

Texts hold several times as many n-grams as bytes to spare on disk, most of them once. So n-grams are
counted and looked up in rounds, each of which takes a share of them and leaves only its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.scratch import passing_folder, scratch_folder, shuffles_removed, stored
from tidepool.sources.tables import read_input

# Ends every text, and is the context of its first word. White space is never part of a word.
END = b"\n"
ORDER = 3
# An n-gram seen once tells nothing about the next text.
MIN_ARC_COUNT = 2
DISCOUNT = 0.75
BLOCK_BYTES = 4_000_000
# Bytes of training text for each slice of keys.
SLICE_BYTES = 16_000_000
# Bytes of text that a task takes at a time, which bounds its memory.
_PIECE_BYTES = 2_000_000
# Rounds for large corpora, and the bytes of text that a round takes at least.
ROUNDS = 4
ROUND_BYTES = 16_000_000
# The key of an n-gram is a polynomial of its words' keys. With 64 bits, less than one pair of the
# n-grams of a few billion words is expected to share a key.
_FACTOR = np.int64(0x1E3779B97F4A7C15)
# Odd factors that change about half of a product's bits, and masks for the first 0 to 8 bytes of a number.
_MIXERS = np.array([0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15], np.uint64)
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# So many words get their keys at a time, which bounds memory.
_WORDS_AT_ONCE = 50_000
_FACTS = ("key", "n", "arcs", "followed")
_SLICED_FACTS = "slice int, key binary, n binary, arcs binary, followed binary"


def _words(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray]:
    """All words of UTF-8 texts with A-Z in lower case, and how many each text has."""
    lower = pc.ascii_lower(pa.array([t or b"" for t in texts], pa.binary()).view(pa.string()))
    found = pc.ascii_split_whitespace(lower)
    words = found.flatten()
    whole = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word there
    sizes = np.bincount(pc.list_parent_indices(found).filter(whole).to_numpy(), minlength=len(texts))
    return words.filter(whole).view(pa.binary()), sizes


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread each change of a number over all of its bits."""
    for factor in _MIXERS:
        numbers = (numbers ^ (numbers >> np.uint64(32))) * factor
    return numbers ^ (numbers >> np.uint64(32))


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct one of sorted ``keys`` starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)  # for large numbers of random keys many times faster than np.unique
    return keys[_starts(keys)]


def _summed(keys: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys`` in order, and for each the sums of its ``numbers``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    return [keys[starts], *(np.add.reduceat(n[order], starts) if len(starts) else n for n in numbers)]


def _sliced(slices: int, key: np.ndarray, **numbers: np.ndarray) -> pa.RecordBatch:
    """A row for each slice that holds some of the sorted keys ``key``: its number, and arrays of its keys and
    their ``numbers`` as bytes."""
    edges = np.array([i * 2**64 // slices - 2**63 for i in range(1, slices)], np.int64)
    cuts = [(i, at) for i, at in enumerate(pairwise([0, *np.searchsorted(key, edges), len(key)])) if at[0] < at[1]]
    columns = {"key": key} | numbers
    parts = [pa.array([c[low:high].tobytes() for _, (low, high) in cuts], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in cuts], pa.int32()), *parts], ["slice", *columns])


def _joined(arrays: Iterable[pa.Scalar]) -> np.ndarray:
    """The numbers of arrays that are stored as bytes, one array behind the other."""
    return np.concatenate([np.empty(0, np.int64), *(np.frombuffer(a.as_buffer(), np.int64) for a in arrays)])


def _size(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _rounds(size: int) -> int:
    return min(ROUNDS, size // ROUND_BYTES + 1)


class _Keys:
    """Gives words their keys, numbers of 64 bits."""

    def of(self, words: pa.Array) -> np.ndarray:
        some = range(0, len(words), _WORDS_AT_ONCE)
        return np.concatenate([np.empty(0, np.int64), *(self._of(words.slice(i, _WORDS_AT_ONCE)) for i in some)])

    def _of(self, words: pa.Array) -> np.ndarray:
        """Each word's key is the mixed sum of its bytes, eight at a time, each mixed with its place."""
        _, offsets, data = words.buffers()
        edges = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        text = np.zeros(edges[-1] - edges[0] + 8, np.uint8)
        text[:-8] = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]
        eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # those that start at each byte
        sizes = np.diff(edges)
        parts = (sizes + 7) // 8
        first = np.cumsum(parts) - parts
        place = np.arange(parts.sum()) - np.repeat(first, parts)
        left = np.repeat(sizes, parts) - 8 * place
        found = eights[np.repeat(edges[:-1] - edges[0], parts) + 8 * place] & _FIRST_BYTES[np.minimum(left, 8)]
        sums = np.add.reduceat(_mixed(found + place.astype(np.uint64) * _MIXERS[0]), first)
        return _mixed(sums + sizes.astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of some texts, which lie one behind the other, each after an ``END`` of its own.

    ``keys[n - 1][i]`` is the key of the n words up to the i-th, if ``place[i]``, its place in the text,
    is ``n - 1`` or more."""

    keys: list[np.ndarray]
    place: np.ndarray

    @staticmethod
    def of(texts: list[bytes | None], order: int, known: _Keys) -> Ngrams:
        found, counts = _words(texts)
        sizes = counts + 2
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        words = np.full(len(place), known.of(pa.array([END]))[0])
        words[(place > 0) & (place <= np.repeat(counts, sizes))] = known.of(found)
        keys = [words]
        for _ in range(1, order):
            keys.append(np.r_[words[:1], keys[-1][:-1] * _FACTOR + words[1:]])
        return Ngrams(keys, place)


def _pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes | None]]:
    piece, size = [], 0
    for text in texts:
        piece.append(text.as_py())
        size += len(piece[-1] or b"")
        if size > _PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


@dataclass(frozen=True)
class Model:
    """An automaton as a table, and the totals of its training texts.

    ``counts`` has each ``token`` and how often it occurs, ``n``. ``ngrams`` has by ``key`` how often a
    word or n-gram occurs, ``n``, how many ``arcs`` it has as a state, and how often words ``followed``
    them. ``table`` has the same in a row for each of the ``slices``."""

    counts: DataFrame | None
    table: DataFrame | None
    slices: int
    tokens: int
    words: int
    discount: float
    order: int

    @property
    def ngrams(self) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({c: _joined(batch.column(c)) for c in _FACTS})

        return self.table.select(*_FACTS).mapInArrow(rows, ", ".join(f"{c} bigint" for c in _FACTS))

    def probabilities(self, found: Ngrams, ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word after those before it, and how often it occurs in the training texts.

        ``ngrams`` has the rows of the model's table for all n-grams in ``found``, or more."""
        facts = [np.append(ngrams.column(c).to_numpy(), 0) for c in ("n", "arcs", "followed")]
        known = ngrams.column("key").to_numpy()
        by_key = np.append(np.argsort(known), len(known))
        known = np.append(known[by_key[:-1]], 0)

        def rows(keys: np.ndarray, where: np.ndarray) -> np.ndarray:
            at = np.full(len(keys), len(by_key) - 1)
            asked = np.flatnonzero(where)
            asked = asked[np.argsort(keys[asked])]  # in order they are found several times faster
            place = np.searchsorted(known[:-1], keys[asked])
            at[asked] = np.where(known[place] == keys[asked], by_key[place], len(by_key) - 1)
            return at

        at = rows(found.keys[0], found.place >= 0)
        single = facts[0][at]
        unseen = self.discount * self.words / self.tokens if self.tokens else 1.0
        chance = np.where(single > 0, (single - self.discount) / max(self.tokens, 1), unseen)
        for n in range(2, self.order + 1):
            seen, arcs, followed = (fact[np.r_[len(by_key) - 1, at[:-1]]] for fact in facts)  # of the state before
            state = (found.place >= n - 1) & (seen >= MIN_ARC_COUNT)
            at = rows(found.keys[n - 1], state)  # what follows a rarer state is no arc
            arc = np.maximum(facts[0][at] - self.discount, 0)
            failure = seen - followed + self.discount * arcs
            chance = np.where(state, (arc + failure * chance) / np.maximum(seen, 1), chance)
        return chance, single


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = _Keys()
    for batch in batches:
        for piece in _pieces(batch.column(0)):
            tokens = _words(piece)[0].value_counts()
            names = pa.concat_arrays([tokens.field("values"), pa.array([END])])
            times = np.append(tokens.field("counts").to_numpy(), len(piece))
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(keys.of(names)), pa.array(times, pa.int64())], ["token", "key", "n"])


def _count_ngrams(order: int, turn: int, rounds: int):
    """Counts of the n-grams of two words or more whose ``turn`` it is, each with the key of its state: all
    but the last word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Keys()
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                found = Ngrams.of(piece, order, known)
                for n in range(2, order + 1):
                    ends = np.flatnonzero((found.place >= n - 1) & (found.keys[n - 1] % rounds == turn))
                    keys = found.keys[n - 1][ends]
                    by_key = np.argsort(keys)  # many times faster than np.unique with an index
                    keys, ends = keys[by_key], ends[by_key]
                    first = _starts(keys)
                    times, states = np.diff(first, append=len(keys)), found.keys[n - 2][ends[first] - 1]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(states), pa.array(times)], ["key", "state", "n"])

    return count


def _in_slices(slices: int, count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """What ``count`` yields, each batch in the order of its keys, by slices."""
    return lambda batches: (_sliced(slices, **{c: b.column(c).to_numpy() for c in b.schema.names}) for b in count(batches))


def _find_arcs(slices: int) -> Callable[[pa.Table], pa.Table]:
    """Facts of the n-grams in a slice that are frequent enough for an arc, and of the states of these arcs."""

    def find(table: pa.Table) -> pa.Table:
        keys, states, times = (_joined(table.column(c)) for c in ("key", "state", "n"))
        by_key = np.argsort(keys)
        keys, states = keys[by_key], states[by_key]
        first = _starts(keys)
        times = np.add.reduceat(times[by_key], first)
        frequent = times >= MIN_ARC_COUNT
        keys, states, times = keys[first][frequent], states[first][frequent], times[frequent]
        none = np.zeros_like(keys)
        from_states, arcs, followed = _summed(states, np.ones_like(states), times)
        return pa.Table.from_batches([
            _sliced(slices, keys, n=times, arcs=none, followed=none),
            _sliced(slices, from_states, n=np.zeros_like(from_states), arcs=arcs, followed=followed)])

    return find


def _word_facts(slices: int):
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = _summed(batch.column("key").to_numpy(), batch.column("n").to_numpy())
            yield _sliced(slices, keys, n=times, arcs=np.zeros_like(keys), followed=np.zeros_like(keys))

    return facts


def _merge_facts(table: pa.Table) -> pa.Table:
    """All facts of a slice, in one row."""
    facts = dict(zip(_FACTS, _summed(*(_joined(table.column(c)) for c in _FACTS))))
    return pa.table({"slice": table.column("slice")[:1]} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in facts.items()})


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Fit a model of n-grams up to ``order`` words to the column ``text`` of all rows.

    A NULL text is empty, and an empty text is an end alone. Without rows every text scores 0.
    """
    spark, texts = texts.sparkSession, texts.select(F.col("text").cast("string").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_words, "token binary, key bigint, n bigint").groupBy("token", "key")
    with shuffles_removed(spark):
        counts = stored(counts.agg(F.sum("n").alias("n")), "words")
    times = lambda k: F.count_if(F.col("n") == k)
    total, words, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), times(1), times(2)).first()
    discount = min(DISCOUNT, max(0.01, once / (once + 2 * twice))) if once else 0.01

    size = _size(texts)
    rounds, slices = _rounds(size), size // SLICE_BYTES + 1
    with shuffles_removed(spark), passing_folder(spark, "arcs") as arcs:
        for turn in range(rounds):
            longer = texts.mapInArrow(_in_slices(slices, _count_ngrams(order, turn, rounds)), "slice int, key binary, state binary, n binary")
            longer.groupBy("slice").applyInArrow(_find_arcs(slices), _SLICED_FACTS).write.mode("append").parquet(arcs)
        facts = counts.select("key", "n").mapInArrow(_word_facts(slices), _SLICED_FACTS)
        facts = facts.unionByName(spark.read.schema(_SLICED_FACTS).parquet(arcs))
        table = stored(facts.groupBy("slice").applyInArrow(_merge_facts, _SLICED_FACTS), "ngrams")
    return Model(counts.select("token", "n"), table, slices, total, words, discount, order)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score the column ``text`` of ``docs`` (doc_id, text, any row twice or more): ``doc_id``,
    ``n_tokens`` with the end, ``n_known`` of them in the training texts, ``score`` under the model, and
    ``base_score`` under single words with 0.1 added to each count."""
    docs = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    size = _size(docs)
    blocks = F.lit(size // BLOCK_BYTES + 1)
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), blocks))
    id_type = placed.schema["doc_id"].dataType.simpleString()
    facts = Model(None, None, model.slices, model.tokens, model.words, model.discount, model.order)

    def ngrams_in(table: pa.Table) -> pa.Table:
        known, keys = _Keys(), []
        for piece in _pieces(table.column("text")):
            found = Ngrams.of(piece, facts.order, known)
            keys += [_distinct(k[found.place >= n]) for n, k in enumerate(found.keys)]
            keys.append(found.keys[0][:1])  # the state in which a text starts
        needed = _sliced(facts.slices, _distinct(np.concatenate(keys)))
        return pa.Table.from_batches([needed]).add_column(0, "block", pa.repeat(table.column("block")[0], len(needed)))

    def look_up(needed: pa.Table, known: pa.Table) -> pa.Table:
        """The facts of a slice that each block needs."""
        columns = [_joined(known.column(c)) for c in _FACTS]
        found = []
        for keys in needed.column("key"):
            keys = _joined([keys])
            at = np.searchsorted(columns[0], keys)
            at = at[np.append(columns[0], 0)[at] == keys] if len(columns[0]) else at[:0]
            found.append([c[at].tobytes() for c in columns])
        return pa.table({"block": needed.column("block")} | {c: pa.array(v, pa.binary()) for c, v in zip(_FACTS, zip(*found) if found else [()] * 4)})

    def score_block(texts: pa.Table, ngrams: pa.Table) -> pa.Table:
        ngrams = pa.table({c: _joined(ngrams.column(c)) for c in _FACTS})
        base_total = facts.tokens + 0.1 * (facts.words + 1)
        keys, rows = _Keys(), []
        for piece in _pieces(texts.column("text")):
            found = Ngrams.of(piece, facts.order, keys)
            chance, n = facts.probabilities(found, ngrams)
            model_log, base_log = np.log10(chance), np.log10((n + 0.1) / base_total)
            starts = np.flatnonzero(found.place == 0)
            for start, end in zip(starts + 1, np.r_[starts[1:], len(n)]):
                here = slice(start, end)
                rows.append((end - start, np.count_nonzero(n[here]), math.fsum(base_log[here]), math.fsum(model_log[here])))
        columns = list(zip(*rows)) or [(), (), (), ()]
        names = ("n_tokens", "n_known", "base_score", "score")
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table({"doc_id": texts.column("doc_id")} | {k: pa.array(c, t) for k, c, t in zip(names, columns, types)})

    # Texts and all that is looked up for them lie on disk together, and more rounds cost little here.
    spark, rounds = docs.sparkSession, 2 * _rounds(size)
    schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = f"{scratch_folder(spark, 'scores')}/table"
    with shuffles_removed(spark):
        for turn in range(rounds):
            texts = placed.where(F.col("block") % rounds == turn)
            needed = texts.groupBy("block").applyInArrow(ngrams_in, "block bigint, slice int, key binary")
            known = needed.groupBy("slice").cogroup(model.table.groupBy("slice")).applyInArrow(look_up, _SLICED_FACTS.replace("slice int", "block bigint"))
            scored = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score_block, schema)
            scored.write.mode("append").parquet(scores)
    return spark.read.schema(schema).parquet(scores)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a model of nine tenths of them; the rest is held out."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
