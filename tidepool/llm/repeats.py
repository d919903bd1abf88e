"""Remove passages that occur more than once in a corpus, by prefix-free parsing.

A suffix array of the whole corpus would show every repeated string, since suffixes that begin alike
stand next to each other. Prefix-free parsing gets there without sorting the corpus: a rolling hash
picks triggers, which cut the texts into phrases at the same places wherever the same text stands.
Repetitive text then is a short dictionary of phrases and a parse, and a suffix of the corpus is a
suffix of a phrase followed by a suffix of the parse.

Here only suffixes that share their first ``LENGTH`` bytes matter, so of their order only these
classes are kept, named by fingerprints. A trigger is the least hash within ``REACH`` bytes; thus
every string of ``LENGTH`` bytes has one of its own, at a place that the string alone decides, with
``LENGTH - REACH`` bytes after it that belong to the string.

* Parse: if what follows a trigger occurs nowhere else, neither do its strings. Most text ends here.
* Dictionary: phrases that agree in all their strings are one entry. An entry with two places or more
  has only repeated strings, which settles the inside of every repeated passage.
* Only entries that share a trigger but differ, as at the ends of passages, have their suffixes
  compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.fingerprints import Rolling, spread
from tidepool.llm.scratch import stored
from tidepool.sources.tables import read_input

LENGTH = 200
REACH = 128
CELL = 16
_GRAM = 16
# Bytes that are worked on at a time; longer texts go piece by piece.
_PIECE = 1 << 17


class Piece(Rolling):
    """A few texts that stand one after the other."""

    def triggers(self) -> np.ndarray:
        """For each place the trigger of the string that starts there."""
        at = np.arange(len(self.sums) - _GRAM, dtype=np.int64)
        # the hash with the place in its low bits: the least is unique, and the first of equals
        best = (self.prints(at, at + _GRAM) & ~np.uint64((1 << 22) - 1)) | at.astype(np.uint64)
        span = 1
        while span < REACH:
            step = min(span, REACH - span)
            best = np.minimum(best[:-step], best[step:])
            span += step
        return (best & np.uint64((1 << 22) - 1)).astype(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int, int]]]]:
    """Bytes to work on, with (text, its offset there, first string, last string + 1) for each text in
    them. A long text is cut so that each string lies in one piece."""
    held: list[bytes] = []
    places, size = [], 0
    for n, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, _PIECE):
            part = text[start:start + _PIECE + LENGTH - 1]
            if size + len(part) > 2 * _PIECE:
                yield np.frombuffer(b"".join(held), np.uint8), places
                held, places, size = [], [], 0
            held.append(part)
            places.append((n, start - size, size, size + len(part) - LENGTH + 1))
            size += len(part)
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), places


# A text goes by the fingerprints of its id and of itself, which any type of id and NULL have.
_TEXT = ["doc", "check"]
_PHRASES = pa.schema([("doc", pa.int64()), ("check", pa.int32()), ("start", pa.int32()), ("strings", pa.int32()),
                      ("parse", pa.int64()), ("phrase", pa.int64())])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each phrase: where its strings start and how many they are, the fingerprint of what
    follows its trigger (``parse``), and that of all its strings (``phrase``)."""
    for batch in batches:
        ids, checks = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
        for data, places in _pieces([t.as_py() for t in batch.column("text")]):
            piece = Piece(data)
            triggers = piece.triggers()
            starts = np.concatenate([np.arange(p[2], p[3]) for p in places])
            owner = np.repeat(np.arange(len(places)), [p[3] - p[2] for p in places])
            trigger = triggers[starts]
            new = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])])
            first, last, trigger, owner = starts[new], starts[np.r_[new[1:], len(starts)] - 1], trigger[new], owner[new]
            parse = piece.prints(trigger, trigger + (LENGTH - REACH))
            # the same bytes around a trigger at another distance are another phrase
            phrase = spread(piece.prints(first, last + LENGTH) + (trigger - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            texts = np.array([p[0] for p in places])[owner]
            offset = np.array([p[1] for p in places])[owner]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[texts]), pa.array(checks[texts]), pa.array((first + offset).astype(np.int32)),
                pa.array((last - first + 1).astype(np.int32)), pa.array(parse.view(np.int64)), pa.array(phrase.view(np.int64)),
            ], schema=_PHRASES)


# Bits of the filter that tells which triggers may repeat. Its size is fixed: with more triggers it
# lets more pass, which costs time and changes nothing in the result.
_FILTER_BITS = 27
_SLICE_BITS = 20


def _bit(column: str) -> Column:
    return F.col(column).bitwiseAND((1 << _FILTER_BITS) - 1)


def _filter_of(triggers: DataFrame) -> np.ndarray:
    """A bit map of the column ``parse``, put together slice by slice in the tasks."""

    def pack(table: pa.Table) -> pa.Table:
        bits = table.column("bit").to_numpy()
        flags = np.zeros(1 << _SLICE_BITS, bool)
        flags[bits & ((1 << _SLICE_BITS) - 1)] = True
        return pa.table({"slice": [int(bits[0]) >> _SLICE_BITS], "flags": [np.packbits(flags).tobytes()]})

    bits = triggers.select(_bit("parse").alias("bit")).distinct().withColumn("slice", F.shiftright("bit", _SLICE_BITS))
    out = np.zeros((1 << (_FILTER_BITS - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), np.uint8)
    for row in bits.groupBy("slice").applyInArrow(pack, "slice bigint, flags binary").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["flags"], np.uint8)
    return out.ravel()


def _strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of dictionary entries: the entry of each, its place there, and its fingerprint."""
    data = [b.as_py() for b in table.column("bytes")]
    counts = np.array([len(b) - LENGTH + 1 for b in data])
    begins = np.cumsum([0, *map(len, data[:-1])])
    entry = np.repeat(np.arange(len(data)), counts)
    place = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[entry] + place
    prints = Rolling(np.frombuffer(b"".join(data), np.uint8)).prints(starts, starts + LENGTH)
    return entry, place, spread(prints + table.column("parse").to_numpy().view(np.uint64)[entry])


def _compare_entries(table: pa.Table) -> pa.Table:
    """Runs of strings that entries with a single place share with others."""
    entry, place, prints = _strings(table)
    _, kind = np.unique(prints, return_inverse=True)
    weight = np.minimum(table.column("n").to_numpy(), 2)
    single = weight[entry] == 1
    shared = np.flatnonzero(single & (np.bincount(kind, weight[entry])[kind] > 1))
    entry, place = entry[shared], place[shared]
    new = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (place[1:] != place[:-1] + 1)][:len(entry)])
    return pa.table({
        **{c: table.column(c).take(entry[new]) for c in _TEXT},
        "start": (table.column("start").to_numpy()[entry[new]] + place[new]).astype(np.int32),
        "strings": np.diff(np.r_[new, len(entry)]).astype(np.int32),
    })


def _cut_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries cut into smaller ones, of ``CELL`` strings at most, by the distance to the trigger. What all
    strings of a cell have in common takes the place of what follows the trigger."""
    for batch in batches:
        for at in range(0, len(batch), 4000):
            part = batch.slice(at, 4000)
            data = [b.as_py() for b in part.column("bytes")]
            begins = np.cumsum([0, *map(len, data[:-1])])
            piece = Piece(np.frombuffer(b"".join(data), np.uint8))
            entry, place, _ = _strings(part)
            trigger = piece.triggers()[begins][entry]
            cell = (trigger - begins[entry] - place) // CELL
            new = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (cell[1:] != cell[:-1])])
            entry, trigger, cell, first = entry[new], trigger[new], cell[new], place[new]
            strings = np.diff(np.r_[new, len(place)])
            low, latest = begins[entry] + first, trigger - CELL * cell
            common = spread(piece.prints(latest, latest - CELL + 1 + LENGTH) + part.column("parse").to_numpy().view(np.uint64)[entry] + cell.astype(np.uint64))
            whole = spread(piece.prints(low, low + strings - 1 + LENGTH) + (trigger - low).astype(np.uint64))
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c).take(pa.array(entry)) for c in (*_TEXT, "n")},
                "start": (part.column("start").to_numpy()[entry] + first).astype(np.int32), "strings": strings.astype(np.int32),
                "parse": common.view(np.int64), "phrase": whole.view(np.int64),
                "bytes": pa.array([data[e][f:f + n - 1 + LENGTH] for e, f, n in zip(entry, first, strings)], pa.binary()),
            })


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 4000):
            part = batch.slice(at, 4000)
            entry, place, prints = _strings(part)
            yield pa.RecordBatch.from_pydict({
                "string": prints.view(np.int64), "n": part.column("n").take(pa.array(entry)), **{c: part.column(c).take(pa.array(entry)) for c in _TEXT},
                "start": (part.column("start").to_numpy()[entry] + place).astype(np.int32),
            })


def repeated_strings(texts: DataFrame, group: int = 1000) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that occur twice or more, as runs: ``doc``, ``check``,
    ``start`` and the number of ``strings`` in a row.

    ``texts`` has ``doc``, ``check`` and the bytes ``text``. Dictionary entries that share a trigger are
    compared in one task up to ``group`` of them. More of them are first cut into cells of a few strings,
    and where that leaves as many, compared by their single strings, dealt out over all tasks.
    """
    spark = texts.sparkSession
    columns = "doc bigint, check int, start int, strings int, parse bigint, phrase bigint"
    phrases = texts.mapInArrow(_phrases, columns)
    repeated = phrases.groupBy("parse").agg(F.count("*").alias("n")).where("n > 1")
    known = spark.sparkContext.broadcast(_filter_of(repeated))

    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _phrases(batches):
            bits = batch.column("parse").to_numpy() & ((1 << _FILTER_BITS) - 1)
            yield batch.filter(pa.array(known.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1 == 1))

    places = stored(texts.mapInArrow(maybe_repeated, columns), "phrases")
    at = F.min(F.struct("doc", "check", "start", "strings")).alias("at")
    entries = stored(places.groupBy("parse", "phrase").agg(F.count("*").alias("n"), at), "dictionary")
    inside = places.join(entries.where("n > 1").select("parse", "phrase"), ["parse", "phrase"]).select(*_TEXT, "start", "strings")

    found = _differing(entries).select("parse", "kinds", "n", "at.*")
    taken = F.substring(F.col("text"), F.col("start") + 1, F.col("strings") + (LENGTH - 1))
    found = found.join(texts, _TEXT).select(*_TEXT, "start", "parse", "kinds", "n", taken.alias("bytes"))
    runs = inside.unionByName(_within_groups(found.where(F.col("kinds") <= group), entries.count()))

    # Many entries at one trigger: most of them differ far from most of their strings.
    cells = stored(found.where(F.col("kinds") > group).mapInArrow(
        _cut_cells, "doc bigint, check int, n bigint, start int, strings int, parse bigint, phrase bigint, bytes binary"), "cells")
    at = F.min(F.struct(*_TEXT, "start", "bytes")).alias("at")
    smaller = stored(cells.groupBy("parse", "phrase").agg(F.sum("n").alias("n"), at), "small_dictionary")
    same = cells.where("n = 1").join(smaller.where("n > 1").select("parse", "phrase"), ["parse", "phrase"])
    found = _differing(smaller).select("parse", "kinds", "n", "at.*")
    runs = runs.unionByName(same.select(*_TEXT, "start", "strings"))
    runs = runs.unionByName(_within_groups(found.where(F.col("kinds") <= group), smaller.count()))

    strings = found.where(F.col("kinds") > group).mapInArrow(_list_strings, "string bigint, n bigint, doc bigint, check int, start int")
    twice = strings.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1").select("string")
    return runs.unionByName(strings.where("n = 1").join(twice, "string").select(*_TEXT, "start", F.lit(1).alias("strings")))


def _differing(entries: DataFrame) -> DataFrame:
    """Entries that share their trigger with others, where any has a single place, and how many they are."""
    kinds = entries.groupBy("parse").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    return entries.join(kinds.where("kinds > 1 and least = 1"), "parse")


def _within_groups(found: DataFrame, entries: int) -> DataFrame:
    slots = F.lit(entries // 50_000 + int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return found.groupBy(F.pmod("parse", slots)).applyInArrow(lambda t: _compare_entries(t), "doc bigint, check int, start int, strings int")


_CUT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,kept_text:string>"


def _cutter(keep_text: bool):
    @F.arrow_udf(_CUT)
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, runs):
            text = text.as_py()
            kept, at, spans = [], 0, 0
            for run in sorted((r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in found.as_py() or ()):
                if not spans or run[0] > at:
                    kept.append(text[at:run[0]])
                    spans += 1
                at = max(at, run[1])
            left = b"".join([*kept, text[at:]])
            rows.append({
                "n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": spans,
                "kept_sha256": hashlib.sha256(left).hexdigest(), "kept_text": left.decode(errors="ignore") if keep_text else None,
            })
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept_sha256", pa.string()), ("kept_text", pa.string())]))

    return cut


def remove_repeats(docs: DataFrame, into: str = "repeats", keep_text: bool = True) -> DataFrame:
    """Add the struct ``into`` to ``docs``: ``n_bytes`` of the UTF-8 text, ``n_removed`` of them in
    ``n_spans`` runs, ``kept_sha256`` of the others, and with ``keep_text`` the ``kept_text``.

    Every byte goes that lies in a string of ``LENGTH`` bytes which starts anywhere else too, in the
    same text or another one; so all copies of a passage go, and copies of a text lose everything.
    Repeated rows are copies. A NULL text is empty; shorter texts than ``LENGTH`` stay whole. A
    character that a cut leaves incomplete isn't in ``kept_text``.
    """
    own = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), own.alias("text"), F.xxhash64("doc_id").alias("doc"), F.hash(own).alias("check"))
    runs = repeated_strings(keyed.select("doc", "check", "text"))
    spans = runs.groupBy(*_TEXT).agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    cut = keyed.join(spans, _TEXT, "left").select("row", _cutter(keep_text)("text", "runs").alias("cut"))
    return cut.select("row.*", F.col("cut").alias(into))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from each document."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, keep_text=False).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", "repeats.kept_sha256")
