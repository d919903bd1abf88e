"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of normalised words. The windows form a hash set that is
broadcast to the tasks, which scan the words of every document against it. The keys of the set are
the words themselves, so a hit is a real occurrence and needs no further check. A benchmark larger
than ``max_chars`` is worked off in blocks of about that size, one after the other, so what a task
holds stays bounded however large the benchmark is.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import cut_lineage
from tidepool.sources.tables import read_input

WINDOW = 13
# A document is contaminated when benchmark passages cover at least one in so many of its words.
WORDS_PER_HIT = 20
MAX_CHARS = 50_000_000

HITS = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<bigint>,kept_text:string>"
_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
    ("items", pa.list_(pa.int64())), ("kept_text", pa.string()),
])

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space, so
# that splitting gives the words. Bytes of characters beyond ASCII are word bytes.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


class WindowIndex:
    """Windows of benchmark items by their length in words, with the items that hold each."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int) -> None:
        self.by_length: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.vocabulary: set[bytes] = set()
        for item, text in items:
            words = words_of((text or "").encode())
            if not words:
                continue
            size = min(window, len(words))
            self.vocabulary.update(words)
            for i in range(len(words) - size + 1):
                self.by_length[size][b" ".join(words[i:i + size])].update(() if item is None else (item,))
        self.by_length = {size: dict(found) for size, found in self.by_length.items()}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges of the windows that occur in ``words``, merged, and the items that hold them."""
        # One flag a word: a window can only start where a run of known words is long enough.
        known = bytes(map(self.vocabulary.__contains__, words))
        found, items = [], set()
        for size, windows in self.by_length.items():
            run, at = b"\x01" * size, -1
            while (at := known.find(run, at + 1)) >= 0:
                holders = windows.get(b" ".join(words[at:at + size]))
                if holders is not None:
                    found.append((at, at + size))
                    items |= holders
        merged: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items


def _without(text: bytes, ranges: list[tuple[int, int]]) -> str:
    """The text without the words in ``ranges`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def _scanner(index, cut: bool):
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        windows, out = index.value, []
        for text in texts.cast(pa.binary()):
            text = text.as_py() or b""
            words = words_of(text)
            ranges, items = windows.scan(words)
            out.append((len(words), [r[0] for r in ranges], [r[1] for r in ranges], sorted(items),
                        _without(text, ranges) if cut and ranges else None))
        return pa.array([dict(zip(("n_words", "starts", "ends", "items", "kept_text"), row)) for row in out], _HITS_ARROW)

    return scan


def _covered(ranges: Column) -> Column:
    """Number of different words in an array of ranges that may overlap."""
    indexes = F.transform(ranges, lambda r: F.sequence(r["starts"], r["ends"] - 1))
    return F.size(F.array_distinct(F.flatten(indexes))).cast("long")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, into: str = "passages", window: int = WINDOW,
    max_chars: int = MAX_CHARS, cut: bool = False,
) -> DataFrame:
    """Add the struct ``into`` to ``docs``: ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``items`` (ids of the items with a window in the text, ascending), ``contaminated``, and with
    ``cut`` the ``kept_text`` without the passages.

    ``docs`` needs a column ``text`` and may have any others; ``benchmark`` needs ``item_id`` and
    ``text``. A NULL or empty text has no words and no hits. Items without words match nothing, an
    item whose id is NULL marks words but isn't listed, repeated items count once. With an empty
    benchmark nothing is hit.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // max_chars) or 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    spark, parts, out = docs.sparkSession, [], docs
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(block_of == block).distinct().toLocalIterator()]
        index = spark.sparkContext.broadcast(WindowIndex(rows, window))
        text = F.col("text") if not (cut and parts) else F.coalesce(F.col(f"{parts[-1]}.kept_text"), F.col("text"))
        parts.append(f"{into}_{block}")
        out = out.withColumn(parts[-1], _scanner(index, cut)(text))
        if blocks > 1:  # so that no task holds two blocks at a time
            out = cut_lineage(out)
    if blocks == 1:
        hit = F.aggregate(
            F.arrays_zip(F.col(f"{parts[0]}.starts"), F.col(f"{parts[0]}.ends")), F.lit(0).cast("long"),
            lambda n, r: n + r["starts"] - r["ends"],
        ) * -1
    elif cut:  # later blocks scanned what the earlier ones had left
        hit = sum((_covered(F.arrays_zip(F.col(f"{p}.starts"), F.col(f"{p}.ends"))) for p in parts), F.lit(0).cast("long"))
    else:
        hit = _covered(F.concat(*[F.arrays_zip(F.col(f"{p}.starts"), F.col(f"{p}.ends")) for p in parts]))
    n_words = F.col(f"{parts[0]}.n_words")
    kept = F.coalesce(*[F.col(f"{p}.kept_text") for p in reversed(parts)], F.col("text"))
    return out.withColumn(into, F.struct(
        n_words.alias("n_words"), hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(f"{p}.items") for p in parts]))).alias("items"),
        ((hit > 0) & (hit * WORDS_PER_HIT >= n_words)).alias("contaminated"),
        *([kept.alias("kept_text")] if cut else []),
    )).drop(*parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are."""
    found = find_passages(docs, benchmark, into="_passages")
    return found.where(~F.col("_passages.contaminated")).drop("_passages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it benchmark passages cover, and from which items."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_input(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("passages.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), "passages.contaminated",
    )
