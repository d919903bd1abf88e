"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut at two words. Markers go before each of its three parts, and then neighbouring parts
change places inside the same buffer: each is reversed, then both together, which leaves every part
readable and the two in the other order. The same exchange turns the result back, so the exact text
can be rebuilt from the result alone.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.sources.tables import read_input

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Shares in percent: of the texts that are rearranged, and among these of the form that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

_INFILL = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"
_INFILL_ARROW = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: each word with the white space before it, and white space after the last."""
    space = np.r_[_SPACE[np.frombuffer(text, np.uint8)], True]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.r_[ends, len(text)] if text and space[-2] else ends


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let the neighbouring blocks ``start:middle`` and ``middle:end`` change places within ``buffer``."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, form: str, first: int, second: int) -> bytes:
    """``text`` in ``form``, cut at the bytes ``first`` and ``second``: ``psm`` gives prefix, suffix and
    middle, ``spm`` suffix, prefix and middle, each after its marker."""
    buffer = bytearray(text)
    for at, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = marker
    suffix = second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text from which ``rearrange`` made ``output``; that of the form ``plain`` is the output itself."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, middle = (buffer.find(SUFFIX), buffer.find(MIDDLE)) if form == "psm" else (0, buffer.find(PREFIX))
    exchange(buffer, start, middle, len(buffer))
    for at in sorted((buffer.find(m) for m in (PREFIX, MIDDLE, SUFFIX)), reverse=True):
        del buffer[at:at + len(PREFIX)]
    return bytes(buffer)


def _chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _infill(text: bytes, doc_id: int | None, seed: int) -> tuple:
    ends = unit_ends(text)
    n = len(ends)
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    cut_a, cut_b, chosen, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= REARRANGED:
        return n, "plain", None, None, text
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    places = np.r_[0, ends]
    first, second = sorted((int(places[cut_a % (n + 1)]), int(places[cut_b % (n + 1)])))
    return n, form, _chars(text[:first]), _chars(text[first:second]), rearrange(text, form, first, second)


def add_infill(docs: DataFrame, into: str = "infill", seed: int = 42) -> DataFrame:
    """Add the struct ``into`` to ``docs`` (doc_id, text and any other columns): the number ``n`` of units
    of the text, its ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars``
    in code points, NULL for plain texts, and the ``output``.

    ``seed`` and the doc_id alone decide on the cuts and the form, so repeated rows get the same ones,
    as do all rows without a doc_id. A text that is NULL counts as empty. Empty texts and those that
    hold a marker stay plain. A column that is already named ``into`` is replaced.
    """
    @F.arrow_udf(_INFILL)
    def infill(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), ids)
        columns = zip(*(_infill(text.as_py() or b"", doc_id.as_py(), seed) for text, doc_id in rows))
        fields = list(_INFILL_ARROW)
        arrays = [pa.array(c, pa.binary()).cast(pa.string()) if f.name == "output" else pa.array(c, f.type) for c, f in zip(columns, fields)]
        return pa.StructArray.from_arrays(arrays or [pa.array([], f.type) for f in fields], fields=fields)

    return docs.withColumn(into, infill(F.col("text").cast("string"), F.col("doc_id").cast("long")))


@F.arrow_udf(StringType())
def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original text of each output and its form."""
    texts = (restore(output.as_py(), form.as_py()) for output, form in zip(outputs.cast(pa.binary()), forms))
    return pa.array(texts, pa.binary()).cast(pa.string())


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document, rebuild its text from the result, and give digests of both."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return add_infill(docs).select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
        digest(F.col("infill.output")).alias("output_sha256"),
        digest(restored("infill.output", "infill.form")).alias("restored_sha256"),
    )
