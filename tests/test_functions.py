"""Column functions on odd inputs, and the laws of the canonical label form."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.functions import canonical_label, lenient_day, path_day_text, strict_day
from tidepool.functions.text import canonical_text

ODD_DAYS = ["2026-01-05", " 2026-01-05 ", "2026/01/05", "2026-02-30", "007", "0", "-1", "20260105", "", None,
            "1970-01-01", "2099-12-31", "2026-1-05", "\t2026-01-05", "2026-01-05\n"]


def test_strict_and_lenient_days(spark):
    df = spark.createDataFrame([(v,) for v in ODD_DAYS], "dt string")
    got = {r["dt"]: (r["s"], r["l"]) for r in df.select("dt", strict_day("dt").alias("s"), lenient_day("dt").alias("l")).collect()}
    d = dt.date(2026, 1, 5)
    assert got["2026-01-05"] == (d, d)
    assert got[" 2026-01-05 "] == (None, d)
    assert got["2026/01/05"] == (None, d)
    assert got["1970-01-01"] == (dt.date(1970, 1, 1),) * 2
    for bad in ["2026-02-30", "007", "0", "-1", "20260105", "", None, "2026-1-05", "\t2026-01-05", "2026-01-05\n"]:
        assert got[bad] == (None, None), bad


def test_path_day_text(spark):
    df = spark.createDataFrame([("s3a://raw/t/dt=2026-01-05/part-1.json",), ("s3a://raw/t/part-1.json",), ("x/dt=/y",)], "p string")
    assert [r[0] for r in df.select(path_day_text("p")).collect()] == ["2026-01-05", None, ""]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=12), st.sampled_from(["", " ", "\t", "\n", " \t"]))
def test_canonical_form_laws(text, pad):
    base = canonical_text(text)
    assert canonical_text(pad + text + pad) == canonical_text(text.strip(" \t\n")) == base
    assert canonical_text(unicodedata.normalize("NFD", text)) == canonical_text(unicodedata.normalize("NFC", text))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ\u00e9\u00c9\u00e0\u00c0\u00f6\u00d6 -_", max_size=12))
def test_case_never_changes_canonical_form(text):
    assert canonical_text(text.swapcase()) == canonical_text(text) == canonical_text(text.upper())


def test_canonical_label_on_spark(spark):
    # Made-up labels: case, padding, composed and decomposed accents, and a Cyrillic look-alike.
    labels = ["Default", " default\t", "DEFAULT", "caf\u00e9", "cafe\u0301", "d\u0435fault", "   ", None]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    got = [r[0] for r in df.select(canonical_label("label")).collect()]
    assert got == ["default", "default", "default", "caf\u00e9", "caf\u00e9", "d\u0435fault", None, None]
