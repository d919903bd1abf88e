"""Text helpers: blank detection and the canonical form of free-text labels."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around labels: space, tab and newline.
LABEL_SPACE = " \t\n"

# Ship this module's functions to Python workers by value, so the UDF below runs on executors that
# do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def blank_text(text: Column | str) -> Column:
    """True when text is NULL, empty or only spaces, tabs and newlines."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | (F.regexp_replace(t, r"[ \t\n]", "") == "")


def canonical_text(value: str | None) -> str | None:
    """Trim space, tab and newline, compose to Unicode NFC, then lower-case by Unicode rules.

    An empty result becomes None. Look-alike letters of other scripts stay distinct.
    """
    if value is None:
        return None
    out = unicodedata.normalize("NFC", value.strip(LABEL_SPACE)).lower()
    return out or None


@F.pandas_udf(T.StringType())
def canonical_label(labels: pd.Series) -> pd.Series:
    """Vectorised ``canonical_text``: Spark SQL has no Unicode normalisation function."""
    return labels.map(canonical_text, na_action="ignore").astype(object).where(labels.notna(), None)


# Said to be so that a filter on its result doesn't compute it a second time.
canonical_label = canonical_label.asNondeterministic()
