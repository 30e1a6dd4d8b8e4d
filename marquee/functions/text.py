"""Text expressions: blank checks, tag normalisation and flattening for TSV."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ratings import SPACE

# Leading or trailing white space (space, tab, line breaks, form feed, vertical tab).
_EDGE_SPACE = rf"^{SPACE}+|{SPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (JVM-side)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | (strip_space(t) == "")


def _normalize_tags(tags: pd.Series) -> pd.Series:
    def one(s):
        if s is None or (isinstance(s, float) and pd.isna(s)):
            return None
        return unicodedata.normalize("NFC", s).strip().lower()

    return tags.map(one)


# Arrow-batched helper: Spark has no Unicode normalisation function, so NFC
# composition, Unicode white-space stripping and Unicode lower-casing run here.
_normalize_tags_udf = F.pandas_udf(_normalize_tags, T.StringType())


def normalized_tag(tag: Column | str) -> Column:
    """Tag in composed Unicode form (NFC), stripped and lower-cased.

    ``'Funny'``, ``'  funny'`` and ``'FUNNY'`` map to ``'funny'``; composed and
    decomposed accents map to the same text; inner spaces and punctuation stay.
    """
    return _normalize_tags_udf(_col(tag))


def flatten_for_tsv(text: Column | str) -> Column:
    """Each tab, carriage return and line feed becomes one space; NULL becomes ''."""
    return F.coalesce(F.regexp_replace(_col(text), r"[\t\r\n]", " "), F.lit(""))
