"""Text matching: exact substring tests and a folded form for loose matching."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, squeeze white space, trim."""
    if text is None:
        return None
    bare = unicodedata.normalize("NFKD", text)
    for mark in filter(unicodedata.combining, set(bare)):
        bare = bare.replace(mark, "")
    return " ".join(bare.lower().split())


def _fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(fold, na_action="ignore")


@functools.cache
def _fold_udf():
    return F.pandas_udf(_fold_batch, "string")


def fold_text(c: str | Column) -> Column:
    """Vectorised :func:`fold`, run on Arrow batches of texts."""
    return _fold_udf()(F.col(c) if isinstance(c, str) else c)


def contains_literal(c: str | Column, keyword: str) -> Column:
    """Substring test that treats every character of ``keyword`` literally (no LIKE wildcards)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.contains(F.lit(keyword))


def contains_folded(c: str | Column, keyword: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(fold_text(col).contains(F.lit(fold(keyword))), F.lit(False))


def any_contains_folded(columns: list[str | Column], keyword: str) -> Column:
    """True when any of ``columns``, folded, contains the folded ``keyword``; NULLs never match.

    All columns go to Python in one Arrow batch and only a boolean comes
    back, instead of one round trip per column with the folded texts.
    """
    needle = fold(keyword)

    def match(*texts: pd.Series) -> pd.Series:
        hit = pd.Series(False, index=texts[0].index)
        for t in texts:
            hit |= t.map(lambda v: v is not None and needle in fold(v), na_action="ignore").fillna(False).astype(bool)
        return hit

    udf = F.pandas_udf(match, "boolean")
    return udf(*[F.col(c) if isinstance(c, str) else c for c in columns])
