"""Tokenisers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str) -> Column:
    """Split text at every single space, the way the clustering jobs see a document.

    Each carriage return and line feed first becomes one space and trailing spaces are
    removed; the rest is split at each space, so leading or doubled spaces give empty
    tokens, which stay.  No case folding.  A text that is empty or only spaces gives an
    empty array; NULL stays NULL.
    """
    flat = F.regexp_replace(_col(text), r"[\r\n]", " ")
    trimmed = F.regexp_replace(flat, r" +\z", "")
    return F.when(trimmed.isNull(), F.lit(None)).when(
        trimmed == F.lit(""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def whitespace_tokens(text: Column | str) -> Column:
    """Split text at every run of white space, dropping empty tokens; case and punctuation kept."""
    parts = F.split(_col(text), r"\s+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))
