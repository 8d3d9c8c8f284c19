"""Small tables for the corpus operators, with every odd row they have to bear."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long, tied and repeated rows; further columns share names that the operators use."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the old river bank", "en", "a"),
        (2, "The quick brown fox  jumps over the lazy dog\nnear the old river bank", "en", "b"),
        (3, None, "en", "a"),
        (4, "", None, None),
        (5, " \t\n", "fr", None),
        (6, LONG, "en", "b"),
        (7, "Le renard brun saute par dessus le chien paresseux de la vieille rive", "fr", "a"),
        (7, "Le renard brun saute par dessus le chien paresseux de la vieille rive", "fr", "a"),
        (None, "a row without an id", None, "c"),
        (9, "12345 !!", None, "a"),
        (10, "é\U0001f600 <|im_end|> café", "fr", "\U0001f600"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = ("size", "n", "part", "copies", "content", "salt", "fingerprint", "node", "dropped_id", "copied_id", "spans")
    return table.withColumns({c: F.lit("unrelated") for c in clashing})


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
