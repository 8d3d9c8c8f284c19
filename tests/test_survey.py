"""Survey jobs against reference SQL, plus hand-worked cases."""

from __future__ import annotations

import os

import pytest

from quarry.functions.scalars import annualize


def test_annualize_edge_text(spark):
    df = spark.createDataFrame(
        [
            ("1,200.50", "Monthly", 14406),
            (" 3000 ", "Yearly", 3000),
            ("1e5", "Yearly", None),
            ("$3000", "Yearly", None),
            ("-1", "Weekly", -52),
            ("9999999999", "Weekly", 519999999948),
            ("0.0", "monthly", 0),
            ("12.99", "Weekly ", 12),
            ("negotiable", None, None),
        ],
        "salary string, salary_type string, expected bigint",
    )
    got = df.select(annualize("salary", "salary_type").alias("a"), "expected").collect()
    assert all(r["a"] == r["expected"] for r in got), got
