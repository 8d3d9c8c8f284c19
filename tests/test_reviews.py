"""Review statistics: the distinct-reviewer estimate against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import reviews


def _within(est: int, exact: int, rsd: float) -> bool:
    return abs(est - exact) <= 4 * rsd * exact + 1


def test_distinct_reviewer_estimate_on_one_hot_business(spark):
    # Made-up review rows: one business holds most rows, each user appears several times,
    # and some businesses have a single reviewer.
    rows = spark.range(0, 60_000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("small-"), (F.col("id") % 50).cast("string")))
        .otherwise(F.lit("hot"))
        .alias("business_id"),
        F.col("id").cast("string").alias("review_id"),
        (F.col("id") % 25_000).cast("string").alias("user_id"),
    )
    got = {r["business_id"]: (r["reviews"], r["est_users"]) for r in reviews.distinct_reviewers(rows).collect()}
    exact = {
        r["business_id"]: (r["reviews"], r["users"])
        for r in rows.groupBy("business_id")
        .agg(F.count_distinct("review_id").alias("reviews"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for b, (n, users) in exact.items():
        assert got[b][0] == n
        assert _within(got[b][1], users, 0.01)


def test_distinct_reviewer_estimate_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        got = {r["business_id"]: r["est_users"] for r in reviews.approx_distinct_reviewers(spark, d).collect()}
        raw = spark.read.parquet(os.path.join(d, "reviews.parquet"))
        exact = {r[0]: r[1] for r in raw.groupBy("business_id").agg(F.count_distinct("user_id")).collect()}
        assert got.keys() == exact.keys()
        assert all(_within(got[b], exact[b], 0.01) for b in exact)
