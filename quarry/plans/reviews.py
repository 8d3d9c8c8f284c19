"""Review tables: current review versions and per-business review statistics.

``reviews`` holds one row per loaded version of a review.  The current version of a review is
the row with the greatest ``loaded_at``; rows equal in ``(review_id, loaded_at)`` are identical
copies, so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import dedupe_last
from quarry.sources.tables import read_reviews


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its latest loaded version, all columns kept."""
    return dedupe_last(reviews, "review_id", "loaded_at").select(*reviews.columns)


def star_stats(reviews: DataFrame) -> DataFrame:
    """Per business: current rated reviews, min, max and mean stars (half-even, 2 places)."""
    return (
        current_reviews(reviews.select("review_id", "business_id", "stars", "loaded_at"))
        .filter(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
            F.bround(F.avg("stars"), 2).alias("avg_stars"),
        )
    )


def distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per business: exact distinct review ids and a HyperLogLog++ estimate of distinct users.

    The sketch is fixed-size per group and merges across partitions, so a business with a
    large share of all reviews costs one sketch, not one set of user ids.  ``rsd`` is the
    relative standard deviation of the estimate.
    """
    # Asked for in one aggregate, the exact count would carry a sketch for every review.
    counted = reviews.select("business_id", "review_id").distinct().groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    return counted.join(reviews.groupBy("business_id").agg(F.approx_count_distinct("user_id", rsd).alias("est_users")), "business_id")


def business_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_stats(read_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_reviewers(read_reviews(spark, data_dir, ("business_id", "review_id", "user_id")))


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

CURRENT_REVIEWS_SQL = """
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
                 FROM reviews) WHERE rn = 1
)
"""

BUSINESS_STAR_STATS_SQL = CURRENT_REVIEWS_SQL + """
SELECT business_id, count(*) AS reviews, min(stars) AS min_stars, max(stars) AS max_stars,
       round_even(avg(stars), 2) AS avg_stars
FROM current WHERE stars IS NOT NULL GROUP BY business_id
"""
