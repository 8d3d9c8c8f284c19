"""Rating tables for the recommenders: training ratings from reviews, test ratings from
held-out CSV lines, means, cold-start labels, fallback predictions and error summaries.

Training ratings: current review versions with stars; one rating per (user, business), the
review posted last (ties to the greater review id).  Test rows: held-out lines minus header
lines, stars read as a decimal number in 1..5 (other lines are quarantined with a reason),
identical parsed lines once.  Ids are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import clamp, error_band, squared_error, trim_whitespace
from quarry.operators.ids import dense_rank_ids
from quarry.operators.relational import drop_header_rows
from quarry.plans.reviews import current_reviews
from quarry.session import materialize, scratch_path
from quarry.sources.files import scan_ratings_csv
from quarry.sources.tables import read_heldout_ratings, read_reviews

RATING_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TEST_HEADER = {"user_id": "user_id", "business_id": "business_id", "stars": "stars"}
BAND_LABELS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Per (user, business): stars, review id and posting time of the last-posted current
    review with stars, and the number of such reviews."""
    cur = current_reviews(reviews.select("review_id", "user_id", "business_id", "stars", "posted_at", "loaded_at"))
    rated = cur.filter(F.col("stars").isNotNull())
    picked = rated.groupBy("user_id", "business_id").agg(
        F.max_by(F.struct("stars", "review_id", "posted_at"), F.struct("posted_at", "review_id")).alias("last"),
        F.count(F.lit(1)).alias("reviews"),
    )
    return picked.select(
        "user_id",
        "business_id",
        F.col("last.stars").alias("stars"),
        F.col("last.review_id").alias("review_id"),
        F.col("last.posted_at").alias("posted_at"),
        "reviews",
    )


def training_ratings(reviews: DataFrame) -> DataFrame:
    """``(user_id, business_id, stars)``, one row per pair."""
    return latest_ratings(reviews).select("user_id", "business_id", "stars")


def parse_test_lines(lines: DataFrame) -> DataFrame:
    """Held-out lines with header lines removed, the parsed ``rating`` and a quarantine ``reason``
    (NULL for usable lines)."""
    body = drop_header_rows(lines, TEST_HEADER)
    text = trim_whitespace("stars")
    value = F.when(text.rlike(RATING_TEXT), text.try_cast("double"))
    reason = (
        F.when(F.col("stars").isNull(), F.lit("null stars"))
        .when(text == F.lit(""), F.lit("empty stars"))
        .when(value.isNull(), F.lit("not a number"))
        .when((value < 1.0) | (value > 5.0), F.lit("out of range"))
    )
    return body.select("user_id", "business_id", "stars", value.alias("rating"), reason.alias("reason"))


def heldout_rows(lines: DataFrame) -> DataFrame:
    """Usable test rows ``(user_id, business_id, stars)``; equal parsed lines count once."""
    parsed = parse_test_lines(lines).filter(F.col("reason").isNull())
    return parsed.select("user_id", "business_id", F.col("rating").alias("stars")).distinct()


def quarantined_test_lines(lines: DataFrame) -> DataFrame:
    """Held-out lines that cannot be used, with the reason."""
    return parse_test_lines(lines).filter(F.col("reason").isNotNull()).select("user_id", "business_id", "stars", "reason")


def rating_means(train: DataFrame, by: str) -> DataFrame:
    """Count and mean training stars per ``by`` (user_id or business_id)."""
    return train.groupBy(by).agg(F.count(F.lit(1)).alias("ratings"), F.avg("stars").alias("mean_stars"))


def cold_start_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every test row with flags for a known user and a known business."""
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    items = train.select("business_id").distinct().withColumn("business_known", F.lit(True))
    return (
        test.join(users, "user_id", "left")
        .join(items, "business_id", "left")
        .select(
            "user_id",
            "business_id",
            F.col("stars").alias("actual"),
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("business_known", F.lit(False)).alias("business_known"),
        )
    )


def unpredicted_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows a factor model cannot score, with the reason (user, business or both)."""
    split = cold_start_split(train, test)
    reason = (
        F.when(~F.col("user_known") & ~F.col("business_known"), F.lit("both"))
        .when(~F.col("user_known"), F.lit("user"))
        .otherwise(F.lit("business"))
    )
    return split.filter(~F.col("user_known") | ~F.col("business_known")).select(
        "user_id", "business_id", "actual", reason.alias("reason")
    )


def fallback_predict(train: DataFrame, test: DataFrame, default: float = 3.0) -> DataFrame:
    """User mean, else business mean, else ``default``; limited to 1..5, with its source."""
    users = rating_means(train, "user_id").select("user_id", F.col("mean_stars").alias("user_mean"))
    items = rating_means(train, "business_id").select("business_id", F.col("mean_stars").alias("item_mean"))
    joined = test.join(users, "user_id", "left").join(items, "business_id", "left")
    source = (
        F.when(F.col("user_mean").isNotNull(), F.lit("user"))
        .when(F.col("item_mean").isNotNull(), F.lit("business"))
        .otherwise(F.lit("default"))
    )
    raw = F.coalesce("user_mean", "item_mean", F.lit(default))
    return joined.select(
        "user_id",
        "business_id",
        F.col("stars").alias("actual"),
        clamp(raw).alias("prediction"),
        source.alias("source"),
    )


def error_bands(predictions: DataFrame, actual: str = "actual", predicted: str = "prediction", bands: int = 5) -> DataFrame:
    """Predictions per absolute-error band (error rounded to 9 places); empty bands show 0."""
    spark = predictions.sparkSession
    counts = predictions.groupBy(error_band(F.abs(F.col(predicted) - F.col(actual)), bands).alias("band")).agg(
        F.count(F.lit(1)).alias("predictions")
    )
    labels = spark.createDataFrame(list(enumerate(BAND_LABELS[:bands])), "band int, label string")
    return labels.join(counts, "band", "left").select(
        "band", "label", F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions")
    )


def rmse(predictions: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """One row: number of rows and root mean squared error (NULL for no rows)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(squared_error(actual, predicted))).alias("rmse"),
    )


def dense_ids(*ratings: DataFrame) -> DataFrame:
    """``(kind, id, code)``: dense 0-based codes per kind over the ids of all ``ratings``."""
    coded = []
    for kind, col in (("user", "user_id"), ("business", "business_id")):
        ids = reduce(DataFrame.union, (r.select(F.col(col).alias("id")) for r in ratings))
        coded.append(dense_rank_ids(ids, "id").select(F.lit(kind).alias("kind"), "id", F.col("code").cast("int").alias("code")))
    return reduce(DataFrame.union, coded)


# --- jobs over a data folder -------------------------------------------------------------------


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training ratings and test rows read from ``data_dir``."""
    train = training_ratings(read_reviews(spark, data_dir))
    test = heldout_rows(read_heldout_ratings(spark, data_dir))
    return train, test


def rating_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None, raw_test_file: str | None = None
) -> DataFrame:
    """Write the training, test and quarantine tables; return train and test rows with a split.

    With ``raw_test_file`` the test lines come from that CSV file and not from the table.
    """
    base = output_path or scratch_path(spark, "ratings")
    lines = scan_ratings_csv(spark, raw_test_file) if raw_test_file else read_heldout_ratings(spark, data_dir)
    train, test = training_ratings(read_reviews(spark, data_dir)), heldout_rows(lines)
    train.write.mode("errorifexists").parquet(f"{base}/train")
    test.write.mode("errorifexists").parquet(f"{base}/test")
    quarantined_test_lines(lines).write.mode("errorifexists").parquet(f"{base}/quarantine")
    t = spark.read.parquet(f"{base}/train").select(F.lit("train").alias("split"), "*")
    s = spark.read.parquet(f"{base}/test").select(F.lit("test").alias("split"), "*")
    return t.unionByName(s)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_reviews(spark, data_dir))


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_means(training_ratings(read_reviews(spark, data_dir)), "user_id")


def business_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_means(training_ratings(read_reviews(spark, data_dir)), "business_id")


def cold_start_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load_train_test(spark, data_dir)
    return cold_start_split(train, test)


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load_train_test(spark, data_dir)
    return fallback_predict(train, test)


def unpredicted_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load_train_test(spark, data_dir)
    return unpredicted_pairs(train, test)


def dense_id_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load_train_test(spark, data_dir)
    return materialize(dense_ids(train, test), "dense-ids")


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

TRAIN_TEST_SQL = r"""
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
                 FROM reviews) WHERE rn = 1
),
rated AS (SELECT * FROM current WHERE stars IS NOT NULL),
latest AS (
  SELECT user_id, business_id, stars, review_id, posted_at,
         count(*) OVER (PARTITION BY user_id, business_id) AS reviews,
         row_number() OVER (PARTITION BY user_id, business_id ORDER BY posted_at DESC, review_id DESC) AS rn
  FROM rated
),
train AS (SELECT user_id, business_id, stars FROM latest WHERE rn = 1),
lines AS (
  SELECT user_id, business_id, stars AS raw, regexp_replace(stars, '^\s+|\s+$', '', 'g') AS t
  FROM heldout_ratings
  WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND coalesce(stars = 'stars', false))
),
test AS (
  SELECT DISTINCT user_id, business_id, CAST(t AS DOUBLE) AS stars FROM lines
  WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND CAST(t AS DOUBLE) BETWEEN 1 AND 5
),
umean AS (SELECT user_id, count(*) AS ratings, avg(stars) AS mean_stars FROM train GROUP BY user_id),
imean AS (SELECT business_id, count(*) AS ratings, avg(stars) AS mean_stars FROM train GROUP BY business_id)
"""

LATEST_RATING_PER_PAIR_SQL = TRAIN_TEST_SQL + """
SELECT user_id, business_id, stars, review_id, posted_at, reviews FROM latest WHERE rn = 1
"""

RATING_INGEST_SQL = TRAIN_TEST_SQL + """
SELECT 'train' AS split, user_id, business_id, stars FROM train
UNION ALL SELECT 'test', user_id, business_id, stars FROM test
"""

USER_RATING_MEANS_SQL = TRAIN_TEST_SQL + "SELECT user_id, ratings, mean_stars FROM umean"

BUSINESS_RATING_MEANS_SQL = TRAIN_TEST_SQL + "SELECT business_id, ratings, mean_stars FROM imean"

COLD_START_SQL = TRAIN_TEST_SQL + """
SELECT t.user_id, t.business_id, t.stars AS actual,
       u.user_id IS NOT NULL AS user_known, i.business_id IS NOT NULL AS business_known
FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN imean i USING (business_id)
"""

UNPREDICTED_SQL = TRAIN_TEST_SQL + """
SELECT t.user_id, t.business_id, t.stars AS actual,
       CASE WHEN u.user_id IS NULL AND i.business_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'business' END AS reason
FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN imean i USING (business_id)
WHERE u.user_id IS NULL OR i.business_id IS NULL
"""

FALLBACK_SQL = TRAIN_TEST_SQL + """
SELECT t.user_id, t.business_id, t.stars AS actual,
       greatest(1.0, least(5.0, coalesce(u.mean_stars, i.mean_stars, 3.0))) AS prediction,
       CASE WHEN u.mean_stars IS NOT NULL THEN 'user'
            WHEN i.mean_stars IS NOT NULL THEN 'business' ELSE 'default' END AS source
FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN imean i USING (business_id)
"""

DENSE_IDS_SQL = TRAIN_TEST_SQL + """
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS code
FROM (SELECT user_id AS id FROM train UNION SELECT user_id FROM test)
UNION ALL
SELECT 'business', id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER)
FROM (SELECT business_id AS id FROM train UNION SELECT business_id FROM test)
"""
