"""Item-based neighbourhood rating prediction.

For a test row (u, i), with C(i, j) the training users who rated both businesses:

    w(i, j) = sum_C r(v,i) r(v,j) / (sum_C r(v,i) * sum_C r(v,j))     (0 when C is empty)

This is neither cosine nor Pearson similarity: one co-rater always gives 1 and more overlap
lowers the weight.  The neighbourhood N is the n businesses j that u rated in training with
the lowest weights (``order='lowest'``, the default) or the highest (``order='highest'``);
weights are compared after rounding to 9 places, ties go to the smaller business id, zero
weights take slots and i itself is a candidate.  Then

    num = sum_N w(i,j) (r(u,j) - mean(i))      den = sum_N |w(i,j)|

and the prediction is mean(i) + num/den when i has a training mean, round(num, 9) > 0 and
den > 0 (path ``neighbourhood``); otherwise u's mean (``user``), else mean(i) (``business``),
else 3.0 (``default``); finally limited to 1..5.

Only the weights that some test row needs are given.  They are worked out in tiles of the ratings
(``quarry.operators.rating_tiles``), where the first n businesses for a test pair are chosen as well;
a ranking window partitioned by test pair then chooses among the tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import clamp, squared_error
from quarry.operators.rating_tiles import rating_tiles, tile_neighbors, tile_weights
from quarry.operators.relational import filter_error_range
from quarry.plans.ratings import TRAIN_TEST_SQL, error_bands, load_train_test, rating_means, rmse
from quarry.session import materialize, scratch_path
from quarry.sources.sinks import write_predictions


def item_weights(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(business_i, business_j, co_raters, weight)`` for every needed pair: i a test business, j rated
    in training by its user."""
    return tile_weights(rating_tiles(train, test))


def item_neighbors(train: DataFrame, test: DataFrame, n: int = 90, order: str = "lowest") -> DataFrame:
    """The neighbourhood of every distinct test pair whose user has training ratings.

    Each tile gives its first ``n`` businesses, and the neighbourhood is the first ``n`` of those.
    """
    if order not in ("lowest", "highest"):
        raise ValueError("order must be 'lowest' or 'highest'")
    cands = tile_neighbors(rating_tiles(train, test), n, order == "lowest")
    key = F.round("weight", 9)
    ordering = [key.asc() if order == "lowest" else key.desc(), F.col("neighbor_id").asc()]
    w = Window.partitionBy("user_id", "business_id").orderBy(*ordering)
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("user_id", "business_id", "neighbor_id", "rank", "weight", "user_stars")
    )


def item_cf_predict(
    train: DataFrame,
    test: DataFrame,
    n: int = 90,
    order: str = "lowest",
    default: float = 3.0,
    neighbors: DataFrame | None = None,
) -> DataFrame:
    """One prediction per test row: ``user_id, business_id, actual, prediction, path``.

    ``neighbors`` may pass the neighbourhoods, if they are known.
    """
    item_mean = rating_means(train, "business_id").select("business_id", F.col("mean_stars").alias("item_mean"))
    user_mean = rating_means(train, "user_id").select("user_id", F.col("mean_stars").alias("user_mean"))
    neighbors = item_neighbors(train, test, n, order) if neighbors is None else neighbors
    # mean(i) is the same for all of N, so it is taken off the sums: neighbours need not be dealt by business.
    agg = neighbors.groupBy("user_id", "business_id").agg(
        F.sum(F.col("weight") * F.col("user_stars")).alias("weighted_stars"),
        F.sum("weight").alias("weights"),
        F.sum(F.abs("weight")).alias("den"),
    )
    rows = (
        test.join(agg, ["user_id", "business_id"], "left")
        .join(item_mean, "business_id", "left")
        .join(user_mean, "user_id", "left")
        .withColumn("num", F.col("weighted_stars") - F.col("weights") * F.col("item_mean"))
    )
    use_nb = F.col("item_mean").isNotNull() & (F.round("num", 9) > 0) & (F.col("den") > 0)
    path = (
        F.when(use_nb, F.lit("neighbourhood"))
        .when(F.col("user_mean").isNotNull(), F.lit("user"))
        .when(F.col("item_mean").isNotNull(), F.lit("business"))
        .otherwise(F.lit("default"))
    )
    raw = (
        F.when(use_nb, F.col("item_mean") + F.col("num") / F.col("den"))
        .when(F.col("user_mean").isNotNull(), F.col("user_mean"))
        .when(F.col("item_mean").isNotNull(), F.col("item_mean"))
        .otherwise(F.lit(default))
    )
    return rows.select(
        "user_id", "business_id", F.col("stars").alias("actual"), clamp(raw).alias("prediction"), path.alias("path")
    )


def neighbourhood_sweep(train: DataFrame, test: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``n, test_rows, neighbourhood_rows, rmse, best`` of the predictor for each neighbourhood size.

    The largest neighbourhoods are found once; smaller ones are their first ranks.  ``best`` is the
    size with the lowest error (9 places), ties to the smaller one.
    """
    widest = materialize(item_neighbors(train, test, max(sizes)), "neighbourhoods")
    scores = []
    for n in sizes:
        predictions = item_cf_predict(train, test, neighbors=widest.where(F.col("rank") <= n))
        scores.append(
            predictions.agg(
                F.lit(n).alias("n"),
                F.count(F.lit(1)).alias("test_rows"),
                F.count_if(F.col("path") == "neighbourhood").alias("neighbourhood_rows"),
                F.sqrt(F.avg(squared_error("actual", "prediction"))).alias("rmse"),
            )
        )
    table = materialize(reduce(DataFrame.union, scores), "neighbourhood-scores")
    best = table.orderBy(F.round("rmse", 9).asc_nulls_last(), "n").first()["n"]
    return table.withColumn("best", F.col("n") == best)


def with_abs_error(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "user_id", "business_id", "actual", "prediction", F.abs(F.col("prediction") - F.col("actual")).alias("abs_error")
    )


# --- jobs over a data folder ------------------------------------------------------------------


def written_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training ratings and test rows, written once: the predictor reads them several times."""
    train, test = load_train_test(spark, data_dir)
    return materialize(train, "train"), materialize(test, "test")


def item_cf_neighbourhood_sweep(spark: SparkSession, data_dir: str, sizes: Sequence[int] = (5, 10, 30, 90, 270)) -> DataFrame:
    train, test = written_train_test(spark, data_dir)
    return neighbourhood_sweep(train, test, sizes)


def item_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = written_train_test(spark, data_dir)
    return item_weights(train, test)


def item_neighbors_job(spark: SparkSession, data_dir: str, n: int = 90, order: str = "lowest") -> DataFrame:
    train, test = written_train_test(spark, data_dir)
    return item_neighbors(train, test, n, order)


def item_cf_predictions(spark: SparkSession, data_dir: str, n: int = 90, order: str = "lowest") -> DataFrame:
    train, test = written_train_test(spark, data_dir)
    return item_cf_predict(train, test, n, order)


def item_cf_predictions_highest(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    return item_cf_predictions(spark, data_dir, n, "highest")


def prediction_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_bands(item_cf_predictions(spark, data_dir))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rmse(item_cf_predictions(spark, data_dir))


def predictions_in_error_range(spark: SparkSession, data_dir: str, lo: float = 2.0, hi: float | None = None) -> DataFrame:
    return filter_error_range(with_abs_error(item_cf_predictions(spark, data_dir)), lo, hi)


def item_cf_job(spark: SparkSession, data_dir: str, output_path: str | None = None, n: int = 90) -> DataFrame:
    """Predict every test row, write the predictions file and the summary tables.

    Below ``output_path``: ``predictions`` (text lines ``user, business, prediction`` sorted by
    user then business), ``error_bands``, ``rmse`` and ``without_neighbourhood`` (test rows that
    fell back to a mean or the default).
    """
    base = output_path or scratch_path(spark, "item-cf")
    preds = materialize(item_cf_predictions(spark, data_dir, n), "item-cf-predictions")
    write_predictions(preds, f"{base}/predictions")
    error_bands(preds).write.mode("errorifexists").json(f"{base}/error_bands")
    rmse(preds).write.mode("errorifexists").json(f"{base}/rmse")
    preds.filter(F.col("path") != F.lit("neighbourhood")).write.mode("errorifexists").parquet(
        f"{base}/without_neighbourhood"
    )
    return with_abs_error(preds)


# --- reference SQL (DuckDB), built on the training and test views of ``ratings`` ---------------

_ITEM_CF_SQL = TRAIN_TEST_SQL + """,
pairs AS (SELECT DISTINCT user_id, business_id FROM test),
needed AS (SELECT DISTINCT p.business_id AS bi, t.business_id AS bj FROM pairs p JOIN train t USING (user_id)),
co AS (
  SELECT n.bi, n.bj, count(*) AS co_raters, sum(a.stars * b.stars) AS s_ij, sum(a.stars) AS s_i, sum(b.stars) AS s_j
  FROM needed n JOIN train a ON a.business_id = n.bi JOIN train b ON b.business_id = n.bj AND b.user_id = a.user_id
  GROUP BY n.bi, n.bj
),
weights AS (
  SELECT n.bi, n.bj, coalesce(co.co_raters, 0) AS co_raters,
         CASE WHEN co.s_i > 0 AND co.s_j > 0 THEN co.s_ij / (co.s_i * co.s_j) ELSE 0.0 END AS weight
  FROM needed n LEFT JOIN co USING (bi, bj)
),
cands AS (
  SELECT p.user_id, p.business_id, t.business_id AS neighbor_id, t.stars AS user_stars, coalesce(w.weight, 0.0) AS weight
  FROM pairs p JOIN train t USING (user_id) LEFT JOIN weights w ON w.bi = p.business_id AND w.bj = t.business_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(weight, 9) {direction}, neighbor_id) AS rank
  FROM cands
),
nb AS (SELECT * FROM ranked WHERE rank <= {n}),
agg AS (
  SELECT nb.user_id, nb.business_id, sum(nb.weight * (nb.user_stars - i.mean_stars)) AS num, sum(abs(nb.weight)) AS den
  FROM nb JOIN imean i ON i.business_id = nb.business_id GROUP BY nb.user_id, nb.business_id
),
pred AS (
  SELECT t.user_id, t.business_id, t.stars AS actual,
         CASE WHEN i.mean_stars IS NOT NULL AND round(a.num, 9) > 0 AND a.den > 0 THEN 'neighbourhood'
              WHEN u.mean_stars IS NOT NULL THEN 'user'
              WHEN i.mean_stars IS NOT NULL THEN 'business' ELSE 'default' END AS path,
         CASE WHEN i.mean_stars IS NOT NULL AND round(a.num, 9) > 0 AND a.den > 0 THEN i.mean_stars + a.num / a.den
              ELSE coalesce(u.mean_stars, i.mean_stars, 3.0) END AS raw
  FROM test t LEFT JOIN agg a USING (user_id, business_id)
       LEFT JOIN imean i USING (business_id) LEFT JOIN umean u USING (user_id)
),
final AS (
  SELECT user_id, business_id, actual, greatest(1.0, least(5.0, raw)) AS prediction, path FROM pred
)
"""


def item_cf_sql(n: int = 90, order: str = "lowest") -> str:
    """The CTE chain above with the neighbourhood size and direction filled in."""
    return _ITEM_CF_SQL.replace("{direction}", "ASC" if order == "lowest" else "DESC").replace("{n}", str(n))


ITEM_WEIGHTS_SQL = item_cf_sql() + "SELECT bi AS business_i, bj AS business_j, co_raters, weight FROM weights"

ITEM_NEIGHBORS_SQL = item_cf_sql() + """
SELECT user_id, business_id, neighbor_id, CAST(rank AS INTEGER) AS rank, weight, user_stars FROM nb
"""

ITEM_CF_PREDICTIONS_SQL = item_cf_sql() + "SELECT * FROM final"

ITEM_CF_PREDICTIONS_HIGHEST_SQL = item_cf_sql(order="highest") + "SELECT * FROM final"

PREDICTION_RMSE_SQL = item_cf_sql() + """
SELECT count(*) AS rows, sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse FROM final
"""

PREDICTION_ERROR_BANDS_SQL = item_cf_sql() + """,
bands AS (SELECT * FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'),
                                (3, '>=3 and <4'), (4, '>=4')) v(band, label)),
banded AS (SELECT CAST(least(floor(round(abs(prediction - actual), 9)), 4) AS INTEGER) AS band FROM final)
SELECT b.band, b.label, CAST(count(x.band) AS BIGINT) AS predictions
FROM bands b LEFT JOIN banded x USING (band) GROUP BY b.band, b.label
"""

PREDICTIONS_IN_ERROR_RANGE_SQL = item_cf_sql() + """
SELECT user_id, business_id, actual, prediction, abs(prediction - actual) AS abs_error
FROM final WHERE round(abs(prediction - actual), 9) >= 2
"""

ITEM_CF_JOB_SQL = item_cf_sql() + """
SELECT user_id, business_id, actual, prediction, abs(prediction - actual) AS abs_error FROM final
"""
