"""Rating preparation and item-based prediction against reference SQL and worked cases."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from quarry.operators import rating_tiles
from quarry.plans import item_cf, ratings, reviews
from tests.conftest import duck, normalise

CASES = [
    (ratings.latest_rating_per_pair, ratings.LATEST_RATING_PER_PAIR_SQL),
    (ratings.rating_ingest, ratings.RATING_INGEST_SQL),
    (ratings.user_rating_means, ratings.USER_RATING_MEANS_SQL),
    (ratings.business_rating_means, ratings.BUSINESS_RATING_MEANS_SQL),
    (ratings.cold_start_labels, ratings.COLD_START_SQL),
    (ratings.unpredicted_test_pairs, ratings.UNPREDICTED_SQL),
    (ratings.fallback_predictions, ratings.FALLBACK_SQL),
    (ratings.dense_id_encoding, ratings.DENSE_IDS_SQL),
    (reviews.business_star_stats, reviews.BUSINESS_STAR_STATS_SQL),
    (item_cf.item_weights_job, item_cf.ITEM_WEIGHTS_SQL),
    (item_cf.item_neighbors_job, item_cf.ITEM_NEIGHBORS_SQL),
    (item_cf.item_cf_predictions, item_cf.ITEM_CF_PREDICTIONS_SQL),
    (item_cf.item_cf_predictions_highest, item_cf.ITEM_CF_PREDICTIONS_HIGHEST_SQL),
    (item_cf.prediction_rmse, item_cf.PREDICTION_RMSE_SQL),
    (item_cf.prediction_error_bands, item_cf.PREDICTION_ERROR_BANDS_SQL),
    (item_cf.predictions_in_error_range, item_cf.PREDICTIONS_IN_ERROR_RANGE_SQL),
    (item_cf.item_cf_job, item_cf.ITEM_CF_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    assert normalise(got) == normalise(want)


def _worked_case(spark):
    train = spark.createDataFrame(
        [
            ("u1", "A", 5.0), ("u1", "B", 3.0),
            ("u2", "A", 4.0), ("u2", "B", 2.0), ("u2", "C", 1.0),
            ("u3", "B", 5.0), ("u3", "C", 4.0),
            ("u4", "A", 1.0), ("u4", "C", 2.0),
        ],
        "user_id string, business_id string, stars double",
    )
    test = spark.createDataFrame(
        [("u1", "C", 4.0), ("u4", "B", 2.0), ("u3", "Z", 2.0), ("u9", "A", 5.0), ("u9", "Z", 1.0)],
        "user_id string, business_id string, stars double",
    )
    return train, test


def test_worked_weights_and_predictions(spark):
    train, test = _worked_case(spark)
    w = {(r["business_i"], r["business_j"]): r["weight"] for r in item_cf.item_weights(train, test).collect()}
    assert w[("B", "A")] == pytest.approx(23 / 45)
    assert w[("C", "A")] == pytest.approx(2 / 5)
    assert w[("B", "C")] == pytest.approx(22 / 35)
    preds = {(r["user_id"], r["business_id"]): (r["prediction"], r["path"]) for r in item_cf.item_cf_predict(train, test).collect()}
    assert preds[("u1", "C")][0] == pytest.approx(3.777778, abs=1e-6) and preds[("u1", "C")][1] == "neighbourhood"
    assert preds[("u4", "B")] == (1.5, "user")
    assert preds[("u3", "Z")] == (4.5, "user")
    assert preds[("u9", "A")][0] == pytest.approx(10 / 3) and preds[("u9", "A")][1] == "business"
    assert preds[("u9", "Z")] == (3.0, "default")
    scored = item_cf.item_cf_predict(train, test)
    bands = [r["predictions"] for r in ratings.error_bands(scored).orderBy("band").collect()]
    assert bands == [2, 1, 2, 0, 0]
    assert ratings.rmse(scored).first()["rmse"] == pytest.approx(1.632615, abs=1e-6)
    low = {(r["user_id"], r["business_id"]): r["prediction"] for r in item_cf.item_cf_predict(train, test, n=1).collect()}
    high = {(r["user_id"], r["business_id"]): r["prediction"] for r in item_cf.item_cf_predict(train, test, n=1, order="highest").collect()}
    assert low[("u1", "C")] == pytest.approx(5.0)
    assert high[("u1", "C")] == pytest.approx(3.0)


def test_sweep_agrees_with_the_predictor_at_each_size(spark):
    train, test = _worked_case(spark)
    rows = {r["n"]: r for r in item_cf.neighbourhood_sweep(train, test, (1, 2, 90)).collect()}
    for n, row in rows.items():
        expected = ratings.rmse(item_cf.item_cf_predict(train, test, n=n)).first()
        assert (row["test_rows"], row["rmse"]) == (5, pytest.approx(expected["rmse"]))
    assert [n for n, r in sorted(rows.items()) if r["best"]] == [min(rows, key=lambda n: (round(rows[n]["rmse"], 9), n))]


def test_one_prediction_per_test_row_in_range(spark, sf001):
    train, test = ratings.load_train_test(spark, sf001)
    preds = item_cf.item_cf_predict(train, test)
    assert preds.count() == test.count()
    lo, hi = preds.agg({"prediction": "min"}).first()[0], preds.agg({"prediction": "max"}).first()[0]
    assert 1.0 <= lo <= hi <= 5.0
    bands = ratings.error_bands(preds).collect()
    assert sum(r["predictions"] for r in bands) == test.count()


def test_small_neighbourhood_matches_sql(spark, sf001):
    train, test = ratings.load_train_test(spark, sf001)
    got = [tuple(r) for r in item_cf.item_cf_predict(train, test, n=5).collect()]
    want = duck(sf001, item_cf.item_cf_sql(n=5) + "SELECT * FROM final")
    assert normalise(got) == normalise(want)


def test_weights_and_neighbourhoods_over_several_blocks_of_businesses(spark, sf001, monkeypatch):
    monkeypatch.setattr(rating_tiles, "BLOCK_RATINGS", 300)
    train, test = ratings.load_train_test(spark, sf001)
    weights = [tuple(r) for r in item_cf.item_weights(train, test).collect()]
    assert normalise(weights) == normalise(duck(sf001, item_cf.ITEM_WEIGHTS_SQL))
    near = [tuple(r) for r in item_cf.item_neighbors(train, test, n=5).collect()]
    assert normalise(near) == normalise(duck(sf001, item_cf.item_cf_sql(n=5) + "SELECT user_id, business_id, neighbor_id, rank, weight, user_stars FROM nb"))


def test_only_ratings_are_dealt_to_tiles_and_no_co_raters(spark):
    # 40 users who all rated the same 30 businesses: 36,000 co-ratings from 1,200 ratings.
    train = spark.range(1200).selectExpr("concat('u', id % 40) user_id", "concat('b', id div 40) business_id", "1.0D + id % 5 stars")
    tiles = rating_tiles.rating_tiles(train, train)
    dealt = tiles.where("part <> 'asked'").selectExpr("sum(size(users)) n", "count(distinct row) + count(distinct column) blocks").first()
    assert dealt["n"] <= 1200 * dealt["blocks"] * 2
    assert item_cf.item_weights(train, train).where("co_raters = 40").count() == 900


def test_weights_are_rounded_as_spark_rounds_them(spark):
    values = [1 / 1024, 1 / 5120, 3 / 5120, 1 / 3, 0.0, 1.0, 7 / 10240, 0.1234567885, 0.1234567895]
    rounded = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").selectExpr("round(v, 9)").collect()]
    assert [x / 1e9 for x in rating_tiles.rounded_billionths(np.array(values))] == rounded


def test_quarantine_reasons(spark):
    # Made-up held-out lines, including a header line repeated inside the data.
    lines = spark.createDataFrame(
        [("u", "b", "4.0"), ("user_id", "business_id", "stars"), ("u", "b", "five"), ("u", "c", ""),
         ("u", "d", None), ("u", "e", "7"), ("u", "b", "4 "), ("u", "f", " 2")],
        "user_id string, business_id string, stars string",
    )
    reasons = {r["business_id"]: r["reason"] for r in ratings.quarantined_test_lines(lines).collect()}
    assert reasons == {"b": "not a number", "c": "empty stars", "d": "null stars", "e": "out of range"}
    rows = sorted(tuple(r) for r in ratings.heldout_rows(lines).collect())
    assert rows == [("u", "b", 4.0), ("u", "f", 2.0)]
    assert not math.isnan(rows[0][2])
