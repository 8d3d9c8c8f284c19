"""Numeric clustering and factor-model jobs: invariants, worked cases and reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import clustering as C, ratings
from tests.conftest import duck, normalise


@pytest.mark.parametrize(
    "job,sql",
    [
        (C.user_profile_ingest, C.USER_PROFILE_INGEST_SQL),
        (C.user_feature_vectors, C.USER_FEATURE_VECTORS_SQL),
        (C.user_wssse_given_centers, C.WSSSE_GIVEN_CENTERS_SQL),
    ],
    ids=["ingest", "vectors", "wssse"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    assert normalise(got) == normalise(duck(data_dir, sql))


def _points(spark, values):
    return spark.createDataFrame([(f"u{i}", [float(v)]) for i, v in enumerate(values)], "user_id string, features array<double>")


def test_worked_kmeans_and_bisecting(spark):
    pts = _points(spark, [1, 2, 3, 101, 102, 103, 1001, 1002, 1003])
    km = C.kmeans(pts, 3, 20, seed=1).orderBy("cluster_id").collect()
    assert [r["center"][0] for r in km] == pytest.approx([2.0, 102.0, 1002.0])
    assert km[0]["wssse"] == pytest.approx(6.0)
    bk = C.bisecting_kmeans(pts, 4, 20, seed=1).collect()
    assert len(bk) == 4 and sum(r["size"] for r in bk) == 9
    assert bk[0]["wssse"] == pytest.approx(4.5)


def test_user_clusterings_invariants(spark, sf001):
    pts = C.user_feature_vectors(spark, sf001)
    n = pts.count()
    for table in (C.user_kmeans(spark, sf001), C.user_bisecting_kmeans(spark, sf001)):
        rows = table.orderBy("cluster_id").collect()
        assert sum(r["size"] for r in rows) == n
        centres = [r["center"][0] for r in rows]
        assert centres == sorted(centres)
        assert sum(r["cost"] for r in rows) == pytest.approx(rows[0]["wssse"])
    sweep = C.user_kmeans_k_sweep(spark, sf001).collect()
    mean = pts.select(F.avg(F.col("features")[0])).first()[0]
    total = pts.select(F.sum((F.col("features")[0] - mean) ** 2)).first()[0]
    assert [r["k"] for r in sorted(sweep, key=lambda r: r["k"])] == list(range(2, 9))
    assert all(r["wssse"] <= total * (1 + 1e-9) and 1 <= r["clusters"] <= r["k"] for r in sweep)


def test_mixture_invariants(spark, sf001):
    n = C.user_feature_vectors(spark, sf001).count()
    comps = C.user_gaussian_mixture(spark, sf001).collect()
    assert len(comps) == 3
    assert sum(r["weight"] for r in comps) == pytest.approx(1.0)
    assert sum(r["members"] for r in comps) == n
    means = [r["mean"][0] for r in sorted(comps, key=lambda r: r["component"])]
    assert means == sorted(means)
    assign = C.mixture_assignments(spark, sf001).collect()
    assert len(assign) == n
    for r in assign:
        assert sum(r["probabilities"]) == pytest.approx(1.0)
        assert r["probabilities"][r["component"]] == max(r["probabilities"])


def test_co_raters_matches_sql(spark, data_root):
    from quarry.plans import similarity

    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        got = [tuple(r) for r in similarity.business_co_raters(spark, d).collect()]
        assert normalise(got) == normalise(duck(d, similarity.BUSINESS_CO_RATERS_SQL))


def test_similar_pairs_are_exact_and_recall_high(spark, data_root):
    from quarry.plans import similarity

    for folder in ("sf0.01", "sf0.1"):
        train, _ = ratings.load_train_test(spark, os.path.join(data_root, folder))
        truth = {(r[0], r[1]): r[2] for r in similarity.exact_jaccard_pairs(train, 0.5).collect()}
        got = {(r[0], r[1]): r[2] for r in similarity.similar_pairs(train, 0.5).collect()}
        for pair, j in got.items():
            assert pair in truth and j == pytest.approx(truth[pair])
        strong = [p for p, j in truth.items() if j >= 0.6]
        if strong:
            assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_similar_pairs_on_made_up_raters(spark):
    # Made-up rater sets: b1 and b2 share 5 of 6 raters, b3 is disjoint.
    rows = [(f"u{i}", "b1", 4.0) for i in range(6)] + [(f"u{i}", "b2", 3.0) for i in range(1, 7)]
    rows += [(f"v{i}", "b3", 5.0) for i in range(8)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    got = [tuple(r) for r in similarity_pairs(train)]
    assert got == [("b1", "b2", pytest.approx(5 / 7))]


def similarity_pairs(train):
    from quarry.plans import similarity

    return similarity.similar_pairs(train, 0.5).collect()
