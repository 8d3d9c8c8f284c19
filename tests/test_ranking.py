"""Exact top-k search against brute force, and ranking measures worked by hand."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.operators import top_products
from quarry.plans.ranking import ranking_measures, relevant_businesses


@pytest.mark.parametrize("together", [1_000_000, 40])
def test_search_equals_scoring_every_pair(spark, monkeypatch, together):
    monkeypatch.setattr(top_products, "ITEMS_TOGETHER", together)
    dice = random.Random(5)
    # Few different vectors, so that most scores tie, and one of length zero.
    vectors = [[float(dice.randint(0, 3)), float(dice.randint(0, 3))] for _ in range(12)] + [[0.0, 0.0]]
    items = {i: dice.choice(vectors) for i in range(600)}
    users = {u: (dice.choice(vectors), dice.sample(range(600), dice.choice([0, 5, 595]))) for u in range(60)}
    got = top_products.top_products(
        spark.createDataFrame([(u, f, r or None) for u, (f, r) in users.items()], "user int, features array<double>, left_out array<int>"),
        spark.createDataFrame(list(items.items()), "item int, features array<double>"),
        10,
    )
    want = []
    for user, (own, rated) in users.items():
        scored = sorted((-float(np.dot(own, f)), i) for i, f in items.items() if i not in rated)[:10]
        want += [(user, rank, item, -score) for rank, (score, item) in enumerate(scored, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_measures_worked_by_hand(spark):
    train = spark.createDataFrame([("u", "seen", 5.0), ("v", "seen", 3.0), ("w", "x", 1.0)], "user_id string, business_id string, stars double")
    test = spark.createDataFrame(
        [("u", "a", 5.0), ("u", "b", 4.0), ("u", "c", 4.5), ("u", "seen", 5.0), ("u", "d", 3.5), ("v", "a", 4.0), ("w", "a", 2.0), ("new", "a", 5.0)],
        train.schema,
    )
    relevant = relevant_businesses(train, test)
    assert sorted(tuple(r) for r in relevant.collect()) == [("u", "a"), ("u", "b"), ("u", "c"), ("v", "a")]
    ranked = spark.createDataFrame([("u", 1, "d"), ("u", 2, "b"), ("u", 3, "a"), ("v", 1, "b"), ("w", 1, "a")], "user_id string, rank int, business_id string")
    row = ranking_measures(ranked, relevant, 2).first()
    gained = 1 / math.log2(3)
    assert tuple(row) == (2, 2, pytest.approx(0.25), pytest.approx(1 / 6), pytest.approx(gained / (1 + gained) / 2))
    assert tuple(ranking_measures(ranked, relevant.limit(0), 2).first()) == (2, 0, None, None, None)
