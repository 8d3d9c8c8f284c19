"""Itemset mining: reference SQL, brute force, method agreement and the report sink."""

from __future__ import annotations

import itertools
import os

import pytest

from quarry.operators import basket_blocks
from quarry.plans import itemsets as I
from tests.conftest import duck, normalise

CASES = [
    (I.frequent_itemsets_job, I.FREQUENT_ITEMSETS_SQL),
    (I.frequent_itemset_report, I.FREQUENT_ITEMSETS_SQL),
    (I.son_itemsets_job, I.FREQUENT_ITEMSETS_SQL),
    (I.basket_sets_job, I.BASKET_SETS_SQL),
    (I.frequent_items_job, I.FREQUENT_ITEMS_SQL),
    (I.frequent_pairs_job, I.FREQUENT_PAIRS_SQL),
    (I.candidate_itemsets_job, I.CANDIDATE_ITEMSETS_SQL),
    (I.itemset_support_job, I.ITEMSET_SUPPORT_SQL),
    (I.word_inverted_index, I.WORD_INVERTED_INDEX_SQL),
    (I.word_pair_cooccurrence, I.WORD_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    assert normalise(got) == normalise(want)


def brute_force(baskets: dict[int, set[str]], support: int, max_size: int | None = None):
    words = sorted(set().union(*baskets.values())) if baskets else []
    out = {}
    for k in range(1, (max_size or len(words)) + 1):
        found = False
        for combo in itertools.combinations(words, k):
            n = sum(1 for b in baskets.values() if set(combo) <= b)
            if n >= support:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def _lines(spark, rows):
    df = spark.createDataFrame(rows, "basket_id bigint, word string")
    return I.basket_lines(df)


# Small made-up baskets with the odd rows the miner must ignore or keep apart.
ODD_ROWS = [
    (1, "a"), (1, "b"), (1, "c"), (1, "a"),
    (2, "a"), (2, "b"), (2, "c"),
    (3, "a"), (3, "b"), (3, None), (3, ""),
    (4, "a"), (4, "c"), (4, "A"), (4, "c "),
    (5, "d"), (5, "d"),
    (6, "A"), (6, "c "), (6, "b"),
]


def test_sets_are_counted_over_several_blocks_and_passes(spark, monkeypatch):
    monkeypatch.setattr(basket_blocks, "BLOCK_BASKETS", 2)
    monkeypatch.setattr(basket_blocks, "SETS_TOGETHER", 2)
    lines = _lines(spark, [(b, w) for b in range(40) for w in "abcdefg" if (b * 7 + ord(w)) % 5])
    baskets: dict[int, set[str]] = {}
    for b, w in lines.collect():
        baskets.setdefault(b, set()).add(w)
    got = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(lines, 8).collect()}
    assert got == brute_force(baskets, 8)


@pytest.mark.parametrize("support", [1, 2, 3, 4, 6, 7])
def test_methods_agree_with_brute_force(spark, support):
    lines = _lines(spark, ODD_ROWS)
    baskets: dict[int, set[str]] = {}
    for b, w in ODD_ROWS:
        if w:
            baskets.setdefault(b, set()).add(w)
    want = brute_force(baskets, support)
    for method in (
        lambda: I.frequent_itemsets(lines, support),
        lambda: I.fpgrowth_itemsets(lines, support),
        lambda: I.son_itemsets(lines, support, chunks=3),
        lambda: I.son_itemsets(lines, support, chunks=1),
    ):
        got = {tuple(r["items"]): r["support"] for r in method().collect()}
        assert got == want


def test_worked_baskets(spark):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "b"), (4, "a"), (4, "c"), (5, "d"), (5, "d")]
    lines = _lines(spark, rows)
    got = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(lines, 2).collect()}
    assert got == {("a",): 4, ("b",): 3, ("c",): 3, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 2, ("a", "b", "c"): 2}
    assert {tuple(r["items"]) for r in I.frequent_itemsets(lines, 4).collect()} == {("a",)}
    assert I.frequent_itemsets(lines, 6).count() == 0


def test_subsets_of_frequent_sets_are_frequent(spark, sf001):
    lines = I._lines(spark, sf001)
    sets = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(lines, 5, max_size=3).collect()}
    for items, sup in sets.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= sup


def test_max_size_and_son_independent_of_chunks(spark, sf001):
    lines = I._lines(spark, sf001)
    base = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(lines, 8, max_size=2).collect()}
    assert max(len(k) for k in base) == 2
    for chunks in (2, 5):
        got = {tuple(r["items"]): r["support"] for r in I.son_itemsets(lines, 8, chunks, max_size=2).collect()}
        assert got == base


def test_sampled_itemsets_bounds(spark, data_root):
    lines = I._lines(spark, os.path.join(data_root, "sf0.1"))
    s = I.default_support(lines) // 2
    truth = {tuple(r["items"]): r["support"] for r in I.frequent_itemsets(lines, int(0.8 * s), max_size=3).collect()}
    got = {tuple(r["items"]): r["est_support"] for r in I.sampled_itemsets(lines, s, 3, 0.1, seed=3).collect()}
    for items, t in truth.items():
        if t >= 1.2 * s:
            assert items in got
    for items, est in got.items():
        assert items in truth and truth[items] >= 0.8 * s
        assert abs(est - truth[items]) <= 0.2 * truth[items]


def test_approx_top_words_bounds(spark, sf001):
    lines = I._lines(spark, sf001)
    baskets = lines.select("basket_id").distinct().count()
    exact = {r["item"]: r["support"] for r in I.item_support(lines).collect()}
    got = {r["word"]: r["est_baskets"] for r in I.approx_top_words(spark, sf001, k=20).collect()}
    assert len(got) <= 20
    top = sorted(exact.items(), key=lambda kv: -kv[1])[:20]
    for w, c in top:
        if c >= 0.01 * baskets and c > sorted(exact.values(), reverse=True)[20]:
            assert w in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * baskets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_text_itemsets_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = [tuple(r) for r in I.review_text_itemsets(spark, d).collect()]
    assert normalise(got) == normalise(duck(d, I.REVIEW_TEXT_ITEMSETS_SQL))
    assert got


def test_rules_follow_from_the_supports(spark):
    # Baskets made up for the test.
    baskets = [("a", "b"), ("a", "b", "c"), ("a", "c"), ("b",), ("a", "b", "c")]
    lines = spark.createDataFrame([(i, w) for i, b in enumerate(baskets) for w in b], "basket_id long, item string")
    rules = I.association_rules(I.frequent_itemsets(lines, 2), 5, 0.7).collect()
    found = {("".join(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"]) for r in rules}
    assert found == {
        ("a", "b"): (3, 0.75, pytest.approx(0.9375)),
        ("b", "a"): (3, 0.75, pytest.approx(0.9375)),
        ("a", "c"): (3, 0.75, pytest.approx(1.25)),
        ("c", "a"): (3, 1.0, pytest.approx(1.25)),
        ("bc", "a"): (2, 1.0, pytest.approx(1.25)),
    }
