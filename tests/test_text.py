"""Text features and Lloyd k-means against reference SQL, worked cases and invariants."""

from __future__ import annotations

import datetime
import math
import os

import pytest

from quarry.plans import text as T
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_reviews
from tests.conftest import duck, normalise

CASES = [
    (T.tokenize_reviews, T.TOKENIZE_REVIEWS_SQL),
    (T.dedupe_documents_job, T.DEDUPE_DOCUMENTS_SQL),
    (T.term_frequencies_job, T.TERM_FREQUENCIES_SQL),
    (T.tf_idf_job, T.TF_IDF_SQL),
    (T.seed_documents_job, T.SEED_DOCUMENTS_SQL),
    (T.document_centroid_distances, T.DOCUMENT_CENTROID_DISTANCES_SQL),
    (T.assign_nearest_job, T.ASSIGN_NEAREST_SQL),
    (T.update_centroids_job, T.UPDATE_CENTROIDS_SQL),
    (T.text_kmeans_assignments, T.TEXT_KMEANS_ASSIGNMENTS_SQL),
    (T.cluster_top_terms_job, T.CLUSTER_TOP_TERMS_SQL),
    (T.text_kmeans_report, T.TEXT_KMEANS_REPORT_SQL),
    (T.text_kmeans_counts_vs_tfidf, T.TEXT_KMEANS_COUNTS_VS_TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    assert normalise(got, 5) == normalise(want, 5)


def test_hashed_counts_match_mllib_hashing(spark):
    # Made-up token lists for the test: repeats, case, an empty token and non-ASCII text.
    docs = spark.createDataFrame(
        [("d1", ["a", "b", "a", "A"]), ("d2", ["", "ü", "naïve", "b"]), ("d3", ["x"] * 5), ("d4", [])],
        "doc_id string, tokens array<string>",
    )
    got = sorted(tuple(r) for r in T.hashed_term_frequencies(docs).collect())
    # The classic MLlib term-frequency transformer's own bucket for each term.
    hasher = spark.sparkContext._jvm.org.apache.spark.mllib.feature.HashingTF(T.HASH_FEATURES)
    want: dict[tuple[str, int], int] = {}
    for r in docs.collect():
        for term in r["tokens"]:
            key = (r["doc_id"], int(hasher.indexOf(term)))
            want[key] = want.get(key, 0) + 1
    assert got == sorted((d, f, n) for (d, f), n in want.items())


def test_a_document_of_common_terms_is_kept_and_a_stopped_run_goes_on(spark):
    # Texts made up for the test: "all" is in each of them, so its weight is 0.
    docs = spark.createDataFrame(
        [("d0", ["all"])] + [(f"d{i}", ["all", f"t{i % 4}", f"u{i % 7}"]) for i in range(1, 30)], "doc_id string, tokens array<string>"
    )
    vectors = T.document_vectors(docs)
    seeds = T.seed_documents(docs, 3)
    whole, _ = T.lloyd(vectors, seeds, 3, 6)
    state = scratch_path(spark, "stopped")
    T.lloyd(vectors, seeds, 3, 2, state)
    resumed, _ = T.lloyd(vectors, seeds, 3, 6, state)
    assert T.saved_centres(spark, state, 99)[0] == 6
    assert normalise(whole.collect()) == normalise(resumed.collect())
    assert {r["doc_id"] for r in whole.collect()} == {f"d{i}" for i in range(30)}


def test_saved_clusters_score_later_texts(spark):
    # Made-up texts of two kinds; the last holds a term that the model has never seen.
    early = [("a1", "tea cup tea"), ("a2", "tea cup"), ("b1", "road car"), ("b2", "road car car"), ("b3", "road")]
    late = [("n1", "tea"), ("n2", "road car"), ("n3", "tea unheard"), ("n4", None), ("n5", "road car")]
    columns = "review_id string, text string, loaded_at timestamp"
    loaded = datetime.datetime(2020, 1, 1)
    tokens = [T.tokenize(spark.createDataFrame([(*r, loaded) for r in rows], columns)) for rows in (early, late)]
    model, path = T.TextClusters.fit(T.dedupe_documents(tokens[0]), k=2), scratch_path(spark, "model")
    model.save(path)
    got = {r["review_id"]: r for r in T.TextClusters.load(spark, path).assign(tokens[1]).collect()}
    assert set(got) == {"n1", "n2", "n3", "n5"} and got["n2"][1:] == got["n5"][1:]
    idf = {r["term"]: r["idf"] for r in model.terms.collect()}
    centres = [{r["term"]: r["weight"] for r in model.centres.where(f"cluster_id = {j}").collect()} for j in range(2)]
    for review_id, words in late:
        if words:
            own = {w: words.split().count(w) * idf.get(w, math.log(6)) for w in words.split()}
            want = [sum((own.get(t, 0) - c.get(t, 0)) ** 2 for t in own.keys() | c.keys()) for c in centres]
            assert got[review_id]["sq_distance"] == pytest.approx(min(want)) and got[review_id]["cluster_id"] == want.index(min(want))
    nothing = T.TextClusters.fit(T.dedupe_documents(tokens[0]).limit(0))
    assert nothing.assign(tokens[1]).collect() == []


def test_skipping_documents_changes_no_cluster(spark, sf001, monkeypatch):
    reviews = read_reviews(spark, sf001, ("review_id", "text", "loaded_at")).where("length(text) < 400")
    docs = cut_lineage(T.dedupe_documents(T.tokenize(reviews)))
    vectors, seeds = cut_lineage(T.document_vectors(docs, "counts")), T.seed_documents(docs, 4)
    compared = []
    distances = T.distances_to_centres
    monkeypatch.setattr(T, "distances_to_centres", lambda v, c, k: compared.append(v.select("doc_id").distinct().count()) or distances(v, c, k))
    got, _ = T.lloyd(vectors, seeds, 4, 6)
    assert len(compared) > 3 and min(compared) < docs.count() / 2
    centres = T.seed_centres(vectors, seeds)
    for _ in range(6):
        assignment = cut_lineage(T.assign_nearest(T.centroid_distances(vectors, centres, 4)))
        centres = cut_lineage(T.update_centroids(vectors, assignment, centres))
    want = T.assign_nearest(T.centroid_distances(vectors, centres, 4))
    assert normalise(got.collect()) == normalise(want.collect())


def test_terms_are_weighed_and_summed_where_their_document_lies(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(f"d{i}", ["all", f"t{i % 4}", f"t{i % 4}"]) for i in range(20)], "doc_id string, tokens array<string>")
    vectors = T.document_vectors(docs)
    centres = cut_lineage(T.seed_centres(vectors, T.seed_documents(docs, 2)))
    for table in (vectors, T.distances_to_centres(vectors, centres, 2)):
        assert table.count() == (40 if table is vectors else 20)
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("feature", ["tfidf", "counts"])
def test_coded_texts_give_the_clusters_of_joined_terms_without_a_shuffle(spark, feature):
    # Texts made up for the test; one cluster too many, so that one has no seed.
    docs = [("d0", ["all"])] + [(f"d{i}", ["all", "", f"t{i % 4}", f"t{i % 4}", f"u{i % 7}"]) for i in range(1, 30)]
    docs = spark.createDataFrame(docs, "doc_id string, tokens array<string>")
    seeds, coded, state = T.seed_documents(docs, 3), T.code_texts(docs), scratch_path(spark, "stopped")
    T.cluster_documents(docs, coded, seeds, feature, 4, 2, state)
    got, centres = T.cluster_documents(docs, coded, seeds, feature, 4, 5, state)
    want, expected = T.cluster_documents(docs, None, seeds, feature, 4, 5)
    assert normalise(got.collect()) == normalise(want.collect())
    assert normalise(centres.collect()) == normalise(expected.select(*centres.columns).collect())
    plan = coded.distances(centres, 4, feature)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_texts_with_too_many_terms_are_not_coded(spark, monkeypatch):
    docs = spark.createDataFrame([("d1", ["a", "b"]), ("d2", ["c"])], "doc_id string, tokens array<string>")
    monkeypatch.setattr("quarry.operators.coded_texts.MAX_TERMS", 2)
    assert T.code_texts(docs) is None
