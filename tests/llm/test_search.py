import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import search
from quarry.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_document_scored(documents, items, top=10):
    """The same ranking by scoring every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 10 + (90 * sum(c.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scored.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(found, key=repr)


def found(result):
    return sorted((tuple(r) for r in result.collect()), key=repr)


@pytest.mark.parametrize("block_documents, held_bytes", [(512, 1 << 23), (3, 50_000)])
def test_agrees_with_scoring_every_document(spark, sf0001, monkeypatch, block_documents, held_bytes):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block_documents)
    monkeypatch.setattr("quarry.llm.words.HELD_BYTES", held_bytes)
    documents = read_table(spark, sf0001, "documents", ("doc_id", "text"))
    items = read_table(spark, sf0001, "benchmark", ("item_id", "text"))
    want = every_document_scored(documents.collect(), items.collect())
    assert found(search.ranked_search(search.build_index(documents), items)) == want and len(want) > 100


def test_odd_rows_and_items(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_TOGETHER", 2)
    items = [(1, "The RIVER bank, the fox"), (2, None), (3, "..."), (4, "chien café"), (5, "word1 and1 row id"), (None, "nowhere")]
    got = search.ranked_search(search.build_index(odd_documents), spark.createDataFrame(items, "item_id int, text string"), top=3)
    want = every_document_scored([tuple(r) for r in odd_documents.select("doc_id", "text").collect()], items, top=3)
    assert found(got) == want and {1, 4, 5} == {r[0] for r in want}


def test_bounds_are_never_below_the_score(spark, sf0001):
    index = search.build_index(read_table(spark, sf0001, "documents", ("doc_id", "text")))
    query = search.Query([r.text for r in read_table(spark, sf0001, "benchmark", ("text",)).collect()])
    query.weigh(200, 50_000, search.document_frequencies(index, query))
    for row in index.collect():
        norm = query.norm(search.np.array(row.n_terms))
        slices = search.np.frombuffer(row.slices, dtype=search.np.uint8).reshape(row.n_slices, -1)
        bounds = query.bounds(row.most, row.n_slices, slices, norm)
        assert (bounds >= query.totals(query.worth(query.count(row.texts), norm))).all()


def test_no_rows(spark, no_documents):
    items = spark.createDataFrame([(1, "some text")], "item_id int, text string")
    assert search.ranked_search(search.build_index(no_documents), items).collect() == []
    assert search.ranked_search(search.build_index(items.select(F.col("item_id").alias("doc_id"), "text")), items.limit(0)).collect() == []
