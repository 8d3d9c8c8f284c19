import random

import pytest

from quarry.llm.repeats import remove_repeats


def without_repeats(documents, length=50):
    """Kept bytes and removed runs of each document, by trying every string."""
    first, results = {}, {}
    for doc_id, text in sorted(documents):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], doc_id)
    for doc_id, text in documents:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        results[doc_id] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return results


@pytest.mark.parametrize(("letters", "part_bytes"), [("ab", 1 << 20), ("abcdefghijklmnop ", 1 << 20), ("abcdefghijklmnop ", 1000)])
def test_the_result_is_that_of_trying_every_string(spark, letters, part_bytes):
    choose = random.Random(len(letters))
    passages = ["".join(choose.choices(letters, k=k)) for k in (49, 50, 51, 80, 300)]
    documents = []
    for i in range(120):
        parts = [choose.choice(passages) if choose.random() < 0.5 else "".join(choose.choices(letters, k=choose.randrange(60))) for _ in range(choose.randrange(6))]
        documents.append((i, "".join(parts)))
    documents += [(200, "a" * 400), (201, "a" * 170), (202, documents[5][1])]
    choose.shuffle(documents)
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table, part_bytes=part_bytes).collect()}
    assert found == without_repeats([(i, t.encode()) for i, t in documents])


def test_odd_rows(odd_documents, no_documents):
    rows = remove_repeats(odd_documents).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 11
    assert found[3].n_bytes == 0 and bytes(found[3].kept) == b""
    assert found[6].n_removed == found[7].n_removed == found[None].n_removed == 0
    assert remove_repeats(no_documents).collect() == []
