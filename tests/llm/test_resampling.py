import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import resampling
from quarry.llm.words import lower_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(documents, target, max_words, buckets, min_words, percent):
    """The same draw with dictionaries and one loop per document."""

    def runs(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, max_words + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(b for _, x in documents for b in runs(x)), Counter(b for x in target for b in runs(x))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in documents:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        rows.append([doc_id, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text)) >= min_words])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(drawn[: percent * len(drawn) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 97)])
def test_agrees_with_a_plain_version(spark, odd_documents, max_words, buckets):
    target = spark.createDataFrame([("The river bank, the old FOX.",), (None,), ("",), ("café dog",)], "text string")
    got = resampling.importance_resample(odd_documents, target, 60, max_words, buckets, min_words=4)
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    want = plain(rows, [r.text for r in target.collect()], max_words, buckets, 4, 60)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
    assert sum(r[4] is not None for r in want) > 2


def test_planes_give_exact_sums():
    dice = np.random.default_rng(1)
    counts, gains = dice.integers(0, 5000, (7, 130)) * dice.integers(0, 2, (7, 130)), dice.integers(-9000, 9000, 130)
    assert (resampling.gain_sums(counts, gains) == counts @ gains).all()
    assert (resampling.gain_sums(counts, np.full(130, -8192)) == counts @ np.full(130, -8192)).all()


def test_words_of_many_texts():
    texts = ["", None, "  Ab-c1\x1cÉté É x ", "...", "a\x00b\tC"]
    owner, found = lower_words(texts)
    assert list(zip(owner.tolist(), found.to_pylist(), strict=True)) == [(i, w) for i, t in enumerate(texts) for w in words(t)]


def test_no_rows(spark, no_documents):
    target = spark.createDataFrame([("some text",)], "text string")
    assert resampling.importance_resample(no_documents, target).collect() == []
    assert resampling.importance_resample(target.selectExpr("1L AS doc_id", "text"), no_documents).count() == 1
