import random

import numpy as np
import pandas as pd

from quarry.llm.decontamination import BenchmarkIndex, edits_within, find_benchmark_passages, in_parts, word_codes


def fewest_edits(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, start=1):
        new = [i]
        for j, b in enumerate(words, start=1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edits_equal_the_full_table():
    choose = random.Random(2)
    for _ in range(200):
        item = [choose.randrange(4) for _ in range(choose.randrange(1, 80))]
        words = [choose.randrange(4) for _ in range(choose.randrange(90))]
        assert edits_within(np.array(item, dtype=np.uint64), np.array(words, dtype=np.uint64))[0] == fewest_edits(item, words)


def test_changed_passages_are_found_and_clean_documents_are_not(spark):
    choose = random.Random(4)
    vocabulary = ["".join(choose.choices("aeioustrnl", k=choose.randrange(2, 9))) for _ in range(3000)]
    items = [(i, choose.choices(vocabulary, k=choose.randrange(8, 70))) for i in range(60)]
    documents = []
    for i, words in items:
        for edits in (0, len(words) // 12):
            changed = list(words)
            for place in choose.sample(range(len(words)), edits):
                changed[place] = "changed"
            documents.append((i * 10 + bool(edits), choose.choices(vocabulary, k=50) + changed + choose.choices(vocabulary, k=50)))
        documents.append((i * 10 + 5, choose.choices(vocabulary, k=150)))
        documents.append((i * 10 + 6, words[: len(words) // 2] + choose.choices(vocabulary, k=50)))
    table = spark.createDataFrame([(i, ", ".join(w).title()) for i, w in documents], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(table, benchmark).collect()}
    assert {(i * 10, i) for i, _ in items} <= found
    assert len(found & {(i * 10 + 1, i) for i, _ in items}) >= 0.9 * sum(len(w) >= 12 for _, w in items)
    assert {d % 10 for d, _ in found} == {0, 1}


def test_passages_that_open_a_text_are_found_whatever_stands_before_it():
    choose = np.random.default_rng(5)
    items = [(i, choose.integers(1, 1 << 63, 25, dtype=np.uint64)) for i in range(40)]
    index = BenchmarkIndex(items, 0.8)
    other = choose.integers(1, 1 << 63, 60, dtype=np.uint64)
    for k, words in items:
        text = np.r_[words[3:], other]
        alone = index.passages(text, np.zeros(len(text), dtype=int))
        after = index.passages(np.r_[other, text], np.repeat([0, 1], [len(other), len(text)]))
        assert {(1, k): (edits, end + len(other)) for (_, k), (edits, end) in alone.items()} == after


def test_every_passage_within_the_accepted_edits_is_found():
    choose = np.random.default_rng(6)
    for size in (5, 9, 14, 25, 40, 59, 200):
        items = [(i, choose.integers(1, 1 << 63, size, dtype=np.uint64)) for i in range(60)]
        index, allowed = BenchmarkIndex(items, 0.8), size // 5
        around = choose.integers(1, 1 << 63, 50, dtype=np.uint64)
        near_ends = np.r_[:allowed, size - allowed : size]
        for k, words in items:
            for places in (np.arange(size), near_ends):
                changed = words.copy()
                changed[choose.choice(places, allowed, replace=False)] = 7
                text = np.r_[around, changed, around]
                assert (0, k) in index.passages(text, np.zeros(len(text), dtype=int))


def test_texts_are_looked_up_in_parts_of_bounded_size():
    texts = [b"", b"12345", b"1234", b"1", b"12345678901234", b"", b"123"]
    parts = list(in_parts(pd.DataFrame({"text": texts}), 10))
    assert [part["text"].tolist() for part in parts] == [texts[:4], texts[4:5], texts[5:]]
    assert list(in_parts(pd.DataFrame({"text": []}), 10)) == []


def test_items_of_few_words_are_found_unchanged(spark):
    documents = spark.createDataFrame(
        [(1, "so: who wrote the Iliad? who wrote the iliad"), (2, "who wrote the odyssey"), (3, "iliad")], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(1, "Who wrote the Iliad"), (2, "Iliad"), (3, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.item_words, r.end_byte) for r in find_benchmark_passages(documents, benchmark).collect()}
    assert found == {(1, 1): (0, 4, 23), (1, 2): (0, 1, 23), (3, 2): (0, 1, 5)}


def test_scripts_without_spaces_are_split_into_characters(spark):
    text = "été 東京、𠀀ไทย x。y".encode()
    _, begins, ends = word_codes(text)
    assert [text[a:b].decode() for a, b in zip(begins, ends, strict=True)] == ["été", "東", "京", "𠀀", "ไ", "ท", "ย", "x", "y"]
    items = [(1, "日本で一番高い山は富士山です。"), (2, "แม่น้ำที่ยาวที่สุดในโลก")]
    texts = [(1, "質問:日本で一番高い山は、富士山だ。答えを書きなさい。"), (2, "คำถาม แม่น้ำที่ยาวที่สุดในโลกคือ"), (3, "今日は天気がいいので散歩に行きました。")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents, benchmark).collect()} == {(1, 1), (2, 2)}


def test_odd_rows(spark, odd_documents, no_documents):
    items = [(1, "quick BROWN fox, jumps over the lazy dog"), (2, None), (3, "the"), (None, "saute par dessus le chien paresseux de"), (5, "word1 and1 word2 and2 word3 and3 word4")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(((r.doc_id, r.item_id) for r in find_benchmark_passages(odd_documents, benchmark).collect()), key=str)
    assert found == [(1, 1), (1, 3), (2, 1), (2, 3), (6, 5), (7, None), (7, None)]
    assert find_benchmark_passages(no_documents, benchmark).collect() == []
    assert find_benchmark_passages(odd_documents, benchmark.limit(0)).collect() == []
