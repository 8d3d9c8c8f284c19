import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack_pieces, token_pieces, training_sequences
from quarry.llm.token_files import TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else capacity
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("low, high, n", [(1, 40, 500), (100, 128, 60), (20, 70, 400), (5, 5, 200), (1, 128, 1)])
def test_sequences_are_gapless_and_few(spark, low, high, n):
    dice = random.Random(n)
    lengths = [dice.randint(low, high) for _ in range(n)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = pack_pieces(pieces, 128).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == list(enumerate(lengths))
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 128
    assert len(filled) <= max(1.05 * best_fit(lengths, 128), best_fit(lengths, 128) + 1)


def test_ids_are_those_of_the_documents(spark, odd_documents, tokenizer_file):
    pieces = pack_pieces(token_pieces(odd_documents, tokenizer_file, capacity=100), 100)
    rows = pieces.collect()
    found, tokenizer = {}, Tokenizer.from_file(tokenizer_file)
    for row in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert row.length == len(row.ids) // 4 and row.ids_crc32 == zlib.crc32(row.ids)
        assert row.length == 100 or row.piece == 0
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, dtype="<u4").tolist())
    for doc_id, text in odd_documents.select("doc_id", "text").distinct().collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(found[doc_id]) == sorted(ids * (2 if doc_id == 7 else 1))
        assert doc_id == 7 or found[doc_id] == ids
    sequences = {r.sequence_id: r.ids for r in training_sequences(pieces).collect()}
    assert all(sequences[r.sequence_id][4 * r.offset :][: 4 * r.length] == r.ids for r in rows)


def test_no_rows(no_documents, tokenizer_file):
    assert pack_pieces(token_pieces(no_documents, tokenizer_file)).collect() == []
