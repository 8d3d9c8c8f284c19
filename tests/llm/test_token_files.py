import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.llm.token_files import TOKENIZER_FILE, corpus_token_index, pack, piece_ids, read_token_files, unpack, write_token_files
from quarry.session import scratch_path


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), min_size=1), min_size=1))
def test_ids_are_packed_and_read_back(documents):
    lengths = np.array([len(d) for d in documents])
    words, escapes, word_at, escape_at = pack(np.array(sum(documents, []), dtype=np.int64), lengths)
    assert unpack(words, escapes).tolist() == sum(documents, [])
    word_to, escape_to = np.r_[word_at[1:], len(words)], np.r_[escape_at[1:], len(escapes)]
    for k, document in enumerate(documents):
        assert unpack(words[word_at[k] : word_to[k]], escapes[escape_at[k] : escape_to[k]]).tolist() == document


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from(" \t\n\x1c\x85\xa0ab'sé1!<|endoftext|>中")))
def test_pieces_have_the_ids_of_the_whole_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = piece_ids(file.read())
    texts = [text, "", text[::-1]]
    whole = [Tokenizer.encode(pieces.tokenizer, t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in pieces.encode(texts)] == whole


def test_known_pieces_are_replaced_while_texts_are_encoded(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 5)
    monkeypatch.setattr(token_files, "HELD_CHARACTERS", 20)
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = token_files.PieceIds(file.read())
    texts = [f"word{i % 7} and{i % 3} some other" for i in range(50)] + ["before <|endoftext|> after"]
    assert list(pieces.encode_stream(texts)) == [pieces.whole(text) for text in texts]


def test_files_hold_all_documents_in_order(spark, odd_documents, tokenizer_file):
    path = scratch_path(spark, "tokens")
    write_token_files(odd_documents, path, tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    given_rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text))
    for row, (doc_id, text) in zip(found, given_rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_no_rows(no_documents):
    assert corpus_token_index(no_documents).collect() == []
