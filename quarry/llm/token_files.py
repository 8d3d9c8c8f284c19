"""Tokenised corpora on disk, packed by Simple-8b.

Ids are packed into 64-bit words: 4 bits select how many ids the word holds, and the other 60 bits
hold them in equal widths.  An id too large for its width is an escape: its place holds only ones,
and the id stands in a list of 32-bit numbers.  For every id the cheapest selector is chosen, with
the escapes it would need.  A document begins with a word of its own, so it can be read alone, and
all words of a block are decoded together, selector by selector.

The files are Parquet, one row per block of documents, with the packed words as binary values.
Spark's writer puts them in place only when a task is complete, so a lost executor leaves no half
files.  File by file and row by row, documents stand in ascending order of their ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import scratch_path
from quarry.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 18
STRETCH = 1024
KNOWN_PIECES = 300_000
HELD_CHARACTERS = 1 << 22

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
MARKS = (np.int64(1) << WIDTHS) - 1

BLOCK_SCHEMA = (
    "part int, block int, first_id bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<int>, "
    "word_at array<int>, escape_at array<int>, words binary, escapes binary"
)


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words and escapes of documents with these ``lengths``, their ids one after another.

    Also returns where each document begins in the words and in the escapes.
    """
    ids = np.asarray(ids, dtype=np.int64)
    n, ends, largest = len(ids), np.cumsum(lengths), ids.max(initial=0)
    # A word ends with its document, and with each stretch of it, so that all stretches can be cut at once.
    place = np.arange(n, dtype=np.int32) - np.repeat((ends - lengths).astype(np.int32), lengths)
    left = np.minimum(np.repeat(np.asarray(lengths, dtype=np.int32), lengths) - place, STRETCH - place % STRETCH)
    # Bits per id in units that every count divides, with the selector in the last four bits.
    cheapest = np.full(n, np.iinfo(np.int32).max, dtype=np.int32)
    for selector, (count, mark) in enumerate(zip(COUNTS.tolist(), MARKS.tolist(), strict=True)):
        if count > 1 and np.count_nonzero(ids < mark) < n // 10:
            continue  # too narrow for nearly all ids
        unit = 840 // count * 16
        bits = (left < count) * np.int32(1 << 30) + np.int32(64 * unit + selector)
        if largest >= mark:
            escapes = np.zeros(n + count, dtype=np.int32)
            np.cumsum(ids >= mark, out=escapes[1 : n + 1])
            bits += (escapes[count:] - escapes[:n]) * np.int32(32 * unit) * (left >= count)
        np.minimum(cheapest, bits, out=cheapest)
    best = cheapest & 15

    begins_word, steps = np.zeros(n, dtype=bool), COUNTS[best]
    at = np.flatnonzero(place % STRETCH == 0)
    end = at + left[at]
    while len(at):
        begins_word[at] = True
        at = at + steps[at]
        at, end = at[at < end], end[at < end]
    at = np.flatnonzero(begins_word)
    chosen, escaped = best[at], np.zeros(len(ids), dtype=bool)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, width, mark) in enumerate(zip(COUNTS, WIDTHS, MARKS, strict=True)):
        here = np.flatnonzero(chosen == selector)
        places = at[here, None] + np.arange(count)
        values = ids[places]
        escaped[places] = values >= mark
        shifted = np.minimum(values, mark).astype(np.uint64) << (np.arange(count) * width).astype(np.uint64)
        words[here] |= np.bitwise_or.reduce(shifted, axis=1)
    begins = ends - lengths
    return words, ids[escaped].astype("<u4"), np.searchsorted(at, begins), np.r_[0, np.cumsum(escaped)][begins]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` was given, of a whole block or of one document's words and escapes."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    begins = ends - COUNTS[chosen]
    ids = np.zeros(ends[-1] if len(ends) else 0, dtype="<u4")
    escaped = np.zeros(len(ids), dtype=bool)
    for selector, (count, width, mark) in enumerate(zip(COUNTS, WIDTHS, MARKS, strict=True)):
        here = np.flatnonzero(chosen == selector)
        places = begins[here, None] + np.arange(count)
        values = words[here, None] >> (np.arange(count) * width).astype(np.uint64) & np.uint64(mark)
        ids[places], escaped[places] = values, values == np.uint64(mark)
    ids[escaped] = escapes
    return ids


class PieceIds:
    """Encodes texts by way of their words, each looked up or encoded once for many texts.

    Byte-level BPE never joins a space to what stands before it if a word follows.  So the ids of a
    text are those of its pieces, each cut off before such a space.  New pieces are encoded
    together, and their ids told apart by the bytes that each token stands for.  Pieces that keep
    coming back stay known: those of the last ``KNOWN_PIECES`` new ones, and those used since then.
    Texts that hold a special token are encoded whole, as the tokenizer finds those first.
    """

    CUT = re.compile(r" (?=\S)")
    SPACE_ALONE = re.compile(r" (?!\S)")

    def __init__(self, tokenizer_json: str):
        kind = json.loads(tokenizer_json)
        splits = kind["pre_tokenizer"] or {}
        if kind["normalizer"] or splits.get("type") != "ByteLevel" or splits["add_prefix_space"] or not splits["use_regex"]:
            raise ValueError("a byte-level BPE tokenizer without normalisation is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t["content"]) for t in kind["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known, self.known_before = {}, {}
        self.beginning = lru_cache(maxsize=1 << 16)(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def together(self, pieces: list[str]) -> list[bytes]:
        """The ids of every one of ``pieces``, each after a space."""
        texts = [" " + " ".join(pieces[at : at + 1000]) for at in range(0, len(pieces), 1000)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in encoded])
        token_ends = np.cumsum(self.n_bytes[ids])
        ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        cuts = np.searchsorted(token_ends, ends) + 1
        if len(ids) < cuts[-1] or (token_ends[cuts - 1] != ends).any():
            return [self.whole(" " + piece) for piece in pieces]
        cuts, ids = (4 * cuts).tolist(), ids.tobytes()
        return [ids[begin:end] for begin, end in zip([0, *cuts], cuts, strict=False)]

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of every one of these different ``pieces``, each after a space."""
        found = [self.known.get(piece) or self.known_before.get(piece) for piece in pieces]
        new = [at for at, ids in enumerate(found) if ids is None]
        if new:
            for at, ids in zip(new, self.together([pieces[at] for at in new]), strict=True):
                found[at] = ids
        self.known.update(zip(pieces, found, strict=True))
        if len(self.known) > KNOWN_PIECES:
            self.known, self.known_before = {}, self.known
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every one of ``texts``."""
        whole = [at for at, text in enumerate(texts) if self.special.search(text)]
        spaced = [at for at, text in enumerate(texts) if self.SPACE_ALONE.search(text)]
        encoded: list[bytes] = [b""] * len(texts)
        plain = sorted(set(range(len(texts))).difference(whole, spaced))
        pieces = pc.split_pattern(pa.array([texts[at] for at in plain], pa.large_string()), " ")
        cut = pa.array([self.CUT.split(texts[at]) for at in spaced], pa.large_list(pa.large_string()))
        pieces = pa.concat_arrays([pieces.cast(cut.type), cut])
        each = pieces.flatten().dictionary_encode()
        found = self.look_up(each.dictionary.to_pylist())
        ids, size = np.frombuffer(b"".join(found), dtype="<u4"), np.array([len(i) // 4 for i in found], dtype=np.int64)
        begins, codes = np.cumsum(size) - size, each.indices.to_numpy()
        piece_at = pieces.offsets.to_numpy()
        for at, begin, end in zip([*plain, *spaced], piece_at[:-1].tolist(), piece_at[1:].tolist(), strict=True):
            rest = codes[begin + 1 : end]
            sizes = size[rest]
            ends = np.cumsum(sizes)
            taken = np.repeat(begins[rest] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
            first = each.dictionary[codes[begin]].as_py()
            encoded[at] = self.beginning(first) + ids[taken].tobytes()
        for at in whole:
            encoded[at] = self.whole(texts[at])
        return encoded

    def encode_stream(self, texts: Iterable[str]) -> Iterator[bytes]:
        """As ``encode``, some texts at a time, so that few of them are held in pieces."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= HELD_CHARACTERS:
                yield from self.encode(held)
                held, size = [], 0
        yield from self.encode(held)


@lru_cache(maxsize=1)
def piece_ids(tokenizer_json: str) -> PieceIds:
    """The pieces known to this process, which serves one task after another, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(tokenizer_json)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all ``documents`` below ``path``, in ascending order of their ids.

    ``tokenizer_file`` is read here and sent to the tasks.  A null text is empty, and each document
    ends with ``end_id``.  Rows without an id come first; rows that repeat one stand in order of
    their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = piece_ids(tokenizer_json), TaskContext.get().partitionId()
        end, first_id, block = np.array([end_id], dtype="<u4").tobytes(), 0, 0
        doc_ids, encoded, size = [], [], 0

        def row() -> pd.DataFrame:
            lengths = np.array([len(e) // 4 for e in encoded])
            words, escapes, word_at, escape_at = pack(np.frombuffer(b"".join(encoded), dtype="<u4"), lengths)
            return pd.DataFrame(
                [[part, block, first_id, size, doc_ids, lengths, word_at, escape_at, words.tobytes(), escapes.tobytes()]],
                columns=["part", "block", "first_id", "n_ids", "doc_ids", "n_tokens", "word_at", "escape_at", "words", "escapes"],
            )

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].array, encoder.encode_stream(batch["text"]), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    first_id, block = first_id + size, block + 1
                    doc_ids, encoded, size = [], [], 0
        if encoded:
            yield row()

    (
        documents.select(
            F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
        )
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(blocks, BLOCK_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers) and, unless they aren't wanted, the ``ids``.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack(np.frombuffer(row.words, dtype="<u8"), np.frombuffer(row.escapes, dtype="<u4"))
                ends = np.cumsum(row.n_tokens)
                each = np.split(ids, ends[:-1])
                documents = pd.DataFrame(
                    {
                        "part": row.part,
                        "doc_id": pd.array(row.doc_ids, dtype="Int64") if None in row.doc_ids else row.doc_ids,
                        "start_in_part": row.first_id + ends - row.n_tokens,
                        "n_tokens": row.n_tokens.astype("int64"),
                        "ids_crc32": [zlib.crc32(i.tobytes()) for i in each],
                    }
                )
                yield documents.assign(ids=each) if with_ids else documents

    schema = "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint"
    documents = files.mapInPandas(decode, schema + ", ids array<bigint>" * with_ids)
    in_order = Window.orderBy("part")
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("size"))
    parts = parts.select("part", (F.sum("size").over(in_order) - F.col("size")).alias("part_start"))
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *["ids"] * with_ids,
    )


def corpus_token_index(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes ``documents`` as token files in the shared folder and returns what they hold, without the ids.

    The tokenizer is ``TOKENIZER_FILE`` in the folder that the variable TOKENIZER_DIR names, unless
    another is given.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(documents, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path, with_ids=False)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of the token ids of all ``documents``, read back from their files."""
    return corpus_token_index(read_table(spark, data_dir, "documents", ("doc_id", "text")))
