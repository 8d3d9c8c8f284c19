"""Benchmark items inside training documents, found in spite of changed words.

An item is cut into one piece more than the number of edits it may have.  An edit spoils one piece
at most, so every passage within that number holds a piece unchanged, wherever the edits are.
Hashes of all pieces are looked up at every word of every document; where one occurs, the item and
the words around it are compared exactly, by the edit distance of their words.

The items are sent to all tasks in blocks of bounded size, with one pass over the documents for
each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SIMILARITY = 0.8
ITEMS_AT_ONCE = 20_000
KNOWN_BITS = 22
#: Bytes of texts whose words are looked up together, about.
BYTES_AT_ONCE = 1 << 21

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE_FACTORS = np.array([pow(int(_FACTOR), i, 1 << 64) for i in range(256)], dtype=np.uint64)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: First and last code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana,
#: Han with its extensions.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: The punctuation used with them.
_PUNCTUATION = ((0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def _within(points: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.logical_or.reduce([(points >= first) & (points <= last) for first, last in ranges])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_codes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit code for each word of a UTF-8 text, and where it begins and ends in bytes.

    Words are runs of letters and digits; characters beyond ASCII count as letters.  In scripts
    written without spaces every character is a word, and their punctuation is none.
    """
    b = np.frombuffer(text.lower(), dtype=np.uint8)
    letters = _LETTER[b]
    cut = np.zeros(len(b) + 1, dtype=bool)
    leads = np.flatnonzero(b >= 0xE0)
    if len(leads):
        length = 3 + (b[leads] >= 0xF0)
        points = np.zeros(len(leads), dtype=np.int64)
        for i in range(4):
            here = length > i
            points[here] = points[here] << 6 | b[leads[here] + i] & (0x3F if i else 0x0F)
        marks = _within(points, _PUNCTUATION)
        for i in range(3):
            letters[leads[marks] + i] = False
        single = _within(points, _UNSPACED) & ~marks
        cut[leads[single]] = cut[leads[single] + length[single]] = True
    inside = np.r_[False, letters, False]
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    if not len(begins):
        return np.zeros(0, dtype=np.uint64), begins, ends
    first = np.r_[0, np.cumsum(ends - begins)]
    in_word = np.arange(first[-1]) - np.repeat(first[:-1], ends - begins)
    parts = (b[letters] + np.uint64(1)) * _PLACE_FACTORS[in_word & 255]
    return _mixed(np.add.reduceat(parts, first[:-1])), begins, ends


def allowed_edits(size: int, similarity: float) -> int:
    """How many words of an item of ``size`` words may be changed, left out or added."""
    return int(size * (1 - similarity) + 1e-9)


def run_hashes(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending ``sizes``, hashes of all runs of so many words."""
    hashes, done = np.zeros(len(words) + 1, dtype=np.uint64), 0
    for size in sizes:
        for last in range(done, min(size, len(words) + 1)):
            hashes = hashes[:-1] * _FACTOR + words[last:]
        done = size
        yield size, _mixed(hashes)


def edits_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest changed, missing or added words that turn ``item`` into a part of ``words``, and that part's end.

    Bit i of the vectors stands for the first i + 1 words of the item: whether one word more of the
    item costs one edit more, or one less.
    """
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        where[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(words.tolist(), start=1):
        equal = where.get(word, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        up, down = less | ~(diagonal | more) & full, more & diagonal
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        more, less = (down | ~(diagonal | up)) & full, up & diagonal & full
        best = min(best, (edits, end))
    return best


class BenchmarkIndex:
    """Pieces of a block of benchmark items, to look up the words of documents."""

    def __init__(self, items: list[tuple[int, np.ndarray]], similarity: float):
        self.ids = [i for i, _ in items]
        self.words = [w for _, w in items]
        self.known_words = [set(w.tolist()) for w in self.words]
        self.allowed = [allowed_edits(len(w), similarity) for w in self.words]
        by_size = defaultdict(list)
        for k, (words, allowed) in enumerate(zip(self.words, self.allowed, strict=True)):
            cuts = [len(words) * i // (allowed + 1) for i in range(allowed + 2)]
            for begin, end in pairwise(cuts):
                by_size[end - begin].append((k, begin))
        self.pieces = {}
        for size, pieces in sorted(by_size.items()):
            joined = np.concatenate([self.words[k][begin : begin + size] for k, begin in pieces])
            hashes = next(run_hashes(joined, [size]))[1][::size]
            order = np.argsort(hashes)
            known = np.zeros(1 << KNOWN_BITS, dtype=bool)
            known[hashes >> np.uint64(64 - KNOWN_BITS)] = True
            self.pieces[size] = known, hashes[order], np.array(pieces)[order]

    def candidates(self, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Rows of a text, an item with a piece in it, and the word at which the item would begin, each once."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for size, hashes in run_hashes(words, list(self.pieces)):
            known, sorted_hashes, pieces = self.pieces[size]
            likely = np.flatnonzero(known[hashes >> np.uint64(64 - KNOWN_BITS)])
            likely = likely[texts[likely] == texts[likely + size - 1]]
            low = np.searchsorted(sorted_hashes, hashes[likely])
            same = np.searchsorted(sorted_hashes, hashes[likely], "right") - low
            nth = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
            item, begin = pieces[np.repeat(low, same) + nth].T
            at = np.repeat(likely, same)
            found.append(np.stack([texts[at], item, at - begin], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def passages(self, words: np.ndarray, texts: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """For each text and item that it holds: the fewest edits, and the word after the passage.

        ``words`` are the words of several texts; ``texts`` says which text each belongs to, in
        ascending order.
        """
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for text, k, begin in self.candidates(words, texts).tolist():
            if found.get((text, k), (1, 0))[0] == 0:
                continue
            item, allowed = self.words[k], self.allowed[k]
            low = max(begin - allowed, int(np.searchsorted(texts, text)))
            high = min(begin + len(item) + allowed, int(np.searchsorted(texts, text, "right")))
            near = words[low:high]
            if sum(map(self.known_words[k].__contains__, near.tolist())) < len(item) - allowed:
                continue
            edits, end = edits_within(item, near)
            if edits <= allowed:
                found[text, k] = min(found.get((text, k), (edits, low + end)), (edits, low + end))
        return found


def in_parts(batch: pd.DataFrame, size: int = BYTES_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The rows of ``batch`` in order, some at a time: a part holds at most ``size`` bytes of ``text``, or one row."""
    ends = np.cumsum([len(text) for text in batch["text"]])
    begin = 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.iloc[begin:end]
        begin = end


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Which ``documents`` hold a passage that is like an item of ``benchmark``.

    A passage is like an item if at most ``1 - similarity`` of the item's words would have to be
    changed, left out or added.  Returns ``doc_id``, ``item_id``, ``edits``, ``item_words`` and
    ``end_byte`` of the best passage, a row for each document row and item found in it.

    Case and punctuation don't count.  Null and empty texts hold nothing.  Items of a few words may
    well be found by chance; ``item_words`` tells them apart.  Equal items are each found.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.lower(text_column).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_id_column), F.lower(item_text_column).cast("binary"))
    schema = "doc_id bigint, item_id bigint, edits int, item_words int, end_byte bigint"

    def scan(index) -> DataFrame:
        def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in chain.from_iterable(map(in_parts, batches)):
                ids, coded = batch["doc_id"].astype("Int64"), [word_codes(t) for t in batch["text"]]
                words = np.concatenate([c[0] for c in coded])
                sizes = [len(c[0]) for c in coded]
                first = np.r_[0, np.cumsum(sizes)]
                found = index.value.passages(words, np.repeat(np.arange(len(coded)), sizes)) if len(words) else {}
                if found:
                    yield pd.DataFrame(
                        [
                            (ids.iloc[t], index.value.ids[k], edits, len(index.value.words[k]), int(coded[t][2][end - first[t] - 1]))
                            for (t, k), (edits, end) in found.items()
                        ],
                        columns=["doc_id", "item_id", "edits", "item_words", "end_byte"],
                    ).astype({"doc_id": "Int64", "item_id": "Int64"})

        return rows.where("text IS NOT NULL").mapInPandas(passages, schema)

    found, block = [spark.createDataFrame([], schema)], []

    def finish() -> None:
        if block:
            found.append(scan(spark.sparkContext.broadcast(BenchmarkIndex(list(block), similarity))))
            block.clear()

    for item_id, text in items.toLocalIterator():
        words = word_codes(bytes(text or b""))[0]
        if len(words):
            block.append((item_id, words))
        if len(block) == ITEMS_AT_ONCE:
            finish()
    finish()
    return reduce(DataFrame.union, found)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all ``documents`` that are like an item of ``benchmark``."""
    return find_benchmark_passages(
        read_table(spark, data_dir, "documents", ("doc_id", "text")),
        read_table(spark, data_dir, "benchmark", ("item_id", "text")),
    )
