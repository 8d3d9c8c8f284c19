"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds documents in blocks of similar length.  A document's signature is a column of bits,
and a slice is one row of them: the same bit of all documents in the block.  Every term sets a few
bits, and sets others for having at least 2, 4, 8 and more occurrences.  The slices of a term, ANDed,
give the documents that may hold it so often: all that do, and a few others.

A search adds up, per document, the most that each term found so can be worth.  That bound is never
below the score, so a document whose bound is below the scores of enough others can be left out.  All
others are scored exactly from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import batches_by_size, lower_words
from quarry.session import materialize
from quarry.sources.tables import read_table

BLOCK_DOCUMENTS = 512
#: Bits of a signature for each of its entries, and how many of them an entry sets.
BITS_PER_ENTRY = 10
BITS_SET = 3
#: Items searched for in one pass over the index.
ITEMS_TOGETHER = 1000
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 90
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_terms array<bigint>, most int, n_slices int, slices binary, texts array<string>"
)


def term_hashes(terms: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(term.encode()) for term in terms], dtype=np.uint64)


def slices_of(hashes: np.ndarray, level: np.ndarray | int, n_slices: int) -> np.ndarray:
    """The slices that terms with these hashes set for ``2 ** level`` occurrences, along a new last axis."""
    mixed = (hashes + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(40)) | np.uint64(1)
    with np.errstate(over="ignore"):
        return np.stack([(mixed + np.uint64(i) * step) % np.uint64(n_slices) for i in range(BITS_SET)], axis=-1).astype(np.int64)


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` as signature blocks, written below the checkpoint folder.

    A null text has no terms.  Rows without an id or with a repeated one are documents of their own.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches_by_size(batches):
            owner, words = lower_words(batch["text"])
            each = words.dictionary_encode()
            hashes = term_hashes(each.dictionary.to_pylist())
            held, times = np.unique(owner * max(1, len(hashes)) + each.indices.to_numpy(), return_counts=True)
            of, term = np.divmod(held, max(1, len(hashes)))
            n_terms = np.bincount(owner, minlength=len(batch))
            by_length = np.argsort(n_terms, kind="stable")
            place = np.empty_like(by_length)
            place[by_length] = np.arange(len(batch))
            by_place = np.argsort(place[of], kind="stable")
            of, term, times = place[of][by_place], term[by_place], times[by_place]
            for first, stop in block_bounds(n_terms[by_length]):
                rows, here = by_length[first:stop], slice(*np.searchsorted(of, [first, stop]))
                yield block(batch.iloc[rows], n_terms[rows], of[here] - first, hashes[term[here]], times[here])

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return materialize(texts.mapInPandas(index, BLOCK_SCHEMA), "signatures")


def block_bounds(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Where blocks begin and end among ascending ``lengths``, so that none in a block is twice another."""
    doubled = np.flatnonzero(np.diff(np.frexp(lengths)[1])) + 1
    starts = [0, *doubled.tolist(), len(lengths)]
    cuts = [at for begin, end in zip(starts, starts[1:], strict=False) for at in range(begin, end, BLOCK_DOCUMENTS)]
    return list(zip(cuts, [*cuts[1:], len(lengths)], strict=True))


def block(rows: pd.DataFrame, n_terms: np.ndarray, of: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> pd.DataFrame:
    """The index row of a block, from the terms that each of its documents holds and how often."""
    most = int(times.max(initial=0))
    levels = [np.flatnonzero(times >= 1 << level) for level in range(most.bit_length())]
    entries = np.bincount(of[np.concatenate(levels)] if levels else of, minlength=len(rows)).max(initial=0)
    n_slices = max(64, BITS_PER_ENTRY * int(entries))
    bits = np.zeros((n_slices, len(rows)), dtype=bool)
    for level, reached in enumerate(levels):
        bits[slices_of(hashes[reached], level, n_slices), of[reached, None]] = True
    return pd.DataFrame(
        {
            "doc_ids": [[None if pd.isna(d) else int(d) for d in rows["doc_id"].array]],
            "n_terms": [n_terms],
            "most": [most],
            "n_slices": [n_slices],
            "slices": [np.packbits(bits, axis=1).tobytes()],
            "texts": [rows["text"].tolist()],
        }
    )


class Query:
    """The terms of some items, with the corpus counts that their scores depend on."""

    def __init__(self, texts: list[str | None]):
        owner, words = lower_words(texts)
        each = words.dictionary_encode()
        n = max(1, len(each.dictionary))
        held = np.unique(owner * n + each.indices.to_numpy())
        #: Items that have terms; ``term_of`` lists the terms of each from ``begins`` on.
        self.items, self.begins = np.unique(held // n, return_index=True)
        self.term_of, self.terms = held % n, each.dictionary
        self.hashes = term_hashes(self.terms.to_pylist())

    def weigh(self, n_documents: int, n_words: int, found_in: np.ndarray) -> None:
        self.n, self.length = n_documents, max(1, n_words)
        self.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in found_in.tolist()], dtype=np.int64)

    def norm(self, n_terms: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_PERCENT + (LENGTH_PERCENT * n_terms.astype(np.int64) * self.n) // self.length

    def worth(self, times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What each term, by rows, adds to the score of documents that hold it so many ``times``."""
        shape = (-1, *[1] * (np.ndim(times) - 1))
        return self.weights.reshape(shape) * ((1_000_000_000 * times) // np.maximum(1, 1000 * times + 8 * norm))

    def totals(self, by_term: np.ndarray) -> np.ndarray:
        """Sums over the terms of every item."""
        return np.add.reduceat(by_term[self.term_of], self.begins, axis=0)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """How often each term, by rows, stands in each of ``texts``."""
        owner, words = lower_words(texts)
        at = pc.index_in(words, self.terms)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        cells = at.drop_null().to_numpy().astype(np.int64) * len(texts) + owner[known]
        return np.bincount(cells, minlength=len(self.terms) * len(texts)).reshape(len(self.terms), len(texts))

    def bounds(self, most: int, n_slices: int, slices: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """The highest score that each document of a block can have for each item."""
        levels = np.arange(max(1, most.bit_length()))
        rows = slices_of(self.hashes[:, None], levels[None, :], n_slices)
        maybe = np.bitwise_and.reduce(slices[rows], axis=2)
        up_to = self.worth(np.minimum((2 << levels) - 1, most)[None, :], norm.min())
        gained = np.diff(up_to, axis=1, prepend=0)
        by_term = np.zeros((len(self.terms), len(norm)), dtype=np.int64)
        for level in levels:
            by_term += np.unpackbits(maybe[:, level], axis=1, count=len(norm)) * gained[:, level, None]
        return self.totals(by_term)


def document_frequencies(index: DataFrame, query: Query) -> np.ndarray:
    """In how many documents each term of the ``query`` stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(query.terms), dtype=np.int64)
        for batch in batches:
            for texts in batch["texts"]:
                found += (query.count(list(texts)) > 0).sum(axis=1)
        yield pd.DataFrame({"term": np.arange(len(found)), "n": found})

    found = np.zeros(len(query.terms), dtype=np.int64)
    for row in index.select("texts").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


def best_of(scores: np.ndarray, doc_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores of every row with their ids, equal ones by ascending id."""
    order = np.lexsort((doc_ids, -scores), axis=-1)[:, :top]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(doc_ids, order, axis=1)


def search_blocks(index: DataFrame, query: Query, top: int) -> DataFrame:
    """For every item, the best documents of each partition of the index: ``item``, ``doc_id``, ``score``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = np.zeros((len(query.items), top), dtype=np.int64)
        doc_ids = np.full((len(query.items), top), NO_ID)
        for batch in batches:
            for row in batch.itertuples(index=False):
                norm = query.norm(np.asarray(row.n_terms))
                slices = np.frombuffer(row.slices, dtype=np.uint8).reshape(row.n_slices, -1)
                bounds = query.bounds(row.most, row.n_slices, slices, norm)
                # A document as good as the last of the best may still come before it by its id.
                open_ = np.flatnonzero(((bounds >= scores[:, -1:]) & (bounds > 0)).any(axis=0))
                if not len(open_):
                    continue
                exact = query.totals(query.worth(query.count([row.texts[at] for at in open_]), norm[open_]))
                ids = np.array([NO_ID if row.doc_ids[at] is None or np.isnan(row.doc_ids[at]) else int(row.doc_ids[at]) for at in open_])
                scores, doc_ids = best_of(np.hstack([scores, exact]), np.hstack([doc_ids, np.broadcast_to(ids, exact.shape)]), top)
        item, place = np.nonzero(scores)
        ids = pd.Series(doc_ids[item, place])
        yield pd.DataFrame({"item": query.items[item], "doc_id": ids.astype("Int64").mask(ids == NO_ID), "score": scores[item, place]})

    return index.mapInPandas(search, "item int, doc_id bigint, score bigint")


def ranked_search(
    index: DataFrame, items: DataFrame, top: int = 10, item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``top`` documents of ``index`` for every one of ``items``, ranked by BM25 in whole numbers.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Documents without any of an
    item's terms are never returned; equal scores are ranked by ascending id, those without one last.

    An item with a null text or without terms finds nothing, and rows that repeat an item are
    searched for once each.  Items are few next to the documents: they pass through the driver in
    blocks of ``ITEMS_TOGETHER``, each searched for in one pass over the index.
    """
    spark = index.sparkSession
    n_terms = index.select(F.explode("n_terms").alias("n"))
    lengths = n_terms.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    kind = items.schema[item_column].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    rows = items.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text")).toLocalIterator()
    while together := list(islice(rows, ITEMS_TOGETHER)):
        query = Query([row["text"] for row in together])
        if not len(query.items):
            continue
        query.weigh(lengths["documents"], lengths["words"], document_frequencies(index, query))
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(together)], f"item int, item_id {kind}")
        # Best of a part first, so that no task gets all candidates of an item.
        in_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        found = search_blocks(index, query, top)
        for group in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*in_order))).where(F.col("rank") <= top)
        result = result.unionByName(materialize(found.join(F.broadcast(names), "item").select(result.columns), "found"))
    return result


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents among all ``documents`` that match each item of the ``benchmark`` best."""
    index = build_index(read_table(spark, data_dir, "documents", ("doc_id", "text")))
    return ranked_search(index, read_table(spark, data_dir, "benchmark", ("item_id", "text")))
