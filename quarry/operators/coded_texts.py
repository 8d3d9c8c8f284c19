"""Texts as arrays of term codes, compared with cluster centres a batch at a time.

A text is one row with a code and a count for each of its terms, so that comparing it with the
centres takes neither a join on the terms nor a shuffle.  The terms' weights and the centres are
sent to all tasks; ``code_texts`` therefore declines texts with more than ``MAX_TERMS`` terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Different terms that are still sent to all tasks.
MAX_TERMS = 1_000_000


def hashed(term: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), term)


def code_texts(docs: DataFrame) -> CodedTexts | None:
    """``docs`` (``doc_id, tokens``) in coded form, or None if they have more than ``MAX_TERMS`` terms."""
    docs = docs.where(F.size("tokens") > 0).select("doc_id", "tokens")
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    terms = materialize(terms, "document-counts")
    if terms.count() > MAX_TERMS:
        return None
    for seed in count():
        table = terms.select(hashed("term", seed).alias("hash"), "df").toArrow()
        hashes = table["hash"].to_numpy()
        order = np.argsort(hashes)
        hashes = hashes[order]
        if (hashes[1:] != hashes[:-1]).all():  # no two terms share a hash
            break
    sent = docs.sparkSession.sparkContext.broadcast(hashes)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n_terms = batch.column(1), len(sent.value)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            codes = np.searchsorted(sent.value, lists.flatten().to_numpy())
            each, counts = np.unique(owner * n_terms + codes, return_counts=True)
            begins = pa.array(np.searchsorted(each, np.arange(len(lists) + 1) * n_terms), pa.int32())
            codes, counts = (pa.array(values, pa.int32()) for values in (each % max(n_terms, 1), counts))
            columns = [batch.column(0), *(pa.ListArray.from_arrays(begins, values) for values in (codes, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "codes", "counts"])

    tokens = docs.select("doc_id", F.transform("tokens", lambda t: hashed(t, seed)).alias("hashes"))
    coded = materialize(tokens.mapInArrow(code, "doc_id string, codes array<int>, counts array<int>"), "coded-texts")
    return CodedTexts(coded, terms.withColumn("hash", hashed("term", seed)), seed, hashes, table["df"].to_numpy()[order], coded.count())


def squared_distances(codes: np.ndarray, weights: np.ndarray, begins: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, one row per centre, of the texts whose terms begin at ``begins``."""
    parts = (np.add.reduceat(weights * (weights - 2 * centre[codes]), begins) + centre @ centre for centre in centres)
    return np.maximum(np.stack(list(parts)), 0.0)


class CodedTexts:
    """Coded texts with their ``terms`` (``term, df, hash``); a term's code is its place in ``hashes``."""

    def __init__(self, docs: DataFrame, terms: DataFrame, seed: int, hashes: np.ndarray, df: np.ndarray, n_docs: int):
        self.docs, self.terms, self.seed, self.hashes, self.n_docs = docs, terms, seed, hashes, n_docs
        self.idf = np.log((n_docs + 1.0) / (df + 1.0))

    def _sent(self, centres: DataFrame, k: int, feature: str):
        """Hashes, term weights and ``centres`` (``cluster_id, term, weight``) as arrays for the tasks."""
        if feature not in ("tfidf", "counts"):
            raise ValueError("feature must be 'tfidf' or 'counts'")
        rows = centres.select("cluster_id", hashed("term", self.seed).alias("hash"), "weight").toArrow()
        matrix = np.zeros((k, len(self.hashes)))
        matrix[rows["cluster_id"].to_numpy(), np.searchsorted(self.hashes, rows["hash"].to_numpy())] = rows["weight"].to_numpy()
        idf = self.idf if feature == "tfidf" else np.ones(len(self.hashes))
        return self.docs.sparkSession.sparkContext.broadcast((self.hashes, idf, matrix))

    def distances(self, centres: DataFrame, k: int, feature: str = "tfidf") -> DataFrame:
        """``doc_id, distances``: squared distances of every text to the centres 0..k-1."""
        sent = self._sent(centres, k, feature)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, idf, matrix = sent.value
            for batch in filter(len, batches):
                codes, weights, begins = weighed(batch, idf)
                found = squared_distances(codes, weights, begins, matrix).T.ravel()
                each = pa.array(np.arange(batch.num_rows + 1) * k, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(each, pa.array(found))], ["doc_id", "distances"])

        return self.docs.mapInArrow(compare, "doc_id string, distances array<double>")

    def moved_centres(self, centres: DataFrame, k: int, feature: str = "tfidf") -> DataFrame:
        """The mean of the texts nearest to each of ``centres``; one that is nearest to none stays.

        Distances are compared after rounding to 9 places, ties going to the lowest cluster.  Each
        task sums its texts, so only sums per cluster and term are shuffled.
        """
        sent = self._sent(centres, k, feature)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, idf, matrix = sent.value
            sums, sizes = np.zeros(matrix.size), np.zeros(k, dtype=np.int64)
            for batch in filter(len, batches):
                codes, weights, begins = weighed(batch, idf)
                nearest = squared_distances(codes, weights, begins, matrix).round(9).argmin(axis=0)
                sizes += np.bincount(nearest, minlength=k)
                np.add.at(sums, np.repeat(nearest, np.diff(begins, append=len(codes))) * len(hashes) + codes, weights)
            filled, members = np.flatnonzero(sums), np.flatnonzero(sizes)
            cluster, code = np.divmod(filled, max(len(hashes), 1))
            # A cluster's size is the row without a term.
            term = pa.array(np.r_[hashes[code], members], mask=np.arange(len(filled) + len(members)) >= len(filled))
            columns = [pa.array(np.r_[cluster, members], pa.int32()), term, pa.array(np.r_[sums[filled], sizes[members]])]
            yield pa.RecordBatch.from_arrays(columns, ["cluster_id", "hash", "total"])

        totals = self.docs.mapInArrow(add_up, "cluster_id int, hash bigint, total double")
        totals = materialize(totals.groupBy("cluster_id", "hash").agg(F.sum("total").alias("total")), "centre-sums")
        sizes = {r["cluster_id"]: r["total"] for r in totals.where("hash IS NULL").collect()}
        size = F.array(*(F.lit(sizes.get(j, 0.0)) for j in range(k)))[F.col("cluster_id")]
        means = totals.join(F.broadcast(self.terms), "hash").select("cluster_id", "term", (F.col("total") / size).alias("weight"))
        kept = centres.where(~F.col("cluster_id").isin(list(sizes))).select("cluster_id", "term", "weight")
        return means.unionByName(kept).where("weight <> 0")


def weighed(batch: pa.RecordBatch, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and weights of all terms in a batch of coded texts, and where each text begins."""
    codes, lengths = batch.column(1).flatten().to_numpy(), batch.column(1).value_lengths().to_numpy()
    return codes, batch.column(2).flatten().to_numpy() * idf[codes], np.cumsum(lengths) - lengths
