"""Importance resampling: documents drawn so that their words resemble those of a target corpus.

Word runs are hashed to buckets.  A bucket's gain is the logarithm of how much more common it is in
the target, and a document's weight is the sum of the gains of its runs.  Adding Gumbel noise to the
weights and taking the highest draws without replacement, in proportion to the weights' exponentials.

Sums are bit-sliced.  Bit j of a document's bucket counts is a plane of one bit per bucket, and so is
bit k of the gains in two's complement.  The population count of two planes' common bits, times 2 to
the power of j + k, is their share of the weight, so the sums are exact integers.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import with_places
from quarry.llm.words import batches_by_size, lower_words
from quarry.session import materialize
from quarry.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
#: Documents whose planes are held at once.
TOGETHER = 256


def hashed_runs(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """For every row ``(doc_id, text)``, its number of words and the bucket of every run of up to ``max_words``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches_by_size(batches):
            owner, words = lower_words(batch["text"])
            owners, hashed, run = [], [], words
            for length in range(1, max_words + 1):
                if length > 1:
                    run = pc.binary_join_element_wise(run[:-1], words[length - 1 :], pa.scalar(" ", words.type))
                whole = owner[: len(run)] == owner[length - 1 :]
                each = run.filter(pa.array(whole)).dictionary_encode()
                bucket = np.array([zlib.crc32(r.encode()) % buckets for r in each.dictionary.to_pylist()], dtype="<u2")
                owners.append(owner[: len(run)][whole])
                hashed.append(bucket[each.indices.to_numpy()])
            owners, hashed = np.concatenate(owners), np.concatenate(hashed)
            hashed = hashed[np.argsort(owners, kind="stable")]
            ends = np.cumsum(np.bincount(owners, minlength=len(batch))).tolist()
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_words": np.bincount(owner, minlength=len(batch)),
                    "runs": [hashed[begin:end].tobytes() for begin, end in zip([0, *ends], ends, strict=False)],
                }
            )

    return texts.mapInPandas(count, "doc_id bigint, n_words bigint, runs binary")


def bucket_totals(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch["runs"]:
                total += np.bincount(np.frombuffer(row, dtype="<u2"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    total = np.zeros(buckets, dtype=np.int64)
    for row in runs.select("runs").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed frequency in the target against the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def planes(numbers: np.ndarray, n_planes: int) -> np.ndarray:
    """The lowest ``n_planes`` bits of ``numbers``, each as a plane of 64-bit words along the last axis."""
    bits = np.stack([(numbers >> k & 1).astype(bool) for k in range(n_planes)])
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def gain_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For every row of bucket ``counts``, the sum of counts times ``gains``, by planes of bits."""
    n_gains = int(np.abs(gains).max(initial=0)).bit_length() + 1
    sums = np.zeros(len(counts), dtype=np.int64)
    gain_planes = planes(gains, n_gains)
    for j, count_plane in enumerate(planes(counts, int(counts.max(initial=0)).bit_length() or 1)):
        for k, gain_plane in enumerate(gain_planes):
            common = np.bitwise_count(count_plane & gain_plane).sum(axis=-1, dtype=np.int64)
            sums += (-common if k == n_gains - 1 else common) << (j + k)
    return sums


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document in thousandths, always the same for its id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    max_words: int = 1,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` or more, by likeness to the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features`` (word runs with repeats), ``weight``,
    ``score`` (with noise, in thousandths) and ``rank`` among the drawn ones, from 1; null if not drawn.

    A null text has no words and weight 0.  Rows without an id share their noise and rank behind
    equal scores; rows that repeat an id share it too and are drawn apart.  At most 65,536 buckets.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    runs = materialize(hashed_runs(texts, max_words, buckets), "hashed-runs")
    wanted = hashed_runs(target.select(F.lit(None).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")), max_words, buckets)
    gains = bucket_gains(bucket_totals(runs, buckets), bucket_totals(wanted, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_runs = batch["runs"].map(len).to_numpy() // 2
            weights = np.zeros(len(batch), dtype=np.int64)
            for at in range(0, len(batch), TOGETHER):
                hashed = np.frombuffer(b"".join(batch["runs"][at : at + TOGETHER]), dtype="<u2")
                size = n_runs[at : at + TOGETHER]
                owner = np.repeat(np.arange(len(size)), size)
                counts = np.bincount(owner * buckets + hashed, minlength=len(size) * buckets)
                weights[at : at + TOGETHER] = gain_sums(counts.reshape(len(size), buckets), gains)
            noises = np.array([noise(None if pd.isna(d) else int(d), seed) for d in batch["doc_id"].array], dtype=np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_features": n_runs,
                    "weight": weights,
                    "score": weights + noises,
                    "eligible": batch["n_words"] >= min_words,
                }
            )

    scored = materialize(
        runs.mapInPandas(weigh, "doc_id bigint, n_features bigint, weight bigint, score bigint, eligible boolean"), "scored"
    )
    ordered = with_places(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    drawn = percent * ordered.where("eligible").count() // 100
    return ordered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws from all ``documents`` those whose words resemble the ``benchmark``."""
    return importance_resample(
        read_table(spark, data_dir, "documents", ("doc_id", "text")), read_table(spark, data_dir, "benchmark", ("text",))
    )
