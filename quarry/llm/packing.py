"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are cut; what is left over of each, and every other document, is
placed by best fit in bulk-synchronous rounds, the longest pieces first:

* all pieces are range-sorted by length once, so a piece is known by its length and its rank there;
* in every round the gaps at the ends of the sequences are range-sorted by size;
* a sweep over the sizes, from the longest piece down, sends each length to the tightest gaps that
  hold it.  Pieces that want the same gaps get them by rank, a gap takes as many equal pieces as it
  holds, and a gap that was given something waits for the next round;
* the gaps are updated.  When no gap holds a waiting piece, the longest ones open new sequences.

The sweep needs only how many pieces and gaps there are of each size, at most one number per token
of a sequence.  Its outcome, ranges of ranks, is joined with the gaps, so rows never leave Spark and
a size that a third of all rows share is spread like any other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import with_places
from quarry.llm.token_files import TOKENIZER_FILE, piece_ids
from quarry.session import materialize
from quarry.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Pieces down to this part of the longest one that waits are placed before shorter ones get a turn.
BAND = 1.25
#: Pieces up to this length are placed together.
SHORT = 64

GIVEN = "size int, first_gap bigint, n_gaps bigint, given_length int, first_rank bigint, copies int"


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The token ids of every document with ``end_id`` behind them, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.  Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers) and, unless they aren't wanted, the ``ids`` in that form.

    A null text is empty.  Rows without an id or with a repeated one are documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = piece_ids(tokenizer_json), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].array, encoder.encode_stream(batch["text"]), strict=True):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part)[: 5 + with_ids])
            columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return texts.mapInPandas(cut, schema + ", ids binary" * with_ids)


def sweep(gaps: np.ndarray, waiting: np.ndarray, taken: np.ndarray, shortest: int) -> list[tuple[int, ...]]:
    """Sends waiting pieces of at least ``shortest`` to the tightest gaps, the longest first.

    ``gaps`` and ``waiting`` count gaps and pieces by size, and ``taken`` the pieces placed before;
    the last two are updated.  Returns ranges of gaps and what each of them is given, as ``GIVEN``.
    """
    given, used = [], np.zeros_like(gaps)
    for length in range(int(np.flatnonzero(waiting)[-1]), shortest - 1, -1):
        for size in np.flatnonzero(gaps[length:] > used[length:]) + length if waiting[length] else ():
            fit, free = int(size) // length, int(gaps[size] - used[size])
            full = min(free, int(waiting[length]) // fit)
            # Whole gaps first; if pieces are left that fill none, one more gap takes them all.
            for n_gaps, copies in ((full, fit), (int(free > full), int(waiting[length]) - full * fit)):
                if n_gaps and copies:
                    given.append((int(size), int(used[size]), n_gaps, length, int(taken[length]), copies))
                    used[size] += n_gaps
                    taken[length] += n_gaps * copies
                    waiting[length] -= n_gaps * copies
            if not waiting[length]:
                break
    return given


def openers(waiting: np.ndarray, taken: np.ndarray, n: int, next_id: int) -> list[tuple[int, ...]]:
    """The ``n`` longest waiting pieces as ranges that open sequences: length, first rank, count and first id."""
    opened = []
    for length in np.flatnonzero(waiting)[::-1].tolist():
        count = min(n, int(waiting[length]))
        if not count:
            break
        opened.append((length, int(taken[length]), count, next_id))
        taken[length] += count
        waiting[length] -= count
        next_id, n = next_id + count, n - count
    return opened


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of each, in as few sequences as best fit finds.

    Every piece has a ``length`` from 1 to ``capacity``.  Further columns are kept.  ``pieces`` is read
    twice, for the bounds of the ranges and for its rows, so write it first if it is costly.
    """
    spark = pieces.sparkSession
    order = [F.col(c) for c in ("length", *(c for c in pieces.columns if c not in ("length", "ids")))]
    placed = with_places(pieces, order, "place")
    counts = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    waiting = np.array([counts.get(length, 0) for length in range(capacity + 1)], dtype=np.int64)
    firsts = spark.createDataFrame(list(enumerate((np.cumsum(waiting) - waiting).tolist())), "length bigint, first_place bigint")
    ranked = placed.join(F.broadcast(firsts), "length").withColumn("rank", F.col("place") - F.col("first_place")).drop("place", "first_place")

    taken, sizes, next_id = np.zeros_like(waiting), np.arange(capacity + 1), 0
    # A piece as long as a sequence needs no gap.
    full, waiting[capacity] = int(waiting[capacity]), 0
    sequences, gaps = None, np.zeros_like(waiting)
    while waiting.any():
        longest = int(np.flatnonzero(waiting)[-1])
        shortest = int(longest / BAND) + 1 if longest > SHORT else 1
        given = sweep(gaps, waiting, taken, shortest)
        if given:
            sequences = fill(sequences, spark.createDataFrame(given, GIVEN), capacity)
        else:
            alone = int(waiting[capacity // 2 + 1 :].sum())
            volume = int((waiting * sizes)[0 if sequences is None else shortest :].sum())
            opened = openers(waiting, taken, max(alone, -(-volume // capacity)), next_id)
            next_id += sum(count for _, _, count, _ in opened)
            new = open_sequences(ranked, opened, capacity)
            sequences = new if sequences is None else sequences.select(new.columns).unionByName(new)
        sequences = with_places(sequences, [F.col("size"), F.col("sequence_id")], "gap_place")
        counts = {r["size"]: r["n"] for r in sequences.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
        gaps = np.array([0, *(counts.get(size, 0) for size in range(1, capacity + 1))], dtype=np.int64)
        first_gaps = np.cumsum([counts.get(0, 0), *gaps[1:]]) - [counts.get(0, 0), *gaps[1:]]
        of_size = spark.createDataFrame(list(enumerate(first_gaps.tolist())), "size int, first_of_size bigint")
        sequences = sequences.join(F.broadcast(of_size), "size").withColumn("gap", F.col("gap_place") - F.col("first_of_size"))

    alone = ranked.where(F.col("length") == capacity).select(
        *pieces.columns, (F.col("rank") + next_id).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    if sequences is None:
        return alone
    contents = sequences.select("sequence_id", F.explode("content").alias("c")).select(
        "sequence_id", F.col("c.length").alias("length"), "c.first_rank", "c.offset", F.posexplode(F.expr("sequence(1, c.copies)")).alias("copy", "_")
    )
    contents = contents.select(
        "length",
        (F.col("first_rank") + F.col("copy")).alias("rank"),
        "sequence_id",
        (F.col("offset") + F.col("copy") * F.col("length")).cast("bigint").alias("offset"),
    )
    together = ranked.where(F.col("length") < capacity).join(contents, ["length", "rank"]).select(*pieces.columns, "sequence_id", "offset")
    return together.unionByName(alone) if full else together


def open_sequences(ranked: DataFrame, opened: list[tuple[int, ...]], capacity: int) -> DataFrame:
    """New sequences, each begun by one of the ``ranked`` pieces in the ranges ``opened``."""
    ranges = ranked.sparkSession.createDataFrame(opened, "length bigint, from_rank bigint, n bigint, first_id bigint")
    beginning = ranked.select("length", "rank").join(F.broadcast(ranges), "length").where("rank >= from_rank AND rank < from_rank + n")
    return beginning.selectExpr(
        "first_id + rank - from_rank AS sequence_id",
        f"CAST({capacity} - length AS int) AS size",
        "array(struct(0 AS offset, CAST(length AS int) AS length, rank AS first_rank, 1 AS copies)) AS content",
    )


def fill(sequences: DataFrame, given: DataFrame, capacity: int) -> DataFrame:
    """``sequences`` after their gaps took the pieces ``given`` to ranges of them."""
    mine = (F.col("gap") >= F.col("first_gap")) & (F.col("gap") < F.col("first_gap") + F.col("n_gaps")) & (sequences["size"] == given["size"])
    return sequences.join(F.broadcast(given), mine, "left").select(
        "sequence_id",
        (sequences["size"] - F.coalesce(F.col("copies") * F.col("given_length"), F.lit(0))).alias("size"),
        F.when(F.col("copies").isNull(), F.col("content"))
        .otherwise(
            F.concat(
                "content",
                F.array(
                    F.struct(
                        (F.lit(capacity) - sequences["size"]).alias("offset"),
                        F.col("given_length").alias("length"),
                        (F.col("first_rank") + (F.col("gap") - F.col("first_gap")) * F.col("copies")).alias("first_rank"),
                        "copies",
                    )
                ),
            )
        )
        .alias("content"),
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that have their ``ids``."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.array_join(F.transform(in_order, lambda p: F.hex(p["ids"])), "").alias("hex"))
    return joined.select("sequence_id", F.unhex("hex").alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of ``CAPACITY`` tokens, one row per piece."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    pieces = token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), with_ids=False)
    return pack_pieces(materialize(pieces, "token-pieces"))
