"""Blocks of baskets in which item sets are counted where the baskets lie.

A block holds the items of some thousand baskets and, for each item, one bit per basket.  The baskets
with all items of a set are the common bits of its items.  Candidate sets come to the blocks as a
prefix tree: the sets are sorted, and the bits of what several of them begin with are combined once.
Only sets and their counts leave a block.

Candidates go to all tasks at once, so their number is checked first: more than ``SETS_TOGETHER`` are
dealt to several passes over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quarry.session import materialize

BLOCK_BASKETS = 4096
SETS_TOGETHER = 1_000_000
#: Sets whose bits are combined in one step.
STEP = 1 << 14

ITEMS = pa.list_(pa.string())


def basket_blocks(lines: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Distinct ``lines`` (``*group, basket_id, item``) as blocks: ``*group, words, bits``.

    Every basket is in one block of its group.  The words of a block are sorted.  The table is
    written once below the checkpoint folder, since every level of a mining run reads it.
    """
    g = list(group)
    fields = lines.select(*g).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, rows in by_group(batch, g):
                for first in range(0, len(rows), BLOCK_BASKETS):
                    items = rows["items"].slice(first, BLOCK_BASKETS)
                    each = items.flatten().dictionary_encode()
                    order = pc.sort_indices(each.dictionary).to_numpy()
                    rank = np.empty_like(order)
                    rank[order] = np.arange(len(order))
                    basket = np.repeat(np.arange(len(items)), pc.list_value_length(items).to_numpy())
                    width = -(-len(items) // 64)
                    cell = rank[each.indices.to_numpy()].astype(np.int64) * width + basket // 64
                    by_cell = np.argsort(cell, kind="stable")
                    begins = np.flatnonzero(np.diff(cell[by_cell], prepend=-1))
                    bits = np.zeros(len(order) * width, dtype=np.uint64)
                    bit = np.uint64(1) << (basket % 64).astype(np.uint64)
                    bits[cell[by_cell][begins]] = np.bitwise_or.reduceat(bit[by_cell], begins)
                    words = pa.array([each.dictionary.take(pa.array(order)).to_pylist()], ITEMS)
                    yield pa.record_batch([*key, words, pa.array([bits.tobytes()])], names=[*g, "words", "bits"])

    baskets = lines.groupBy(*g, "basket_id").agg(F.collect_list("item").alias("items")).select(*g, "items")
    schema = StructType([*fields]).add("words", ArrayType(StringType())).add("bits", "binary")
    return materialize(baskets.mapInArrow(pack, schema), "basket-blocks")


def by_group(batch: pa.RecordBatch, group: list[str]) -> Iterator[tuple[list[pa.Array], pa.RecordBatch]]:
    """The rows of each group in ``batch``, with the group's values as arrays of one row."""
    if not batch.num_rows:
        return
    if not group:
        yield [], batch
        return
    keys = list(zip(*(batch[c].to_pylist() for c in group), strict=True))
    for key in dict.fromkeys(keys):
        rows = batch.take(pa.array([at for at, k in enumerate(keys) if k == key]))
        yield [rows[c].slice(0, 1) for c in group], rows


def counted_sets(key: list[pa.Array], group: list[str], words: pa.Array, members: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sets with a count above 0 as rows; ``members`` are their places in ``words``."""
    found = np.flatnonzero(counts)
    flat = words.take(pa.array(members[found].ravel()))
    offsets = np.arange(len(found) + 1, dtype=np.int32) * members.shape[1]
    items = pa.ListArray.from_arrays(pa.array(offsets), flat)
    keys = [k.take(pa.array(np.zeros(len(found), dtype=np.int64))) for k in key]
    return pa.record_batch([*keys, items, pa.array(counts[found].astype(np.int64))], names=[*group, "items", "support"])


def block_parts(row: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The words of a block and the bits of each, along the rows of an array."""
    words = row["words"].flatten()
    return words, np.frombuffer(row["bits"][0].as_py(), dtype=np.uint64).reshape(len(words), -1)


def _summed(counted: DataFrame, group: list[str]) -> DataFrame:
    return counted.groupBy(*group, "items").agg(F.sum("support").alias("support"))


def _schema(blocks: DataFrame, group: list[str]) -> StructType:
    return StructType([*blocks.select(*group).schema]).add("items", ArrayType(StringType())).add("support", "long")


def pair_supports(blocks: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """How many baskets hold each pair of words that any basket holds: ``*group, items, support``."""
    g = list(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                words, bits = block_parts(row)
                rows = max(1, STEP // max(1, len(words)))
                for first in range(0, len(words), rows):
                    common = bits[first : first + rows, None] & bits[None, first:]
                    counts = np.triu(np.bitwise_count(common).sum(axis=-1, dtype=np.int64), 1)
                    a, b = np.nonzero(counts)
                    yield counted_sets([row[c] for c in g], g, words, np.stack([a, b], axis=1) + first, counts[a, b])

    return _summed(blocks.mapInArrow(count, _schema(blocks, g)), g)


class PrefixTree:
    """Candidate sets of one size, by what they begin with."""

    def __init__(self, sets: np.ndarray):
        self.beginnings, self.begins_with = np.unique(sets[:, :-1], axis=0, return_inverse=True)
        self.begins_with, self.last, self.sets = self.begins_with.ravel(), sets[:, -1], sets

    def count(self, bits: np.ndarray) -> np.ndarray:
        """In how many baskets each set is found; ``bits`` has a row per word."""
        counts = np.zeros(len(self.sets), dtype=np.int64)
        shared = np.full((len(self.beginnings), bits.shape[1]), np.iinfo(np.uint64).max, dtype=np.uint64)
        for column in self.beginnings.T:
            shared &= bits[column]
        for first in range(0, len(self.sets), STEP):
            here = slice(first, first + STEP)
            counts[here] = np.bitwise_count(shared[self.begins_with[here]] & bits[self.last[here]]).sum(axis=1)
        return counts


def set_supports(blocks: DataFrame, candidates: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """How many baskets hold each candidate that any basket holds: ``*group, items, support``.

    ``candidates`` (``*group, items``) may have different sizes; their items are sorted.
    """
    g = list(group)
    spark = blocks.sparkSession
    passes = max(1, -(-candidates.count() // SETS_TOGETHER))
    counted = None
    for part in range(passes):
        mine = candidates if passes == 1 else candidates.where(F.pmod(F.xxhash64("items"), F.lit(passes)) == part)
        table = mine.select(*g, "items").toArrow().combine_chunks()
        flat = table["items"].combine_chunks().flatten() if len(table) else pa.array([], pa.string())
        each = flat.dictionary_encode()
        sizes = pc.list_value_length(table["items"]).to_numpy() if len(table) else np.zeros(0, dtype=np.int64)
        begins, codes = np.cumsum(sizes) - sizes, each.indices.to_numpy().astype(np.int64)
        keys = list(zip(*(table[c].to_pylist() for c in g), strict=True)) if g else [()] * len(table)
        number = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        of = np.array([number[key] for key in keys], dtype=np.int64)
        trees = {
            key: [PrefixTree(codes[begins[rows][:, None] + np.arange(size)]) for size in np.unique(sizes) if len(rows := np.flatnonzero((of == n) & (sizes == size)))]
            for key, n in number.items()
        }
        sent = spark.sparkContext.broadcast((each.dictionary, trees))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            all_words, trees = sent.value
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1)
                    words, bits = block_parts(row)
                    # A word that the block lacks has the row without bits at the end.
                    place = pc.fill_null(pc.index_in(all_words, words), len(words)).to_numpy()
                    bits = np.vstack([bits, np.zeros((1, bits.shape[1]), dtype=np.uint64)])[place]
                    for tree in trees.get(tuple(row[c][0].as_py() for c in g), ()):
                        yield counted_sets([row[c] for c in g], g, all_words, tree.sets, tree.count(bits))

        found = blocks.mapInArrow(count, _schema(blocks, g))
        counted = found if counted is None else counted.unionByName(found)
    return _summed(counted, g)
