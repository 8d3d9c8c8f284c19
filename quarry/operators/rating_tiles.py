"""Weights between test businesses and rated ones, worked out in tiles of the ratings.

The businesses of the test pairs and the businesses rated in training are dealt to blocks, and a tile
holds the ratings of one block of each.  Every pair of businesses lies in one tile, with all of its
co-raters and all test pairs that need it, so co-raters are summed where they meet: neither they nor the
businesses to choose a neighbourhood from are ever shuffled.  What crosses the network is each rating,
once per block of the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ids import dense_rank_ids

#: Ratings in one block of rated businesses, about.
BLOCK_RATINGS = 500_000
#: Co-ratings, candidates and sums held at a time, about.
STEP = 1 << 20
#: Rows sent on together.
ROWS = 1 << 16


class Strip(NamedTuple):
    """Some test businesses of a tile against all its rated ones, and what their test pairs need.

    A cell is a pair of businesses: the test business's place in the strip times ``len(rated)`` plus the
    place of the rated one.  ``pair``, ``cell`` and ``stars`` have one entry per test pair and business
    that its user rated, by pair and then by the rated business's id.
    """

    tests: pa.Array
    rated: pa.Array
    co_raters: np.ndarray
    sums: tuple[np.ndarray, np.ndarray, np.ndarray]
    user_ids: pa.Array
    pair: np.ndarray
    cell: np.ndarray
    stars: np.ndarray

    def weights(self, cells: np.ndarray) -> np.ndarray:
        both, ours, theirs = (s[cells] for s in self.sums)
        usable = (ours > 0) & (theirs > 0)
        return np.divide(both, ours * theirs, out=np.zeros(len(cells)), where=usable)

    def names(self, cells: np.ndarray) -> tuple[pa.Array, pa.Array]:
        ours, theirs = np.divmod(cells, len(self.rated))
        return self.tests.take(pa.array(ours)), self.rated.take(pa.array(theirs))


def rating_tiles(train: DataFrame, test: DataFrame) -> DataFrame:
    """The tiles' rows: businesses with their raters (``rated``, ``tested``) or their test users (``asked``).

    A business with very many users has several rows.
    """
    spark = train.sparkSession
    columns = 1 + train.count() // BLOCK_RATINGS
    rows = max(columns, -(-4 * spark.sparkContext.defaultParallelism // columns))
    codes = dense_rank_ids(train.select("user_id"), "user_id", "user").withColumn("user", F.col("user").cast("int"))
    some_users = F.shiftright("user", 16)

    def packed(table: DataFrame, value: str) -> DataFrame:
        users = F.collect_list(F.struct("user", value)).alias("users")
        return table.join(codes, "user_id").groupBy("business_id", some_users).agg(users)

    rated = packed(train, "stars").select(
        "business_id", F.col("users.user").alias("users"), F.col("users.stars").alias("stars"), F.lit(None).cast("array<string>").alias("user_ids")
    )
    asked = packed(test.select("user_id", "business_id").distinct(), "user_id").select(
        "business_id", F.col("users.user").alias("users"), F.lit(None).cast("array<double>").alias("stars"), F.col("users.user_id").alias("user_ids")
    )
    tested = rated.join(asked.select("business_id").distinct(), "business_id", "left_semi")

    def dealt(table: DataFrame, part: str) -> DataFrame:
        own, blocks, other, copies = ("column", columns, "row", rows) if part == "rated" else ("row", rows, "column", columns)
        at = F.pmod(F.xxhash64("business_id"), F.lit(blocks)).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return table.select(at, each, F.lit(part).alias("part"), *table.columns)

    return dealt(rated, "rated").unionByName(dealt(tested, "tested")).unionByName(dealt(asked, "asked"))


def tile_weights(tiles: DataFrame) -> DataFrame:
    """``business_i, business_j, co_raters, weight`` of every pair of businesses that a test pair needs."""
    names = ["business_i", "business_j", "co_raters", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in strips(batches):
            cells = np.flatnonzero(np.bincount(strip.cell))
            columns = [*strip.names(cells), pa.array(strip.co_raters[cells]), pa.array(strip.weights(cells))]
            yield from in_parts(pa.record_batch(columns, names=names))

    schema = "business_i string, business_j string, co_raters bigint, weight double"
    return tiles.groupBy("row", "column").applyInArrow(weigh, schema)


def tile_neighbors(tiles: DataFrame, n: int, lowest: bool) -> DataFrame:
    """``user_id, business_id, neighbor_id, weight, user_stars``: each tile's first ``n`` for every test pair.

    First are the lowest weights (or the highest) to 9 places, then the smaller ids.
    """
    names = ["user_id", "business_id", "neighbor_id", "weight", "user_stars"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in strips(batches):
            weight = strip.weights(strip.cell)
            billionths = rounded_billionths(weight)
            order = np.lexsort((billionths if lowest else -billionths, strip.pair))
            sizes = np.bincount(strip.pair)
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = order[place < n]
            columns = [strip.user_ids.take(pa.array(strip.pair[kept])), *strip.names(strip.cell[kept]), pa.array(weight[kept]), pa.array(strip.stars[kept])]
            yield from in_parts(pa.record_batch(columns, names=names))

    schema = "user_id string, business_id string, neighbor_id string, weight double, user_stars double"
    return tiles.groupBy("row", "column").applyInArrow(choose, schema)


def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[Strip]:
    """The strips of one tile that some test pair needs."""
    tile = pa.Table.from_batches(list(batches))
    parts = {part: tile.filter(pc.equal(tile["part"], part)) for part in ("rated", "tested", "asked")}
    rated, tests = (sorted_ids(parts[part]) for part in ("rated", "asked"))
    if not len(rated) or not len(tests):
        return
    business, user, stars = entries(parts["rated"], rated, "stars")
    order = np.lexsort((business, user))
    business, user, stars = business[order], user[order], stars.to_numpy()[order]

    tested, rater, given = entries(parts["tested"], tests, "stars")
    order = np.argsort(tested, kind="stable")
    tested, rater, given = tested[order], rater[order], given.to_numpy()[order]
    asked, asker, user_ids = entries(parts["asked"], tests, "user_ids")
    order = np.argsort(asked, kind="stable")
    asked, asker, user_ids = asked[order], asker[order], user_ids.take(pa.array(order))

    def history(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(user, users)
        return first, np.searchsorted(user, users, "right") - first

    (rater_at, rater_n), (asker_at, asker_n) = history(rater), history(asker)
    held = np.bincount(tested, rater_n, len(tests)) + np.bincount(asked, asker_n, len(tests)) + len(rated)
    begins = np.flatnonzero(np.diff(np.cumsum(held) // STEP, prepend=-1))
    for low, high in zip(begins, [*begins[1:], len(tests)], strict=True):
        pairs = slice(*np.searchsorted(asked, (low, high)))
        if not asker_n[pairs].any():
            continue
        at = spread(asker_at[pairs], asker_n[pairs])
        pair = np.repeat(np.arange(pairs.stop - pairs.start), asker_n[pairs])
        cell = (asked[pairs][pair] - low) * len(rated) + business[at]
        raters = slice(*np.searchsorted(tested, (low, high)))
        co = spread(rater_at[raters], rater_n[raters])
        met = np.repeat((tested[raters] - low) * len(rated), rater_n[raters]) + business[co]
        ours, theirs = np.repeat(given[raters], rater_n[raters]), stars[co]
        size = (high - low) * len(rated)
        sums = tuple(np.bincount(met, values, size) for values in (ours * theirs, ours, theirs))
        ids = user_ids.slice(pairs.start, pairs.stop - pairs.start)
        yield Strip(tests.slice(low, high - low), rated, np.bincount(met, minlength=size), sums, ids, pair, cell, stars[at])


def sorted_ids(rows: pa.Table) -> pa.Array:
    ids = pc.unique(rows["business_id"])
    return ids.take(pc.sort_indices(ids))


def entries(rows: pa.Table, ids: pa.Array, value: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each user of the packed ``rows``: the business's place in ``ids``, the user and the value."""
    users, values = (pa.concat_arrays([pa.array([], rows.schema.field(c).type), *rows[c].chunks]) for c in ("users", value))
    at = pc.index_in(rows["business_id"], value_set=ids).to_numpy().astype(np.int64)
    return np.repeat(at, pc.list_value_length(users).to_numpy()), users.flatten().to_numpy(), values.flatten()


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...``, ``count`` numbers for each entry."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def rounded_billionths(values: np.ndarray) -> np.ndarray:
    """``values`` to 9 places, halves up, in billionths; as Spark rounds the decimal text of a double."""
    scaled = values * 1e9
    rounded = np.floor(scaled + 0.5)
    for at in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5):
        rounded[at] = int(Decimal(repr(float(values[at]))).scaleb(9).to_integral_value(ROUND_HALF_UP))
    return rounded


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(batch), ROWS):
        yield batch.slice(first, ROWS)
