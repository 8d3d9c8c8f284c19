"""The items whose vectors have the highest dot products with each user's, exactly.

Items are gone through from the longest vector to the shortest.  A dot product is at most the product
of the two lengths, so a user is finished once that bound is below the worst of the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items sent to all tasks at once; more are searched in several passes.
ITEMS_TOGETHER = 1_000_000
ITEMS_PER_STEP = 256
USERS_PER_STEP = 1024


def products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """All dot products, added up in one order so that equal vectors give equal ones."""
    total = np.zeros((len(users), len(items)))
    for u, i in zip(users.T, items.T, strict=True):
        total += u[:, None] * i
    return total


def best_items(users: np.ndarray, left_out: list[np.ndarray], codes: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and codes of the ``k`` best of ``items`` per user, equal scores by ascending code.

    ``items`` are sorted by falling length.  Missing places have the score minus infinity.
    """
    scores, found = np.full((len(users), k), -np.inf), np.full((len(users), k), np.iinfo(np.int64).max)
    lengths, user_lengths = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1)
    # Rounding must not put the bound below a product.
    slack = 1 + 1e-9
    searching = np.arange(len(users))
    for first in range(0, len(items), ITEMS_PER_STEP):
        searching = searching[user_lengths[searching] * lengths[first] * slack >= scores[searching, -1]]
        if not len(searching):
            break
        step = codes[first : first + ITEMS_PER_STEP]
        new = products(users[searching], items[first : first + ITEMS_PER_STEP])
        for row, user in enumerate(searching):
            new[row, np.isin(step, left_out[user])] = -np.inf
        all_scores = np.hstack([scores[searching], new])
        all_codes = np.hstack([found[searching], np.broadcast_to(step, new.shape)])
        order = np.lexsort((all_codes, -all_scores), axis=-1)[:, :k]
        scores[searching], found[searching] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_codes, order, 1)
    return scores, found


def top_products(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``user, rank, item, score``: the ``k`` items with the highest products for each user.

    ``users`` has ``user``, ``features`` and ``left_out`` (items not to return, or null), ``items``
    has ``item`` and ``features``.  Ranks begin with 1; equal scores are ranked by ascending item.
    """
    passes = max(1, -(-items.count() // ITEMS_TOGETHER))
    found = None
    for part in range(passes):
        table = items.where(F.pmod("item", F.lit(passes)) == part).select("item", "features").toPandas()
        vectors = np.array(table["features"].tolist(), dtype=np.float64).reshape(len(table), -1)
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        sent = users.sparkSession.sparkContext.broadcast((table["item"].to_numpy(dtype=np.int64)[order], vectors[order]))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            codes, vectors = sent.value
            for batch in batches:
                for first in range(0, len(batch), USERS_PER_STEP):
                    some = batch.iloc[first : first + USERS_PER_STEP]
                    left_out = [np.array([] if rated is None else rated, dtype=np.int64) for rated in some["left_out"]]
                    own = np.array(some["features"].tolist(), dtype=np.float64)
                    scores, best = best_items(own, left_out, codes, vectors, k) if len(codes) else (np.empty((0, k)), None)
                    row, place = np.nonzero(scores > -np.inf)
                    yield pd.DataFrame({"user": some["user"].to_numpy()[row], "item": best[row, place] if len(row) else row, "score": scores[row, place]})

        best = users.select("user", "features", "left_out").mapInPandas(search, "user bigint, item bigint, score double")
        found = best if found is None else found.unionByName(best)
    in_order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")
