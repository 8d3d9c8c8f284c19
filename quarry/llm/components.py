"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) with ``low``, the smallest of ``a`` and all its partners."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links``.

    ``links`` has two columns of one ordered type; their order within a link doesn't matter.
    Returns ``node`` and ``component`` for each node with a link to another node.

    Two steps take turns until nothing changes: each node hands its larger partners to its
    smallest one, then its smaller partners.  Every step keeps what is connected and makes the
    paths shorter, so about as many turns are needed as the longest path has binary digits.  All
    sums are partial before they are shuffled, and the links are written after each turn.
    """
    first, second = links.columns
    ordered = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    )
    ordered, state = materialize(ordered.distinct(), "links"), None
    while True:
        now = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = ordered.union(ordered.select("b", "a"))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _smallest(larger)
        handed = smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ordered = materialize(handed.union(smaller.select("a", F.col("low").alias("b"))).distinct(), "links")
