"""Explicit row placement and partition balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_even(df: DataFrame, n: int = 2) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions."""
    return df.repartition(n)


def repartition_by_key(df: DataFrame, key: str | Sequence[str], n: int = 2) -> DataFrame:
    """Hash-place rows so equal keys share a partition; a later aggregation on a superset of
    the key reuses this layout without another exchange."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(n, *keys)


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition ``0 .. n-1``, with 0 for empty partitions."""
    spark = df.sparkSession
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, on="partition_id", how="left").select(
        "partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
