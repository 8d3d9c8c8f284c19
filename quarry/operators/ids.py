"""Dense integer ids in sort order, without funnelling every id through one task.

A global ``row_number()`` window (or ``StringIndexer``) sends all ids to a single partition.
Instead the distinct ids are range-partitioned and sorted inside each partition, the result is
checkpointed so that every later step sees the same partition boundaries, and each row's code
is its position inside its partition plus the number of rows in all earlier partitions.  Only
one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def dense_rank_ids(
    ids: DataFrame,
    keys: str | Sequence[str],
    name: str = "code",
    partitions: int | None = None,
) -> DataFrame:
    """Number the distinct rows of ``ids[keys]`` 0, 1, ... in ascending order of ``keys``.

    Strings compare by byte order (Spark's binary collation).  Returns ``keys`` plus ``name``
    (bigint).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    spark = ids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ids.select(*keys).distinct().repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).select(
        *keys,
        F.shiftrightunsigned(F.col("__mid"), 33).cast("int").alias("__pid"),
        F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)).alias("__pos"),
    )
    counts = sorted(
        (int(r["__pid"]), int(r["n"]))
        for r in tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    schema = T.StructType([T.StructField("__pid", T.IntegerType()), T.StructField("__offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    return tagged.join(F.broadcast(offset_df), on="__pid").select(
        *keys, (F.col("__offset") + F.col("__pos")).alias(name)
    )
