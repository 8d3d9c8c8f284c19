"""Streaming counts with built-in state: survey responses per country and baskets per word.

Both use streaming deduplication (state keyed by the respondent, or by the basket line) followed
by a streaming aggregation; every micro-batch publishes the complete, updated result as a new
table version, so readers see consistent counts after each batch and a restart resumes from the
checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import is_not_sentinel
from quarry.streaming.versioned import VersionedTable


def run_to_end(query) -> None:
    """Start the query on all input that is available, and wait for it."""
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


COUNTS_SCHEMA = "is_total boolean, label string, responses long"


def _with_total(counts: DataFrame) -> DataFrame:
    rows = counts.select(F.lit(False).alias("is_total"), F.col("country").alias("label"), F.col("count").alias("responses"))
    total = rows.agg(F.coalesce(F.sum("responses"), F.lit(0)).cast("bigint").alias("responses")).select(
        F.lit(True).alias("is_total"), F.lit("Total").alias("label"), "responses"
    )
    return total.unionByName(rows)


def survey_response_counts(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Salary-giving responses per country plus the total, kept current batch by batch."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, COUNTS_SCHEMA)
    counts = stream.filter(is_not_sentinel("salary")).dropDuplicates(["respondent"]).groupBy("country").count()

    def publish(df: DataFrame, bid: int) -> None:
        df = df.persist()  # the total and the countries both read it
        table.publish(_with_total(df), bid)
        df.unpersist()

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    out = table.read()
    if table.latest_version() is None:
        return spark.createDataFrame([(True, "Total", 0)], COUNTS_SCHEMA)
    return out


ITEMS_SCHEMA = "item string, support long"


def frequent_items(stream: DataFrame, table_path: str, checkpoint: str, support: int = 100) -> DataFrame:
    """Words in at least ``support`` distinct baskets, kept current batch by batch."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, ITEMS_SCHEMA)
    lines = stream.filter(F.col("word").isNotNull() & (F.col("word") != F.lit("")) & F.col("basket_id").isNotNull())
    counts = lines.dropDuplicates(["basket_id", "word"]).groupBy("word").agg(F.count(F.lit(1)).alias("support"))

    def publish(df: DataFrame, bid: int) -> None:
        table.publish(df.filter(F.col("support") >= support).select(F.col("word").alias("item"), "support"), bid)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return table.read()
