"""Incremental review jobs on a stream of loaded review versions.

* ``upsert_reviews`` appends every micro-batch to the current-reviews table, which is settled by
  review id on reading, the latest ``loaded_at`` winning, so a late-arriving older version never
  replaces a newer one.
* ``business_rating_stats`` and ``daily_review_counts`` keep, in the streaming state store, the
  current version of every review (one small record per review id).  When a newer version
  arrives the operator emits a retraction of the old version and the new version's values;
  each micro-batch then folds these deltas into a small per-business (per-day) table.  Work
  per batch is proportional to the batch, not to the history.

All three are exactly-once: Spark's checkpoint replays an unfinished batch with the same input
and state, and every batch writes its own folder, changes or a table version derived from the
previous committed one (see ``versioned.py``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.operators.relational import dedupe_last
from quarry.streaming.counts import run_to_end
from quarry.streaming.sources import REVIEW_SCHEMA
from quarry.streaming.versioned import ChangeTable, VersionedTable

# Rows whose load time exceeds the posting time by more than this are late.
LATE_AFTER_HOURS = 72

DELTA_SCHEMA = "grp string, d_reviews long, d_rated long, d_stars double"
VERSION_STATE_SCHEMA = "version long, grp string, stars double"


def _micros(col: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def version_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per review id: replace the stored version by a newer one and emit the change.

    Input rows carry ``grp`` (the group the review counts in), ``stars`` and ``version``.
    Output rows retract the previous version's group (``d_reviews = -1``) and add the new one.
    """
    # Called once per review, so columns are read as plain lists and written as arrays: pandas takes far longer over rows.
    best = None
    for pdf in batches:
        for row in zip(*(pdf[c].tolist() for c in ("version", "grp", "stars")), strict=True):
            if best is None or row[0] > best[0]:
                best = row
    if best is None:
        return
    prev = state.get if state.exists else None
    if prev is not None and best[0] <= int(prev[0]):
        return
    out = []
    if prev is not None:
        p_stars = prev[2]
        p_rated = p_stars is not None and not pd.isna(p_stars)
        out.append((prev[1], -1, -int(p_rated), -(float(p_stars) if p_rated else 0.0)))
    version, group, stars = best
    rated = stars is not None and not pd.isna(stars)
    out.append((group, 1, int(rated), float(stars) if rated else 0.0))
    state.update((version, group, float(stars) if rated else None))
    columns = zip(("grp", "d_reviews", "d_rated", "d_stars"), (object, "int64", "int64", "float64"), zip(*out, strict=True), strict=True)
    yield pd.DataFrame({name: np.array(values, dtype=kind) for name, kind, values in columns}, copy=False)


def current_version_deltas(rows: DataFrame, group: F.Column) -> DataFrame:
    """Stream of deltas for ``group`` from a stream of review versions."""
    keyed = rows.select("review_id", group.alias("grp"), F.col("stars").cast("double").alias("stars"), _micros("loaded_at").alias("version"))
    return keyed.groupBy("review_id").applyInPandasWithState(
        version_deltas, DELTA_SCHEMA, VERSION_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _fold(table: VersionedTable, deltas: DataFrame, batch_id: int) -> None:
    previous = table.read_before(batch_id)
    summed = deltas.groupBy("grp").agg(
        F.sum("d_reviews").alias("d_reviews"), F.sum("d_rated").alias("d_rated"), F.sum("d_stars").alias("d_stars")
    )
    merged = previous.join(summed, "grp", "full_outer").select(
        "grp",
        (F.coalesce("reviews", F.lit(0)) + F.coalesce("d_reviews", F.lit(0))).cast("bigint").alias("reviews"),
        (F.coalesce("rated", F.lit(0)) + F.coalesce("d_rated", F.lit(0))).cast("bigint").alias("rated"),
        (F.coalesce("stars_sum", F.lit(0.0)) + F.coalesce("d_stars", F.lit(0.0))).alias("stars_sum"),
    )
    table.publish(merged.filter(F.col("reviews") > 0), batch_id)


GROUP_TABLE_SCHEMA = "grp string, reviews long, rated long, stars_sum double"


def business_rating_stats(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Run to the end of the available input; return ``business_id, reviews, rated, mean_stars``."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, GROUP_TABLE_SCHEMA)
    deltas = current_version_deltas(stream, F.col("business_id"))
    run_to_end(deltas.writeStream.foreachBatch(lambda df, bid: _fold(table, df, bid)).option("checkpointLocation", checkpoint))
    return table.read().select(
        F.col("grp").alias("business_id"),
        "reviews",
        "rated",
        F.when(F.col("rated") > 0, F.col("stars_sum") / F.col("rated")).alias("mean_stars"),
    )


def is_late(hours: int = LATE_AFTER_HOURS) -> F.Column:
    """True when a row was loaded more than ``hours`` after it was posted."""
    return (_micros("loaded_at") - _micros("posted_at")) > F.lit(hours * 3600 * 1_000_000)


def daily_review_counts(
    stream: DataFrame, table_path: str, late_path: str, checkpoint: str, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Reviews and stars per posting day from on-time rows; late rows go to ``late_path``.

    Two queries share the source: one appends late rows to the side table (one folder per
    batch, overwritten on replay), the other keeps the per-review state and the day table.
    """
    spark = stream.sparkSession
    late = stream.filter(is_late(hours))
    run_to_end(
        late.writeStream.foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{late_path}/batch={bid}"))
        .option("checkpointLocation", f"{checkpoint}/late")
    )
    table = VersionedTable(spark, table_path, GROUP_TABLE_SCHEMA)
    on_time = stream.filter(~is_late(hours))
    deltas = current_version_deltas(on_time, F.to_date("posted_at").cast("string"))
    run_to_end(deltas.writeStream.foreachBatch(lambda df, bid: _fold(table, df, bid)).option("checkpointLocation", f"{checkpoint}/days"))
    return table.read().select(F.to_date("grp").alias("day"), "reviews", F.col("stars_sum").alias("stars_sum"))


def upsert_reviews(stream: DataFrame, table_path: str, checkpoint: str, compact_every: int = 16) -> DataFrame:
    """Add every micro-batch to the current-reviews table; return the final table.

    A batch writes only its own rows; every ``compact_every`` batches they are merged into the table.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_SCHEMA.fields)
    table = ChangeTable(stream.sparkSession, table_path, schema, "review_id", "loaded_at", compact_every)
    run_to_end(stream.writeStream.foreachBatch(table.append).option("checkpointLocation", checkpoint))
    return table.read()


def business_rating_stats_batch(reviews: DataFrame) -> DataFrame:
    """The same statistics computed over a whole table at once (for checking the stream)."""
    cur = dedupe_last(reviews.select("review_id", "business_id", "stars", "loaded_at"), "review_id", "loaded_at")
    return cur.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.avg("stars").alias("mean_stars")
    )


def daily_review_counts_batch(reviews: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Batch version of ``daily_review_counts`` over a whole table."""
    on_time = reviews.filter(~is_late(hours)).select("review_id", "posted_at", "stars", "loaded_at")
    cur = dedupe_last(on_time, "review_id", "loaded_at")
    return cur.groupBy(F.to_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars_sum")
    )

