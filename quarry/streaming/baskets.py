"""Whole baskets from word lines that arrive mixed in a stream.

A basket opens with its first line and takes words until its wait is over.  Its words are kept in
the streaming state with a timer; when the timer runs out the basket is published, once, and only a
mark remains by which later lines are recognised.  Every micro-batch writes its own folders of
published baskets and late lines, which a repeated batch overwrites, so a restart neither loses nor
doubles anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.streaming.counts import run_to_end

WAIT = timedelta(hours=24)

STATE_SCHEMA = "opened long, words array<string>, published boolean"
#: A published basket has ``items``; a late line has ``arrived``.
EVENT_SCHEMA = "basket_id long, opened long, items array<string>, word string, arrived long"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _time(micros: str) -> F.Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")


def _assemble(wait: int):
    """The state function for baskets that take words for ``wait`` microseconds."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        opened, words, published = state.get if state.exists else (None, [], False)
        lines = pd.concat([pd.DataFrame({"word": [], "arrived": []}), *([] if state.hasTimedOut else batches)])
        late = lines.iloc[:0]
        if len(lines):
            if not published:
                first = int(lines["arrived"].min())
                opened = first if opened is None else min(opened, first)
            is_late = published | (lines["arrived"] > opened + wait)
            late = lines[is_late]
            words = sorted({*words, *(w for w in lines["word"][~is_late] if w)})
        events = [(key[0], opened, None, word, int(at)) for word, at in zip(late["word"], late["arrived"], strict=True)]
        # The first whole millisecond at which no line can be in time.
        due = (opened + wait) // 1000 + 1
        if not published and (state.hasTimedOut or state.getCurrentWatermarkMs() >= due):
            if words:
                events.append((key[0], opened, list(words), None, None))
            words, published = [], True
        state.update((int(opened), list(words), bool(published)))
        if not published:
            state.setTimeoutTimestamp(due)
        if events:
            yield pd.DataFrame(events, columns=["basket_id", "opened", "items", "word", "arrived"]).astype({"arrived": "Int64"})

    return step


def assemble_baskets(
    lines: DataFrame, path: str, checkpoint: str, wait: timedelta = WAIT, disorder: str = "1 hour"
) -> DataFrame:
    """Run to the end of the available ``lines`` and return all baskets known by then.

    ``lines`` is a stream of ``basket_id``, ``word`` and ``arrived_at``.  A line that arrives more than
    ``wait`` after its basket's first is late: it goes to the table ``late`` below ``path`` and doesn't
    join the basket.  Baskets whose wait is over are in the table ``baskets`` there.  Null and empty
    words open a basket but aren't kept; lines without an id or a time are left out.

    Lines come in order of time; up to ``disorder`` may lie between a line and the latest one of the
    batches before, and baskets are published that much later.  Spark drops lines beyond it.

    Returns ``basket_id``, ``items`` in order, ``size``, ``opened_at`` and ``late_lines`` for every
    basket with a word, those still waiting included.
    """
    spark = lines.sparkSession
    arrived = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, arrived_at)")
    events = (
        lines.where("basket_id IS NOT NULL AND arrived_at IS NOT NULL")
        .select("basket_id", "word", arrived.alias("arrived"), F.timestamp_micros(arrived).alias("event_time"))
        .withWatermark("event_time", disorder)
        .groupBy("basket_id")
        .applyInPandasWithState(
            _assemble(wait // timedelta(microseconds=1)), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both tables read it
        baskets = batch.where("items IS NOT NULL").select("basket_id", "items", _time("opened").alias("opened_at"))
        baskets.write.mode("overwrite").parquet(f"{path}/baskets/batch={batch_id}")
        late = batch.where("arrived IS NOT NULL").select("basket_id", "word", _time("arrived").alias("arrived_at"))
        late.write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}")
        batch.unpersist()

    run_to_end(events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return known_baskets(spark, path, checkpoint)


def known_baskets(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Published baskets, and those that wait in the state of the last batch, with their late lines counted."""
    published = (
        spark.read.schema("basket_id long, items array<string>, opened_at timestamp_ntz")
        .parquet(f"{path}/baskets")
        .select("basket_id", "items", "opened_at")
    )
    waiting = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.basket_id", "value.groupState.*")
        .where("NOT published AND size(words) > 0")
        .select("basket_id", F.col("words").alias("items"), _time("opened").alias("opened_at"))
    )
    late = spark.read.schema("basket_id long").parquet(f"{path}/late").groupBy("basket_id").agg(F.count("*").alias("late_lines"))
    return (
        published.unionByName(waiting)
        .join(late, "basket_id", "left")
        .select("basket_id", "items", F.size("items").alias("size"), "opened_at", F.coalesce("late_lines", F.lit(0)).alias("late_lines"))
    )


BASKET_ASSEMBLY_SQL = """
WITH opened AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY basket_id) AS opened_at FROM review_word_arrivals
), baskets AS (
  SELECT basket_id, opened_at,
         list_sort(list(DISTINCT word) FILTER (WHERE word <> '' AND arrived_at <= opened_at + INTERVAL 24 HOUR)) AS items,
         count(*) FILTER (WHERE arrived_at > opened_at + INTERVAL 24 HOUR) AS late_lines
  FROM opened GROUP BY basket_id, opened_at
)
SELECT basket_id, items, CAST(len(items) AS INTEGER) AS size, opened_at, late_lines FROM baskets WHERE len(items) > 0
"""
