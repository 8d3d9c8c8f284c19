"""Streaming review jobs on small batches built here: edits, stale versions, copies, late rows,
and a restart between batches."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest

from quarry.plans.reviews import current_reviews
from quarry.session import checkpoint_root
from quarry.sources.schemas import BASKET_ARRIVAL_SCHEMA
from quarry.streaming import reviews as R
from quarry.streaming.baskets import assemble_baskets
from quarry.streaming.sources import REVIEW_SCHEMA, basket_arrival_stream, review_stream


def _review(rid, business, stars, posted, loaded, text="ok"):
    return (rid, "u-" + rid, business, stars, 0, 0, 0, text, datetime.fromisoformat(posted), datetime.fromisoformat(loaded))


# Made-up review versions for the test, in arrival order.
BATCHES = [
    [
        _review("r1", "b1", 4.0, "2020-01-01 10:00:00", "2020-01-01 12:00:00"),
        _review("r2", "b1", None, "2020-01-01 11:00:00", "2020-01-01 12:00:00"),
    ],
    [
        # r1 edited: a newer version with other stars; r3 arrives twice as exact copies.
        _review("r1", "b1", 2.0, "2020-01-01 10:00:00", "2020-01-02 09:00:00"),
        _review("r3", "b2", 5.0, "2020-01-02 08:00:00", "2020-01-02 09:00:00"),
        _review("r3", "b2", 5.0, "2020-01-02 08:00:00", "2020-01-02 09:00:00"),
    ],
    [
        # A stale version of r1 (older load time) arriving after the newer one must not win.
        _review("r1", "b1", 1.0, "2020-01-01 10:00:00", "2020-01-01 18:00:00"),
        # r4 is loaded five days after posting: late for the daily counts.
        _review("r4", "b2", 3.0, "2020-01-03 08:00:00", "2020-01-08 08:00:00"),
    ],
]


@pytest.fixture()
def run_dir(spark):
    return f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex}"


def _land(spark, folder, batches):
    for i, rows in batches:
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(f"{folder}/batch={i:04d}")


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_upsert_keeps_latest_version(spark, run_dir):
    _land(spark, f"{run_dir}/src", enumerate(BATCHES))
    out = R.upsert_reviews(review_stream(spark, f"{run_dir}/src"), f"{run_dir}/table", f"{run_dir}/ckpt")
    got = {r["review_id"]: (r["stars"], r["loaded_at"]) for r in out.collect()}
    assert out.count() == 4
    assert got["r1"] == (2.0, datetime(2020, 1, 2, 9))
    assert got["r2"][0] is None and got["r3"][0] == 5.0 and got["r4"][0] == 3.0


def test_upsert_goes_on_after_a_restart_and_merges_changes(spark, run_dir):
    for last in (1, 2, 3):
        _land(spark, f"{run_dir}/src", [(last - 1, BATCHES[last - 1])])
        out = R.upsert_reviews(review_stream(spark, f"{run_dir}/src"), f"{run_dir}/table", f"{run_dir}/ckpt", compact_every=2)
        every = spark.createDataFrame([r for b in BATCHES[:last] for r in b], REVIEW_SCHEMA)
        assert sorted(out.collect()) == sorted(current_reviews(every).select(*out.columns).collect())
    # The first two batches were merged, the third is only appended.
    assert spark.read.parquet(f"{run_dir}/table/base/_commits").collect() == [(1,)]
    assert spark.read.parquet(f"{run_dir}/table/changes/batch=2").count() == 2


def test_baskets_are_published_once_when_their_wait_is_over(spark, run_dir):
    def at(hours, micros=0):
        return datetime(2024, 1, 1) + timedelta(hours=hours, microseconds=micros)

    def land(batch, lines):
        spark.createDataFrame(lines, BASKET_ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/src/batch={batch}")

    def run():
        stream = basket_arrival_stream(spark, f"{run_dir}/src")
        return sorted(tuple(r) for r in assemble_baskets(stream, f"{run_dir}/table", f"{run_dir}/ckpt").collect())

    # Made-up lines: a null word opens basket 2; basket 1 gets a word at its last moment and one just after.
    land(0, [(1, "b", at(0)), (1, "a", at(1)), (1, "a", at(1)), (2, None, at(0)), (4, "", at(2)), (None, "q", at(2))])
    land(1, [(2, "x", at(2)), (1, "C", at(24)), (1, "d", at(24, 1)), (3, "z", at(60))])
    assert run() == [(1, ["C", "a", "b"], 3, at(0), 1), (2, ["x"], 1, at(0), 0), (3, ["z"], 1, at(60), 0)]
    land(2, [(3, "y", at(61)), (1, "e", at(70)), (1, None, at(70))])
    assert run() == [(1, ["C", "a", "b"], 3, at(0), 3), (2, ["x"], 1, at(0), 0), (3, ["y", "z"], 2, at(60), 0)]
    assert sorted(r["basket_id"] for r in spark.read.parquet(f"{run_dir}/table/baskets").collect()) == [1, 2]
    assert sorted(str(r["word"]) for r in spark.read.parquet(f"{run_dir}/table/late").collect()) == ["None", "d", "e"]


def test_business_stats_count_edits_once_and_survive_restart(spark, run_dir):
    src = f"{run_dir}/src"
    _land(spark, src, enumerate(BATCHES[:2]))
    first = R.business_rating_stats(review_stream(spark, src), f"{run_dir}/table", f"{run_dir}/ckpt")
    assert _rows(first) == [("b1", 2, 1, 2.0), ("b2", 1, 1, 5.0)]
    # The job stops and restarts on the same checkpoint after a new batch has landed.
    _land(spark, src, [(2, BATCHES[2])])
    final = R.business_rating_stats(review_stream(spark, src), f"{run_dir}/table", f"{run_dir}/ckpt")
    assert _rows(final) == [("b1", 2, 1, 2.0), ("b2", 2, 2, 4.0)]
    every = spark.createDataFrame([r for b in BATCHES for r in b], REVIEW_SCHEMA)
    assert _rows(final) == _rows(R.business_rating_stats_batch(every))


def test_daily_counts_set_late_rows_aside(spark, run_dir):
    _land(spark, f"{run_dir}/src", enumerate(BATCHES))
    days = R.daily_review_counts(
        review_stream(spark, f"{run_dir}/src"), f"{run_dir}/table", f"{run_dir}/late", f"{run_dir}/ckpt"
    )
    got = [(str(r["day"]), r["reviews"], r["stars_sum"]) for r in days.orderBy("day").collect()]
    assert got == [("2020-01-01", 2, 2.0), ("2020-01-02", 1, 5.0)]
    late = spark.read.parquet(f"{run_dir}/late")
    assert [r["review_id"] for r in late.collect()] == ["r4"]
