from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm.sharding import place_on_shards


def test_shards_are_even_and_slots_have_no_gaps(spark):
    documents = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    slots, moved = defaultdict(list), 0
    for row in place_on_shards(documents, shards=8).collect():
        slots[row.shard].append(row.slot)
        moved += row.shard != row.home_shard
    assert sorted(map(len, slots.values())) == [625] * 5 + [626] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert moved < 0.1 * 5003


def test_few_rows_move_to_one_more_shard(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    before = {r.doc_id: r.shard for r in place_on_shards(documents, shards=8).collect()}
    after = {r.doc_id: r.shard for r in place_on_shards(documents, shards=9).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.3 * 4000


def test_odd_rows(odd_documents, no_documents):
    rows = place_on_shards(odd_documents, shards=3).collect()
    assert sorted([r.shard for r in rows].count(s) for s in range(3)) == [3, 4, 4]
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id in (3, 4)} == {(1, 0)}
    assert place_on_shards(no_documents).collect() == []
