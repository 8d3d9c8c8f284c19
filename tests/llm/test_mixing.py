import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_documents, mixture_copies, source_targets


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if target[s] > most * sizes[s]]
        if not above:
            return full | target
        full |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "c": 50}, {"a": 1, "b": 2, "c": 3, "d": 4000, "e": 70}, {"a": 5}])
def test_targets_share_the_excess(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in source_targets(sources).collect()} == pytest.approx(shared_out(sizes))


def test_words_taken_come_near_the_targets(spark):
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.array_repeat(F.lit("word"), (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).cast("int")), " ").alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
    )
    copies = mixture_copies(documents, slices=4)
    by_source = copies.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for row in by_source.collect():
        assert row.taken == pytest.approx(row.target, rel=0.02)
        assert row.most <= 3
    assert sorted(copies.collect()) == sorted(mixture_copies(documents, slices=4).collect())


def test_odd_rows(odd_documents, no_documents):
    copies = mixture_copies(odd_documents).collect()
    assert len(copies) == 11
    assert all(r.taken <= 3 * r.size for r in copies)
    mixed = mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.where("doc_id IS NULL").count() == 1
    assert mixture_copies(no_documents).collect() == mix_documents(no_documents).collect() == []
