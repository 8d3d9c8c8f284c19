from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.mixing import mixture_copies
from quarry.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count() > 100


def test_odd_rows_pass_every_stage(spark, odd_documents, no_documents, sf0001):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents, sf0001).count() > 0, name
        assert stage(spark, no_documents, sf0001).count() == 0, name


def test_texts_without_letters_and_copies_go(spark, odd_documents, sf0001):
    identified = corpus_pipeline.keep_identified_languages(spark, odd_documents, sf0001)
    assert {r.doc_id for r in identified.collect()} == {None, 1, 2, 6, 7, 10}
    single = corpus_pipeline.drop_near_duplicates(spark, identified, sf0001)
    assert single.where(F.col("doc_id").isin(1, 2)).count() == 1


def test_rows_without_an_id_or_with_a_repeated_one_are_told_apart(spark, sf0001):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    item = read_table(spark, sf0001, "benchmark").first()["text"]
    rows = [(1, text), (1, text), (None, text), (None, text), (None, item), (None, "12345 !!"), (None, "12345 !!")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    identified = corpus_pipeline.keep_identified_languages(spark, docs, sf0001)
    assert sorted(r.text for r in identified.collect()) == sorted([text] * 4 + [item])
    single = corpus_pipeline.drop_near_duplicates(spark, identified, sf0001)
    assert {(r.doc_id, r.text) for r in single.collect()} == {(1, text), (None, item)} and single.count() == 2
    assert [r.text for r in corpus_pipeline.drop_benchmark_passages(spark, single, sf0001).collect()] == [text]


def test_documents_in_several_languages_and_unlabelled_ones_stay(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text", "lang")
    long = docs.where("length(text) > 2000").groupBy("lang").agg(F.min(F.substring("text", 1, 2000)).alias("text"))
    parallel = long.agg(F.lit(-1).cast("long").alias("doc_id"), F.concat_ws(" ", F.collect_list("text")).alias("text"), F.lit(None).cast("string").alias("lang"))
    kept = corpus_pipeline.keep_identified_languages(spark, docs.union(parallel), sf0001)
    assert kept.where("doc_id = -1").count() == 1
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified_languages(spark, unlabelled, sf0001).count() == docs.count()


def test_mix_meets_its_targets_without_usable_ids(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select(
        F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 10).alias("doc_id"), "text", "source"
    )
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001).groupBy("source").agg(F.sum(words).alias("words"))
    targets = mixture_copies(docs).groupBy("source").agg(F.first("target").alias("target"), F.max("size").alias("longest"))
    for row in targets.join(mixed, "source").collect():
        assert abs(row["words"] - row["target"]) <= max(row["longest"], 0.05 * row["target"])
