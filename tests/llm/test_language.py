from pyspark.sql import functions as F

from quarry.llm.language import document_languages, identify_languages
from quarry.sources.tables import read_table


def test_held_out_documents_are_identified(spark, sf001):
    labels = read_table(spark, sf001, "documents", ("doc_id", "lang"))
    found = document_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right[0] > 0.97 and right[1] > 100


def test_a_text_in_two_languages_has_both(spark, sf001):
    documents = read_table(spark, sf001, "documents", ("doc_id", "text", "lang"))
    long_texts = documents.where("length(text) > 3000")
    parts = [long_texts.where(F.col("lang") == lang).orderBy("doc_id").first().text[:n] for lang, n in (("de", 2500), ("es", 1500))]
    mixed = spark.createDataFrame([(-1, " ".join(parts), None)], documents.schema)
    row = identify_languages(documents.unionByName(mixed)).where("doc_id = -1").first()
    assert [part.lang for part in row.languages] == ["de", "es"]
    assert 0.5 < row.score < 0.75


def test_odd_rows(odd_documents, no_documents):
    rows = identify_languages(odd_documents).collect()
    assert len(rows) == 11
    found = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert all(found[i] == ("und", 0.0) for i in (3, 4, 5, 9))
    assert all(0 < found[i][1] <= 1 for i in (1, 6, 7))
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}
    assert identify_languages(no_documents).collect() == []
