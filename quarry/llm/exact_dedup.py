"""Exact duplicates: documents whose texts agree once white space is removed.

Groups are built in three stages so that no task ever holds a large group: every task first merges
the copies it has read, the survivors of a group are merged under a salt that spreads them over
tasks, and the winners of the salts meet last.  Each stage groups by the whole text beside its
digest, so two different texts never merge even if their digests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 32
) -> DataFrame:
    """For every row of ``documents``, the document that stays of those with an equal text.

    The document with the most code points in its original text stays, then the one with the
    smallest id.  Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with that text), ``kept``
    and ``text_sha256`` (of the text without white space, in UTF-8).

    Null and empty texts form one group.  Of rows that repeat an id and its text just one stays, and
    all count in ``group_size``.  A row without an id stays only where its group has no other of its
    length.  Further columns are ignored.
    """
    text = without_white_space(F.col(text_column))
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("chars"),
        text.alias("content"),
        F.sha2(text, 256).alias("text_sha256"),
        F.xxhash64(text).alias("check"),
    )
    best = F.struct(
        (-F.col("chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")
    )
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "check", "content", "salt")
        .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("size"))
    )
    groups = (
        salted.groupBy("text_sha256", "check", "content")
        .agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
        .select(
            "text_sha256", "check", F.col("best.doc_id").alias("keep_id"), (-F.col("best.shortness")).alias("keep_chars"), "group_size"
        )
    )
    # Written without the texts, so that each row has a number by which repeated ones are told apart.
    result = materialize(
        rows.select("doc_id", "chars", "text_sha256", "check")
        .join(groups, ["text_sha256", "check"])
        .withColumn("first", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")))
        .withColumn("row", F.monotonically_increasing_id()),
        "exact-duplicates",
    )
    stays = result.where("first").groupBy("text_sha256", "check").agg(F.min("row").alias("staying_row")).select("staying_row")
    return result.join(stays, F.col("row") == F.col("staying_row"), "left").select(
        "doc_id", "keep_id", "group_size", F.col("staying_row").isNotNull().alias("kept"), "text_sha256"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``, one row per document."""
    return exact_duplicates(read_table(spark, data_dir, "documents", ("doc_id", "text")))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS kept,
       sha256(content) AS text_sha256
FROM d
"""
