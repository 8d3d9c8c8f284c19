"""From raw documents to token files: the stages that make a training corpus.

Each stage is a function of the session, the documents that the stage before it has kept, and the
folder of the input tables.  All but the last return documents with the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_passages
from quarry.llm.language import UNKNOWN, held_out, identify_languages
from quarry.llm.mixing import mix_documents
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_files import corpus_token_index
from quarry.session import materialize
from quarry.sources.tables import read_table


def with_row_keys(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with a number of its own for every row, and that column's name.

    Ids may be missing or repeated, so they don't tell rows apart.  The number is made of the row's
    file and its place there, so it is the same whenever the table is read, and no text is written
    again for it.  Documents that don't come straight from files are written first.
    """
    key, path, row = (f"{name}_{uuid.uuid4().hex}" for name in ("row", "file", "place"))
    place = {path: "file_path", row: "row_index"}
    try:
        placed = documents.withColumns({c: documents.metadataColumn("_metadata")[field] for c, field in place.items()})
    except AnalysisException:
        documents = materialize(documents, "documents")
        placed = documents.withColumns({c: documents.metadataColumn("_metadata")[field] for c, field in place.items()})
    files = materialize(placed.groupBy(path).agg(F.max(row).alias("last")).select(path, F.row_number().over(Window.orderBy(path)).alias("file")), "files")
    number = F.shiftleft(F.col("file").cast("bigint"), 36) + F.col(row)
    return placed.join(F.broadcast(files), path).select(*documents.columns, number.alias(key)), key


def without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``keyed`` without its key column and the rows whose key is among the ``doc_id`` of ``dropped``.

    The dropped keys are written first.  So Spark knows how many they are when it plans the join, and
    moves the texts only if there are too many keys to send to all tasks.
    """
    keys = materialize(dropped.select(F.col("doc_id").alias(f"dropped_{key}")).distinct(), "dropped-keys")
    return keyed.join(keys, keyed[key] == keys[f"dropped_{key}"], "left_anti").drop(key)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without an identifiable language; all stay if no labelled text is there to learn from."""
    keyed, key = with_row_keys(docs)
    if keyed.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col(key))).isEmpty():
        return keyed.drop(key)
    return without(keyed, key, identify_languages(keyed, id_column=key).where(F.col("lang_pred") == UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, one with the smallest id."""
    keyed, key = with_row_keys(docs)
    groups = near_duplicates(keyed, id_column=key).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    ids = keyed.select(F.col(key).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("order"))
    members = materialize(groups.join(ids, "row"), "near-duplicates")
    first = members.groupBy("group").agg(F.min("order")[key].alias("first"))
    return without(keyed, key, members.join(first, "group").where("row != first").select(F.col("row").alias("doc_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage like an item of the benchmark; null and empty texts hold none.

    Items of under five words don't count, as clean documents hold them by chance.
    """
    keyed, key = with_row_keys(docs)
    benchmark = read_table(spark, sf_dir, "benchmark", ("item_id", "text"))
    return without(keyed, key, find_benchmark_passages(keyed, benchmark, id_column=key).where("item_words >= 5"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target share of the words.

    Rows without an id or with a repeated one are mixed like any other.
    """
    keyed, key = with_row_keys(docs)
    return mix_documents(keyed, id_column=key).drop(key)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token files and returns where each stands in them.

    A null text is empty and has its end token only; rows without an id come first.
    """
    return corpus_token_index(docs)


STAGES = [
    ("language ID", keep_identified_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
