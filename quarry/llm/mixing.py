"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / size`` times.  The expected copies
are summed along the source's documents from one random offset, and a document is emitted once for
every whole number its share of the sum crosses.  Documents of a similar length stand together in
that order, so the words taken follow the target closely.  In a small source one long document can
still tip the balance, so a few random offsets are drawn and the one that meets the target best is
used.

The order is never sorted in one task: documents are dealt to cells of (source, length class, hash
slice), a document's place is its place in its cell plus the sizes of the cells before it, and only
the table of cells, whose size doesn't depend on the number of documents, is summed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source gives to a mix as large as all sources together.

    ``sources`` has ``source`` and ``source_size``, one row per source.  The sources, in order of
    their names with null last, take the ``weights`` in turn.  A target stops at ``max_copies``
    times its source; the excess goes to the other sources by weight.  With the sources in order
    of their limit for a weight of 1, those at their limit come first: each further source gets
    its weight's share of what is left, until that share is within its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (F.col("total") - F.col("given")) / (F.col("weights") - F.col("weights_given"))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("given", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weights_given", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", share * F.col("weight") >= F.col("limit"))
        .withColumn("level", F.max(F.when(~F.col("full"), share)).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mixture_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights=WEIGHTS,
    max_copies: int = MAX_COPIES,
    slices: int = 256,
    offsets: int = 8,
    seed: int = 17,
) -> DataFrame:
    """How many times each document enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source), ``copies`` (0 to ``max_copies``) and ``taken`` (``copies * size``), a row for
    every row of ``documents``.  The same documents and seed give the same copies.

    Documents without a source are a source of their own.  Null, empty and blank texts have size 0
    and take nothing from the target.  Rows that repeat an id are separate documents.
    """
    documents_sized = materialize(
        documents.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        )
        .withColumn("length_class", F.floor(F.log2(F.col("size") + 1.0) * 16))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slices))),
        "mixture-sizes",
    )
    cell = ["source", "length_class", "slice"]
    cells = documents_sized.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy(F.col("length_class").desc(), "slice")
    placed = cells.withColumn("before", F.sum("rows").over(along) - F.col("rows")).select(
        *(F.col(c).alias(f"cell_{c}") for c in cell), "before"
    )
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies
    ).withColumnRenamed("source", "target_source")

    in_cell = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    ranked = materialize(
        documents_sized.withColumn("place", F.row_number().over(in_cell))
        .join(placed, F.expr(" AND ".join(f"{c} <=> cell_{c}" for c in cell)))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            expected.alias("expected"),
            (F.col("before") + F.col("place")).alias("rank"),
        ),
        "mixture-ranks",
    )

    def copies(offset: Column) -> Column:
        to, before = F.col("rank") * F.col("expected"), (F.col("rank") - 1) * F.col("expected")
        return F.floor(to + offset) - F.floor(before + offset)

    def drawn(k: int) -> Column:
        return F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1024)) / 1024.0

    misses = [
        F.struct(F.abs(F.sum(copies(drawn(k)) * F.col("size")) - F.first("target")), F.first(drawn(k)).alias("offset"))
        for k in range(offsets)
    ]
    chosen = ranked.groupBy("source").agg(F.array_min(F.array(*misses))["offset"].alias("offset")).select(
        F.col("source").alias("offset_source"), "offset"
    )
    return (
        ranked.join(chosen, F.col("source").eqNullSafe(F.col("offset_source")))
        .withColumn("copies", copies(F.col("offset")).cast("long"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mix_documents(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``documents`` (with an id, ``text``, ``source`` and any others), each repeated as often as it enters the mix.

    Takes the options of ``mixture_copies``.  Rows that repeat an id enter as often as the one of
    them that enters most.  Rows without an id can't be told apart and enter once.  To mix such rows
    as documents of their own, name a column that numbers them as ``id_column``.
    """
    copies = (
        mixture_copies(documents, id_column=id_column, **options)
        .where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("copied_id"))
        .agg(F.max("copies").alias("copies"))
    )
    times = F.coalesce(copies["copies"], F.lit(1)).cast("int")
    columns = [documents[c] for c in documents.columns]
    repeated = documents.join(copies, documents[id_column] == copies["copied_id"], "left").select(
        *columns, F.explode(F.array_repeat(F.lit(0), times))
    )
    return repeated.select(*columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part each of all ``documents`` takes in a mix of the sources, as large as they are."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text", "source"))
    return mixture_copies(documents).select("doc_id", "size", "source_size", "target", "taken", "copies")
