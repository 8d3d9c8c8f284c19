"""Report writers.

Large outputs (predictions) are written in parallel: a global sort range-partitions the rows,
so reading the part files in name order gives the sorted file.  Reports whose size is bounded
by a parameter (k clusters, one line per itemset size) are written as a single file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv_report(
    df: DataFrame,
    path: str,
    order_by: Sequence = (),
    single_file: bool = True,
    columns: Sequence[str] | None = None,
) -> None:
    """Headerless CSV sorted by ``order_by``, outer spaces kept; fails if ``path`` exists.

    ``single_file`` is meant for small summary tables (one row per group); it sorts inside
    one partition instead of range-partitioning.  ``columns`` picks the written columns after
    sorting, so the sort may use columns that are not written.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    if columns:
        out = out.select(*columns)
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("errorifexists").options(header=False, **spaces).csv(path)


def write_predictions(
    df: DataFrame,
    path: str,
    user: str = "user_id",
    item: str = "business_id",
    prediction: str = "prediction",
) -> None:
    """``user, item, prediction`` lines sorted by user then item, written in parallel."""
    lines = df.orderBy(user, item).select(
        F.concat_ws(", ", F.col(user), F.col(item), F.col(prediction).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def _itemset_text(items: str) -> F.Column:
    return F.concat(F.lit("("), F.array_join(F.col(items), ", "), F.lit(")"))


def itemset_report_lines(itemsets: DataFrame, items: str = "items", size: str = "size") -> DataFrame:
    """One row per itemset size: ``(a, b), (a, c)`` with sets in sorted order, sizes ascending.

    A line holds a whole level, so the report is for levels of presentable size; the itemsets
    themselves stay available as a table.
    """
    return (
        itemsets.groupBy(size)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(items).alias("k"), _itemset_text(items).alias("t")))).alias("sets"))
        .select(size, F.array_join(F.transform("sets", lambda s: s["t"]), ", ").alias("line"))
    )


def write_itemset_report(itemsets: DataFrame, path: str, items: str = "items", size: str = "size") -> None:
    """Text report: one line per size, ascending, with a blank line between sizes."""
    lines = itemset_report_lines(itemsets, items, size)
    body = lines.coalesce(1).sortWithinPartitions(size)
    with_breaks = body.select(
        F.when(F.col(size) == F.lit(_min_size(lines, size)), F.col("line"))
        .otherwise(F.concat(F.lit("\n"), F.col("line")))
        .alias("value")
    )
    with_breaks.write.mode("errorifexists").text(path)


def _min_size(lines: DataFrame, size: str) -> int:
    row = lines.agg(F.min(size)).first()
    return -1 if row is None or row[0] is None else int(row[0])


def write_cluster_report(
    clusters: DataFrame,
    path: str,
    algorithm: str = "K-Means",
) -> None:
    """JSON report ``{algorithm, WSSE, clusters: [{id, size, error, terms}]}`` as one file.

    ``clusters`` has one row per cluster (``cluster_id, size, error, wsse, terms``); k is a
    parameter, so the report is small.
    """
    report = clusters.agg(
        F.lit(algorithm).alias("algorithm"),
        F.coalesce(F.sum("error"), F.lit(0.0)).alias("WSSE"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("cluster_id").alias("id"),
                    F.col("size").alias("size"),
                    F.col("error").alias("error"),
                    F.col("terms").alias("terms"),
                )
            )
        ).alias("clusters"),
    )
    report.coalesce(1).write.mode("errorifexists").json(path)
