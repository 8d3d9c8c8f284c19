"""Loading of the raw files that the jobs start from into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path
from quarry.sources.files import scan_baskets, scan_documents, scan_ratings_csv, scan_survey_csv, scan_user_json

READERS = {
    "survey": scan_survey_csv,
    "users": scan_user_json,
    "ratings": scan_ratings_csv,
    "baskets": scan_baskets,
    "documents": lambda spark, path: scan_documents(spark, path).select("text"),
}


def column_counts(table: DataFrame, source: str) -> DataFrame:
    """One row per column: ``source, column_name, records, filled, characters``, from one pass over ``table``."""

    def characters(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType):
            return F.coalesce(F.sum(F.char_length(field.name)), F.lit(0))
        return F.lit(None).cast("bigint")

    counts = F.array(
        *(
            F.struct(F.lit(c.name).alias("column_name"), F.count(F.lit(1)).alias("records"), F.count(c.name).alias("filled"), characters(c).alias("characters"))
            for c in table.schema
        )
    )
    return table.agg(F.explode(counts).alias("c")).select(F.lit(source).alias("source"), "c.*")


def load_raw_files(spark: SparkSession, paths: dict[str, str], output_path: str | None = None) -> DataFrame:
    """Write each raw file as a typed table below ``output_path`` and report what was loaded.

    ``paths`` names the file or folder of every source in ``READERS`` that is to be loaded.  The
    report is made from the written tables and has a row per source and column: ``records`` loaded,
    those ``filled``, and the ``characters`` of text columns.
    """
    base = output_path or scratch_path(spark, "raw-tables")
    report = None
    for source, path in paths.items():
        READERS[source](spark, path).write.parquet(f"{base}/{source}.parquet")
        counts = column_counts(spark.read.parquet(f"{base}/{source}.parquet"), source)
        report = counts if report is None else report.unionByName(counts)
    return report
