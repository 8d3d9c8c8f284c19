"""Streaming readers over folders where new Parquet files of a table arrive.

Schemas are declared (file streams cannot infer them), and ``files_per_batch`` bounds how much
of the backlog one micro-batch takes, so a restart after a long stop catches up in steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import BASKET_ARRIVAL_SCHEMA, BASKET_LINE_SCHEMA, REVIEW_SCHEMA, SURVEY_SCHEMA


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files below ``folder`` as a stream with ``schema``'s columns."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    return stream.select(*[f.name for f in schema.fields])


def review_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, REVIEW_SCHEMA, files_per_batch)


def basket_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, BASKET_LINE_SCHEMA, files_per_batch)


def basket_arrival_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, BASKET_ARRIVAL_SCHEMA, files_per_batch)


def survey_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return parquet_stream(spark, folder, SURVEY_SCHEMA, files_per_batch)
