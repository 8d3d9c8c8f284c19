"""Readers for the input tables: one Parquet dataset per table below a data folder.

Each reader selects only the columns its callers need, so Parquet column pruning and filter
pushdown apply; the column list and types are declared here rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import (
    BASKET_LINE_SCHEMA,
    RATING_CSV_SCHEMA,
    REVIEW_SCHEMA,
    SURVEY_SCHEMA,
    USER_PROFILE_SCHEMA,
)

REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)
SURVEY_COLUMNS = tuple(SURVEY_SCHEMA.names)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` below ``data_dir``, keeping ``columns`` when given.

    Without a ``schema`` the table has the columns that its files hold.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_reviews(spark: SparkSession, data_dir: str, columns=REVIEW_COLUMNS) -> DataFrame:
    """Loaded review versions (one row per load of a review)."""
    return read_table(spark, data_dir, "reviews", columns, REVIEW_SCHEMA)


def read_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines ``(basket_id, word)``."""
    return read_table(spark, data_dir, "review_words", ("basket_id", "word"), BASKET_LINE_SCHEMA)


def read_survey_responses(spark: SparkSession, data_dir: str, columns=SURVEY_COLUMNS) -> DataFrame:
    """Raw survey export rows."""
    return read_table(spark, data_dir, "survey_responses", columns, SURVEY_SCHEMA)


def read_survey_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's column dictionary."""
    return read_table(spark, data_dir, "survey_questions", ("column_name", "question_text", "position"))


def read_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported user records."""
    return read_table(spark, data_dir, "user_profiles", schema=USER_PROFILE_SCHEMA)


def read_heldout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rating lines as text ``(user_id, business_id, stars)``."""
    return read_table(spark, data_dir, "heldout_ratings", schema=RATING_CSV_SCHEMA)
