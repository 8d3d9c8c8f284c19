"""Declared schemas of the input tables and raw files."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BASKET_LINE_SCHEMA = T.StructType([T.StructField("basket_id", T.LongType()), T.StructField("word", T.StringType())])
BASKET_ARRIVAL_SCHEMA = T.StructType([*BASKET_LINE_SCHEMA.fields, T.StructField("arrived_at", T.TimestampNTZType())])

SURVEY_SCHEMA = T.StructType(
    [T.StructField("respondent", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in (
            "hobby",
            "open_source",
            "country",
            "student",
            "employment",
            "formal_education",
            "company_size",
            "years_coding",
            "currency",
            "salary",
            "salary_type",
            "converted_salary",
            "language_worked_with",
            "age",
        )
    ]
    + [T.StructField("submitted_at", T.TimestampNTZType())]
)

RATING_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.StringType()),
    ]
)

USER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("useful", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("member_since", T.TimestampNTZType()),
        T.StructField("elite_years", T.ArrayType(T.IntegerType())),
        T.StructField(
            "compliments",
            T.StructType(
                [
                    T.StructField("hot", T.LongType()),
                    T.StructField("cool", T.LongType()),
                    T.StructField("writer", T.LongType()),
                ]
            ),
        ),
    ]
)
