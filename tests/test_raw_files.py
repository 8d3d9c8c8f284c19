"""Jobs that start from raw files give what they give from the tables."""

from __future__ import annotations

import pytest

from quarry.plans import clustering, itemsets, ratings
from quarry.session import scratch_path
from quarry.sources import schemas
from quarry.sources.tables import read_heldout_ratings, read_review_words, read_survey_responses, read_user_profiles
from tests.conftest import normalise

SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Spark's writers would cut times to milliseconds.
TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def survey_export(spark, data_dir, path):
    responses = read_survey_responses(spark, data_dir).select(*schemas.SURVEY_SCHEMA.names)
    responses.write.options(header=True, **SPACES, **TIMES).csv(path)


def user_lines(spark, data_dir, path):
    read_user_profiles(spark, data_dir).write.options(**TIMES).json(path)


def rating_lines(spark, data_dir, path):
    read_heldout_ratings(spark, data_dir).write.options(**SPACES).csv(path)


def basket_lines(spark, data_dir, path):
    read_review_words(spark, data_dir).write.options(**SPACES).csv(path)


@pytest.mark.parametrize(
    "write, job, argument",
    [
        (user_lines, clustering.user_profile_ingest, "raw_file"),
        (rating_lines, ratings.rating_ingest, "raw_test_file"),
        (basket_lines, itemsets.frequent_itemset_report, "raw_file"),
    ],
)
def test_raw_file_and_table_give_the_same(spark, sf0001, write, job, argument):
    path = scratch_path(spark, "raw")
    write(spark, sf0001, path)
    from_file = job(spark, sf0001, **{argument: path})
    assert normalise(from_file.collect()) == normalise(job(spark, sf0001).collect())
