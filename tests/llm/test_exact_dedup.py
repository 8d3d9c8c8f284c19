from quarry.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicate_groups, exact_duplicates
from tests.conftest import duck, normalise


def test_groups_equal_the_reference_sql(spark, sf001):
    assert normalise(exact_duplicate_groups(spark, sf001).collect()) == normalise(duck(sf001, EXACT_DUPLICATES_SQL))


def test_odd_rows(odd_documents):
    rows = exact_duplicates(odd_documents, salts=2).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 11
    assert by_id[1].keep_id == by_id[2].keep_id == 2  # the one with more white space is longer
    assert {by_id[i].keep_id for i in (3, 4, 5)} == {5} and by_id[3].group_size == 3
    assert sorted(r.kept for r in rows if r.doc_id == 7) == [False, True] and by_id[7].group_size == 2
    assert by_id[None].kept


def test_one_row_stays_of_each_group(spark):
    rows = [(3, "a b"), (3, "a b"), (3, "ab"), (None, "c"), (None, "c"), (None, "c "), (4, "d"), (5, "d")]
    kept = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in kept) == [(0, 3), (3, 3), (4, 2)]


def test_no_rows(no_documents):
    assert exact_duplicates(no_documents).collect() == []
