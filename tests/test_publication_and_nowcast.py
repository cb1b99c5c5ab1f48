"""The table to pass on and the completed weekly counts against SQL, and their laws."""

from collections import Counter

import pytest

from casewise.plans import nowcast, publication
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (publication.publish_case_table, publication.PUBLISH_CASE_TABLE_SQL),
    (nowcast.nowcast_weekly_cases, nowcast.NOWCAST_WEEKLY_CASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql, digits=10)


def test_published_combinations_are_shared(spark):
    rows = publication.publish_case_table(spark, data_dir("sf0.01")).select(publication.TRAITS).collect()
    assert rows and min(Counter(map(tuple, rows)).values()) >= publication.ALIKE


def test_traits_are_given_up_in_order(spark):
    combinations = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 2), ("a", None, 1), ("b", "x", 2), (None, "x", 1), (None, "y", 1)],
        "state string, county string, n long")
    found = publication.publishable(combinations, ["state", "county"], ["county", "state"], 3).collect()
    assert {(r.state, r.county): r.stage for r in found} == {
        ("a", "x"): 0, ("a", "y"): 1, ("a", None): 1, ("b", "x"): 2, (None, "x"): 2, (None, "y"): 2}


def test_missing_delays_are_filled_by_older_weeks(spark):
    # The older weeks double from delay 0 to 1; the oldest grows by half from 1 to 2.
    cells = spark.createDataFrame([(3, 0, 10, 10), (3, 1, 10, 10), (3, 2, 10, 10), (2, 0, 6, 6), (2, 1, 6, 6), (2, 3, 0, 4),
                                   (1, 0, 5, 5), (1, 1, 0, 6)], "age int, delay int, reported long, final_cases long")
    found = {r.age: tuple(r)[1:] for r in nowcast.completed_counts(cells).collect()}
    assert found == {3: (30, 30.0, 30), 2: (12, 18.0, 16), 1: (5, 15.0, 11)}
