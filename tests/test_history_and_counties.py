"""Case histories and county jobs against SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from casewise.plans import counties, history
from casewise.sources.tables import read_table
from tests.helpers import assert_same, data_dir, duck, rows_of

CASES = [
    (history.case_version_history, history.CASE_VERSION_HISTORY_SQL),
    (counties.county_incidence_7day, counties.COUNTY_INCIDENCE_7DAY_SQL),
    (counties.recover_county_codes, counties.RECOVER_COUNTY_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_batches_in_any_order_give_one_history(spark):
    reports = read_table(spark, data_dir("sf0.001"), "case_reports")
    # A case that goes back to an earlier answer, so that a late batch parts a version in two.
    one = reports.limit(1).checkpoint()
    answers = [("2021-05-01", "No"), ("2021-05-01 01:00:00", "Yes"), ("2021-05-03", "No"), ("2021-05-04", "No")]
    for day, died in answers:
        reports = reports.union(one.withColumn("case_id", F.lit(-1).cast("long")).withColumn("death_yn", F.lit(died))
                                .withColumn("received_at", F.lit(day).cast("timestamp")))
    reports = reports.checkpoint()
    part = F.pmod(F.xxhash64("case_id", "received_at"), F.lit(2))
    whole = rows_of(history.with_deliveries(None, reports))
    for first in (0, 1):
        stored = history.with_deliveries(None, reports.filter(part == first)).checkpoint()
        stored = history.with_deliveries(stored, reports.filter(part != first)).checkpoint()
        assert rows_of(stored) == whole
    assert rows_of(history.with_deliveries(stored, reports.filter(part == 0))) == whole
    own = sorted((r.received_at, r.version, r.changed) for r in stored.filter("case_id = -1").collect())
    assert [(version, changed) for _, version, changed in own] == [(1, []), (2, ["death_yn"]), (3, ["death_yn"]), (None, None)]


def test_days_without_cases_are_counted(spark):
    daily = spark.createDataFrame([(1, "2020-03-01", 2), (1, "2020-03-04", 1), (2, "2020-03-05", 5)],
                                  "fips int, day string, n long").withColumn("day", F.to_date("day"))
    found = counties.rolling_counts(daily, "fips", "day", 3, daily.agg(F.max("day")).first()[0])
    assert sorted((r.fips, r.day.day, r.new_cases, r.cases) for r in found.collect()) == [
        (1, 1, 2, 2), (1, 2, 0, 2), (1, 3, 0, 2), (1, 4, 1, 1), (1, 5, 0, 1), (2, 5, 5, 5)]


def test_many_cases_with_several_deliveries_give_the_same_history(spark, monkeypatch):
    reports = read_table(spark, data_dir("sf0.001"), "case_reports")
    whole = rows_of(history.with_deliveries(None, reports))
    monkeypatch.setattr(history, "BROADCAST_CASES", 0)
    assert rows_of(history.with_deliveries(None, reports)) == whole
