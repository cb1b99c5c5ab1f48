"""Checks of the study's reach against SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from casewise.plans import scoring, sensitivity
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (sensitivity.near_complete_cases, sensitivity.NEAR_COMPLETE_CASES_SQL),
    (sensitivity.standardised_death_rates, sensitivity.STANDARDISED_DEATH_RATES_SQL),
    (sensitivity.cohort_representativeness, sensitivity.COHORT_REPRESENTATIVENESS_SQL),
    (scoring.model_audit_by_group, scoring.MODEL_AUDIT_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql, digits=9)


def test_expected_deaths_add_up(spark):
    found = sensitivity.standardised_death_rates(spark, data_dir("odd")).agg(F.sum("deaths"), F.sum("expected_deaths")).first()
    assert found[0] > 0 and found[1] == pytest.approx(found[0])
