import pytest
from pyspark.sql import functions as F

from casewise.operators.records import latest_per_key
from casewise.plans import cohort as C
from casewise.plans import cohort_reports as R
from casewise.sources.tables import Tables
from tests.helpers import assert_same, duck

CASES = [
    (C.build_cohort, C.BUILD_COHORT_SQL),
    (R.symptom_prevalence, R.SYMPTOM_PREVALENCE_SQL),
    (R.outcome_rates, R.OUTCOME_RATES_SQL),
    (R.category_shares, R.CATEGORY_SHARES_SQL),
    (R.race_sex_crosstab, R.RACE_SEX_CROSSTAB_SQL),
    (R.death_rate_by_group, R.DEATH_RATE_BY_GROUP_SQL),
    (R.outcome_by_flag, R.OUTCOME_BY_FLAG_SQL),
    (R.cohort_preview, R.COHORT_PREVIEW_SQL),
    (R.cohort_attrition, R.COHORT_ATTRITION_SQL),
    (R.completeness_by_state, R.COMPLETENESS_BY_STATE_SQL),
    (R.cohort_weekly_curve, R.COHORT_WEEKLY_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_only_members_carry_columns_and_the_latest_delivery_decides(spark, small_dir):
    reports = Tables(spark, small_dir).case_reports
    one = reports.join(C.cohort_frame(Tables(spark, small_dir)).select("case_id").limit(1), "case_id", "left_semi").limit(1)
    day = F.lit("2030-01-01").cast("timestamp")
    both = one.union(one.withColumn("received_at", day).withColumn("sex", F.lit("Unknown")).select(one.columns))
    found = {r.received_at.year == 2030: r.member for r in C.judged(both).collect()}
    assert found[True] is None and found[False].sex in (0, 1)
    assert C.members(latest_per_key(C.judged(both))).count() == 0
