import pytest

from casewise.plans import enrichment as N
from tests.helpers import assert_same, duck

CASES = [
    (N.station_monthly_long, N.STATION_MONTHLY_LONG_SQL),
    (N.state_monthly_means, N.STATE_MONTHLY_MEANS_SQL),
    (N.state_climate_summary, N.STATE_CLIMATE_SUMMARY_SQL),
    (N.climate_extremes, N.CLIMATE_EXTREMES_SQL),
    (N.station_coverage, N.STATION_COVERAGE_SQL),
    (N.county_key_check, N.COUNTY_KEY_CHECK_SQL),
    (N.national_density, N.NATIONAL_DENSITY_SQL),
    (N.county_density_extremes, N.COUNTY_DENSITY_EXTREMES_SQL),
    (N.build_model_table, N.BUILD_MODEL_TABLE_SQL),
    (N.enrichment_misses, N.ENRICHMENT_MISSES_SQL),
    (N.state_month_outcomes, N.STATE_MONTH_OUTCOMES_SQL),
    (N.death_rate_by_climate, N.DEATH_RATE_BY_CLIMATE_SQL),
    (N.death_rate_by_density, N.DEATH_RATE_BY_DENSITY_SQL),
    (N.top_counties, N.TOP_COUNTIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_model_table_keeps_cohort_rows(spark, odd_dir):
    from casewise.plans.cohort import cohort_frame
    from casewise.sources.tables import Tables
    t = Tables(spark, odd_dir)
    m = N.model_table_frame(t)
    assert m.count() == cohort_frame(t).count() == m.select("case_id").distinct().count()


def test_half_even_rounding_of_state_means(spark):
    from pyspark.sql import functions as F
    from casewise.functions.columns import decimal_mean_half_even
    df = spark.createDataFrame([(1, 0.125), (2, 1.015), (3, 2.675), (4, 0.005), (4, 0.015)],
                               "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(decimal_mean_half_even("v").alias("m")).collect()}
    assert got == {1: 0.12, 2: 1.02, 3: 2.68, 4: 0.01}
