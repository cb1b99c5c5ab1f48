import math

import pytest

from casewise.plans import profiling as P
from tests.helpers import assert_same, duck, rows_of

CASES = [
    (P.table_profile, P.TABLE_PROFILE_SQL),
    (P.missingness_profile, P.MISSINGNESS_PROFILE_SQL),
    (P.completeness_curve, P.COMPLETENESS_CURVE_SQL),
    (P.missingness_correlation, P.MISSINGNESS_CORRELATION_SQL),
    (P.coerce_numeric_columns, P.COERCE_NUMERIC_COLUMNS_SQL),
    (P.profile_confirmed_cases, P.PROFILE_CONFIRMED_CASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_sampled_profile_close_to_full(spark, odd_dir):
    full = {r.column_name: r for r in P.missingness_profile(spark, odd_dir).collect()}
    for r in P.sampled_missingness_profile(spark, odd_dir).collect():
        m = r.sample_rows
        for kind in ("null_rate", "unknown_rate", "missing_rate"):
            rf = getattr(full[r.column_name], kind)
            assert abs(getattr(r, kind) - rf) <= 4 * math.sqrt(rf * (1 - rf) / m) + 0.001
