import pytest
from pyspark.sql import functions as F

from casewise.plans import feed as D
from casewise.sources.tables import Tables
from tests.helpers import assert_same, duck

CASES = [
    (D.ingest_case_reports, D.INGEST_CASE_REPORTS_SQL),
    (D.merge_case_corrections, D.MERGE_CASE_CORRECTIONS_SQL),
    (D.delivery_quality, D.DELIVERY_QUALITY_SQL),
    (D.late_arrivals_by_month, D.LATE_ARRIVALS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_merge_is_order_and_batch_free(spark, odd_dir):
    raw = Tables(spark, odd_dir).case_reports
    whole = D.merge_deliveries(None, raw)
    a, b, c = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    step = D.merge_deliveries(None, c)
    step = D.merge_deliveries(step, a)
    step = D.merge_deliveries(step, b)
    step = D.merge_deliveries(step, a)  # replaying a merged batch changes nothing
    key = lambda r: r.case_id
    assert sorted(whole.collect(), key=key) == sorted(step.collect(), key=key)
    assert whole.count() == raw.select("case_id").distinct().count()


def test_approx_distinct_within_error(spark, odd_dir):
    got = D.approx_distinct_cases_by_state(spark, odd_dir).collect()
    exact = {r.res_state: r.n for r in Tables(spark, odd_dir).case_reports.groupBy("res_state")
             .agg(F.count_distinct("case_id").alias("n")).collect()}
    within = sum(abs(r.distinct_cases - exact[r.res_state]) <= 0.1 * exact[r.res_state] for r in got)
    assert within >= 0.95 * len(got)
    assert all(r.distinct_cases <= r.deliveries for r in got)


def test_lag_quantiles_are_close_to_exact(spark, odd_dir):
    import math
    from casewise.functions.columns import lag_days, valid_date
    from casewise.operators.records import earliest_per_key
    raw = Tables(spark, odd_dir).case_reports
    first = earliest_per_key(raw, columns=["cdc_case_earliest_dt", "res_state"])
    lags = {}
    for r in first.filter(valid_date("cdc_case_earliest_dt")).select(
            "res_state", lag_days("cdc_case_earliest_dt", "received_at").alias("l")).collect():
        lags.setdefault(r.res_state, []).append(r.l)
    for r in D.report_lag_quantiles(spark, odd_dir).collect():
        vals = sorted(lags[r.res_state])
        n = len(vals)
        assert r.cases == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
