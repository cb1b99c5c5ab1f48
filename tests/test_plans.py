"""Physical-plan checks: lookups broadcast, scoring stays in the JVM, scans
read only the columns a job needs."""

from casewise.plans import cohort_reports as R
from casewise.plans import scoring as S
from casewise.plans.enrichment import model_table_frame
from casewise.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, small_dir):
    text = plan_text(model_table_frame(Tables(spark, small_dir)))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scoring_runs_without_python(spark, small_dir):
    text = plan_text(S.scored_cases(Tables(spark, small_dir)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in text


def test_cohort_scan_is_pruned(spark, small_dir):
    text = plan_text(R.symptom_prevalence(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("res_county" not in line and "onset_dt" not in line for line in scan)
