"""Streaming jobs must end equal to their batch counterparts, whatever the
batch boundaries, and survive a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from casewise.plans import feed as D
from casewise.plans import scoring as SC
from casewise.plans.cohort import cohort_frame
from casewise.sources.tables import Tables, table_path
from casewise.streaming import jobs as J
from tests.helpers import assert_same, duck, rows_of


@pytest.fixture(scope="module")
def delivery_files(odd_dir):
    """The odd case table cut into 6 files in arrival order (a landing folder)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(table_path(odd_dir, "case_reports")).sort_by("received_at")
    n = table.num_rows
    cuts = [round(i * n / 6) for i in range(7)]
    paths = []
    for i in range(6):
        p = os.path.join(folder, "staged", f"part-{i}.parquet")
        os.makedirs(os.path.dirname(p), exist_ok=True)
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
        paths.append(p)
    return folder, paths


def _landing(folder, paths, k):
    land = os.path.join(folder, "landing")
    os.makedirs(land, exist_ok=True)
    for p in paths[:k]:
        dst = os.path.join(land, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)
    return land


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_matches_merge_across_restart(spark, odd_dir, delivery_files):
    folder, paths = delivery_files
    sub = tempfile.mkdtemp(dir=folder)
    root = _root()
    J.run_case_upsert(spark, _landing(sub, paths, 3), root, files_per_trigger=1)
    J.run_case_upsert(spark, _landing(sub, paths, 6), root, files_per_trigger=2)
    J.run_case_upsert(spark, _landing(sub, paths, 6), root)  # nothing new: no change
    got = J.read_case_upsert(spark, root).select(*J.UPSERT_COLUMNS)
    want = D.merge_deliveries(None, Tables(spark, odd_dir).case_reports).select(*J.UPSERT_COLUMNS)
    assert rows_of(got) == rows_of(want)


def test_cohort_counts_match_batch(spark, odd_dir, delivery_files):
    from pyspark.sql import functions as F
    folder, paths = delivery_files
    sub = tempfile.mkdtemp(dir=folder)
    root = _root()
    args = (J.COHORT_SOURCE_COLUMNS, J.cohort_member, J.COHORT_GROUPS, J.COHORT_MEASURES)
    J.run_group_counts(spark, _landing(sub, paths, 2), root, *args, files_per_trigger=1)
    J.run_group_counts(spark, _landing(sub, paths, 6), root, *args, files_per_trigger=1)
    got = J.read_group_counts(spark, root, J.COHORT_GROUPS, J.COHORT_MEASURES)
    cohort = cohort_frame(Tables(spark, odd_dir))
    want = cohort.groupBy(*J.COHORT_GROUPS).agg(
        F.count(F.lit(1)).alias("cases"), F.sum("death_yn").cast("long").alias("deaths"),
        F.sum("hosp_yn").cast("long").alias("hospitalised"))
    assert rows_of(got) == rows_of(want)


def test_validated_ingest_matches_batch(spark, odd_dir, delivery_files):
    folder, paths = delivery_files
    sub = tempfile.mkdtemp(dir=folder)
    root = _root()
    J.run_validated_ingest(spark, _landing(sub, paths, 4), root, files_per_trigger=2)
    J.run_validated_ingest(spark, _landing(sub, paths, 6), root, files_per_trigger=1)
    got = J.read_validated_ingest(spark, root)
    want = D.ingest_case_reports(spark, odd_dir)
    assert rows_of(got) == rows_of(want)


def test_score_cases_match_batch(spark, odd_dir, delivery_files):
    folder, paths = delivery_files
    sub = tempfile.mkdtemp(dir=folder)
    root = _root()
    J.run_score_cases(spark, _landing(sub, paths, 3), odd_dir, root, files_per_trigger=1)
    J.run_score_cases(spark, _landing(sub, paths, 6), odd_dir, root, files_per_trigger=3)
    got = J.read_score_cases(spark, root)
    want = SC.scored_cases(Tables(spark, odd_dir)).select("case_id", "margin", "score", "predicted")
    assert rows_of(got) == rows_of(want)


def test_arrivals_and_curve_run_on_one_file(spark, small_dir):
    arrivals = J.stream_arrivals_by_day(spark, small_dir)
    raw = Tables(spark, small_dir).case_reports
    assert arrivals.agg({"deliveries": "sum"}).head()[0] == raw.count()
    assert arrivals.agg({"new_cases": "sum"}).head()[0] == raw.select("case_id").distinct().count()
    curve = J.stream_epidemic_curve(spark, small_dir)
    assert curve.count() > 0


SQL_CASES = [
    (J.stream_case_upsert, J.STREAM_CASE_UPSERT_SQL),
    (J.stream_validated_ingest, J.STREAM_VALIDATED_INGEST_SQL),
    (J.stream_cohort_counts, J.STREAM_COHORT_COUNTS_SQL),
    (J.stream_epidemic_curve, J.STREAM_EPIDEMIC_CURVE_SQL),
    (J.stream_arrivals_by_day, J.STREAM_ARRIVALS_BY_DAY_SQL),
    (J.stream_score_cases, J.STREAM_SCORE_CASES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stream_final_state_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_a_long_log_is_folded(spark, odd_dir, delivery_files, monkeypatch):
    """Folding after every other batch changes no count, and leaves one record per case."""
    monkeypatch.setattr(J.S, "COMPACT_EVERY", 2)
    folder, paths = delivery_files
    root = _root()
    J.run_group_counts(spark, _landing(tempfile.mkdtemp(dir=folder), paths, 6), root, J.CURVE_COLUMNS,
                       J.confirmed_member, J.CURVE_GROUPS, J.CURVE_MEASURES, files_per_trigger=1)
    assert_same(J.read_group_counts(spark, root, J.CURVE_GROUPS, J.CURVE_MEASURES), duck(odd_dir),
                J.STREAM_EPIDEMIC_CURVE_SQL)
    held = spark.read.parquet(os.path.join(root, "folded", "before=4"))
    assert held.count() == held.select("case_id").distinct().count() > 0


def test_a_broken_log_is_an_error_and_no_empty_history(spark):
    root = _root()
    assert J.S.read_epochs(spark, os.path.join(root, "log")) is None
    os.makedirs(os.path.join(root, "log", "epoch=0"))
    with pytest.raises(Exception):
        J.S.read_epochs(spark, os.path.join(root, "log"))


def test_upsert_keeps_no_records_beside_its_log(spark, small_dir):
    root = _root()
    J.run_case_upsert(spark, table_path(small_dir, "case_reports"), root)
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))
    assert J.read_case_upsert(spark, root).count() == Tables(spark, small_dir).case_reports.select("case_id").distinct().count()
