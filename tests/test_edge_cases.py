"""Small hand-worked inputs: clean and fully rejected feeds, missing values, empty cohorts."""

from pyspark.sql import functions as F

from casewise.functions.columns import safe_corr
from casewise.operators.clean import numeric_coercion_report
from casewise.plans import feed
from casewise.session import new_location
from casewise.sources.tables import Tables


def test_correlation_skips_rows_with_a_missing_side(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (None, 100.0), (50.0, None)], "x double, y double")
    assert abs(rows.agg(safe_corr("x", "y")).first()[0] - 1) < 1e-12


def test_feeds_with_one_verdict_only(spark, small_dir):
    judged = feed.with_verdict(Tables(spark, small_dir).case_reports)
    broken = Tables(spark, small_dir).case_reports.withColumn("res_state", F.lit("CA\n"))
    for part, valid in ((judged.filter("is_valid"), True), (feed.with_verdict(broken), False)):
        root = new_location(spark, "test_ingest")
        feed.store_verdicts(part, root)
        stored = feed.read_verdicts(spark, root)
        assert stored.count() == part.count() and {r.is_valid for r in stored.collect()} == {valid}


def test_numbers_may_be_padded_with_any_white_space(spark):
    rows = spark.createDataFrame([("\t12 ",), ("3\n",)], "x string")
    assert numeric_coercion_report(rows).first().bad_cells == 0
