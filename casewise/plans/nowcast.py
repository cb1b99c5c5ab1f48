"""How many cases of the newest weeks are still to be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import parse_date, utc_date, valid_date
from casewise.operators.records import earliest_per_key
from casewise.plans.cohort import confirmed
from casewise.sources.tables import Tables


def completed_counts(cells: DataFrame) -> DataFrame:
    """(age, reported, expected, final_cases) of weeks, by chain ladder.

    ``cells`` has one row for each week's ``age`` (whole weeks from its start to the
    view, 1 or more) and ``delay`` (weeks until the report), with the cases ``reported``
    before the view and ``final_cases``.  A week of age a shows the delays below a.  The
    growth from one delay to the next is measured on all weeks that show it, and
    applied to those that do not yet.
    """
    # A few rows for each pair of weeks, whatever the number of cases.
    upto = cells.filter("delay < age").select("delay", "reported", F.explode(F.sequence("delay", F.col("age") - 1)).alias("d"))
    before = F.sum(F.when(F.col("delay") < F.col("d"), F.col("reported")))
    growth = upto.filter("d > 0").groupBy("d").agg(
        F.when(before > 0, F.sum("reported") / before).otherwise(1.0).alias("growth"))
    weeks = cells.groupBy("age").agg(F.sum("reported").alias("reported"), F.sum("final_cases").alias("final_cases"))
    to_come = growth.select(F.explode(F.sequence(F.lit(1), "d")).alias("age"), "growth").groupBy("age").agg(
        F.product("growth").alias("factor"))
    return weeks.join(to_come, "age", "left").select(
        "age", "reported", (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("expected"), "final_cases")


def nowcast_weekly_cases(spark: SparkSession, tables_dir: str, view: str = "2021-03-01") -> DataFrame:
    """Confirmed cases of each week as reported before ``view`` (a Monday), as expected in
    the end, and as they were reported in the end."""
    t = Tables(spark, tables_dir)
    first = earliest_per_key(t.case_reports, columns=["current_status", "cdc_case_earliest_dt"])
    week = F.trunc(parse_date("cdc_case_earliest_dt"), "week")
    seen = utc_date("received_at")
    day = F.lit(view).cast("date")
    cells = (first.filter(confirmed(first) & valid_date("cdc_case_earliest_dt")).filter(week < day)
             .groupBy((F.datediff(day, week) / 7).cast("int").alias("age"),
                      F.greatest(F.lit(0), F.datediff(F.trunc(seen, "week"), week) / 7).cast("int").alias("delay"))
             .agg(F.count_if(seen < day).alias("reported"), F.count("*").alias("final_cases")).checkpoint())
    return completed_counts(cells).select(
        F.date_sub(day, F.col("age") * 7).alias("week"), "reported", "expected", "final_cases")


NOWCAST_WEEKLY_CASES_SQL = """
WITH first_reports AS (
  SELECT DISTINCT case_id, received_at, current_status, cdc_case_earliest_dt FROM case_reports
  QUALIFY received_at = min(received_at) OVER (PARTITION BY case_id)),
dated AS (
  SELECT date_trunc('week', try_strptime(cdc_case_earliest_dt, '%Y-%m-%d'))::DATE AS week, received_at::TIMESTAMP AS seen
  FROM first_reports WHERE current_status = 'Laboratory-confirmed case'
    AND regexp_full_match(cdc_case_earliest_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
kept AS (
  SELECT week, seen, greatest(0, (date_trunc('week', seen)::DATE - week) // 7) AS delay, (DATE '2021-03-01' - week) // 7 AS age
  FROM dated WHERE week < DATE '2021-03-01'),
delays AS (SELECT unnest(range(1, (SELECT max(age) FROM kept))) AS d),
growth AS (
  SELECT d, coalesce(count(*) FILTER (delay <= d) / nullif(count(*) FILTER (delay <= d - 1), 0), 1) AS f
  FROM delays JOIN kept ON age >= d + 1 AND seen < TIMESTAMP '2021-03-01' GROUP BY d)
SELECT week, count(*) FILTER (seen < TIMESTAMP '2021-03-01') AS reported,
       count(*) FILTER (seen < TIMESTAMP '2021-03-01')
         * coalesce((SELECT product(f) FROM growth WHERE d >= kept.age), 1) AS expected,
       count(*) AS final_cases
FROM kept GROUP BY week, age"""
