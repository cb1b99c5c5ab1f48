"""Descriptive reports over the cohort and the current confirmed records.

These are the cohort description tables: symptom prevalence, outcome
rates, category shares, the race-by-sex crosstab, stratified fatality and
the attrition account from raw deliveries to the cohort.  Each is one
aggregate over the cohort plan; none of them shuffles case rows beyond the
fold into current records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import FLAGS, PREVALENCE_FLAGS, safe_ratio
from casewise.operators import aggregates as agg
from casewise.plans.cohort import (
    COHORT_CTE, COHORT_SOURCE_COLUMNS, CURRENT_RECORDS_CTE, VALUE_RULES_SQL,
    cohort_frame, confirmed, current_records, not_excluded_state, passes_value_rules,
)
from casewise.sources.tables import Tables

OUTCOME_FLAGS = ("death_yn", "hosp_yn")
STRATIFYING_FLAGS = tuple(f for f in FLAGS if f not in OUTCOME_FLAGS)


def symptom_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of cohort cases with each symptom or condition, ranked."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.flag_prevalence(cohort, PREVALENCE_FLAGS).select("flag", "percent", "rank")


def outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death and hospitalisation rates of the cohort."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.outcome_rates(cohort, OUTCOME_FLAGS)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort cases in each level of sex, race/ethnicity and age group."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    sex_label = F.when(F.col("sex") == 1, "Male").when(F.col("sex") == 0, "Female")
    return agg.category_shares(
        cohort, ["sex", "race_ethnicity_combined", "age_group"], {"sex": sex_label}
    ).select("column_name", "level", "cases", "share")


def race_sex_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort counts by race/ethnicity (rows) and sex (columns); empty cells null."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.crosstab_counts(cohort, "race_ethnicity_combined", "sex", [0, 1],
                               ["female", "male"])


def death_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality by age group and sex."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.rates_by_group(
        cohort, ["age_group", "sex"],
        {"deaths": "death_yn", "hospitalised": "hosp_yn"},
        {"death_rate": "deaths"},
    ).select("age_group", "sex", "cases", "deaths", "hospitalised", "death_rate")


def outcome_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death and hospitalisation rates with and without each other flag."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.rates_by_flag(
        cohort, STRATIFYING_FLAGS,
        {"deaths": "death_yn", "hospitalised": "hosp_yn"},
        {"death_rate": "deaths", "hosp_rate": "hospitalised"},
    ).select("flag", "value", "cases", "deaths", "hospitalised", "death_rate", "hosp_rate")


def cohort_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cohort rows with the smallest case ids."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    return agg.top_k(cohort, 5, [F.col("case_id")]).select(
        "rank", "case_id", "res_state", "date_month", "sex", "age_group", "death_yn")


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records surviving each step from raw deliveries to the cohort.

    The deliveries are counted inside the same aggregation that folds them into
    current records, so the whole account is one shuffle and one final
    aggregate."""
    t = Tables(spark, tables_dir)
    raw = t.case_reports
    cols = [c for c in COHORT_SOURCE_COLUMNS]
    carried = F.struct(*[F.col(c) for c in cols])
    per_case = (raw.groupBy("case_id")
                .agg(F.max_by(carried, F.col("received_at")).alias("_r"),
                     F.count(F.lit(1)).alias("_deliveries"))
                .select("_deliveries", *[F.col(f"_r.{c}").alias(c) for c in cols]))
    conf = confirmed(per_case)
    complete = conf & passes_value_rules()
    in_cohort = complete & not_excluded_state()
    row = per_case.agg(
        F.sum("_deliveries").alias("delivered"),
        F.count(F.lit(1)).alias("current"),
        F.count_if(conf).alias("confirmed"),
        F.count_if(complete).alias("complete"),
        F.count_if(in_cohort).alias("cohort"),
        F.count_if(in_cohort & (F.col("death_yn") == "Yes")).alias("deaths"),
    )
    steps = ["delivered", "current", "confirmed", "complete", "cohort", "deaths"]
    return agg.unpivot_row(row, [
        ({"step": i + 1, "name": s}, {"rows": F.coalesce(F.col(s), F.lit(0)).cast("long")})
        for i, s in enumerate(steps)])


def completeness_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current confirmed cases that pass every cohort rule, per state."""
    current = current_records(Tables(spark, tables_dir), COHORT_SOURCE_COLUMNS)
    pop = current.filter(confirmed(current))
    out = pop.groupBy("res_state").agg(
        F.count(F.lit(1)).alias("confirmed"),
        F.count_if(passes_value_rules()).alias("complete"))
    return out.withColumn("share", safe_ratio(F.col("complete"), F.col("confirmed")))


def cohort_weekly_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort cases, deaths and case fatality per ISO week (Monday start) of
    case date and per state: the weekly epidemic curve behind monthly views."""
    cohort = cohort_frame(Tables(spark, tables_dir))
    week = F.date_trunc("week", F.to_date("cdc_case_earliest_dt")).cast("date")
    out = agg.rates_by_group(cohort.withColumn("week_start", week), ["week_start", "res_state"],
                             {"deaths": "death_yn"}, {"death_rate": "deaths"})
    return out.select("week_start", "res_state", "cases", "deaths", "death_rate")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

SYMPTOM_PREVALENCE_SQL = "WITH " + COHORT_CTE + """,
long AS (
  SELECT flag, (100 * sum(v))::DOUBLE / count(*) AS percent FROM (
    UNPIVOT (SELECT """ + ", ".join(PREVALENCE_FLAGS) + """ FROM cohort)
    ON """ + ", ".join(PREVALENCE_FLAGS) + """ INTO NAME flag VALUE v)
  GROUP BY flag
)
SELECT flag, percent, CAST(row_number() OVER (ORDER BY percent DESC, flag) AS INTEGER) AS rank
FROM long"""

OUTCOME_RATES_SQL = "WITH " + COHORT_CTE + """
SELECT 'death_yn' AS outcome, count(*) FILTER (WHERE death_yn = 1) AS positives,
       count(*) FILTER (WHERE death_yn IN (0, 1)) AS known,
       (count(*) FILTER (WHERE death_yn = 1))::DOUBLE
         / nullif(count(*) FILTER (WHERE death_yn IN (0, 1)), 0) AS rate
FROM cohort
UNION ALL
SELECT 'hosp_yn', count(*) FILTER (WHERE hosp_yn = 1), count(*) FILTER (WHERE hosp_yn IN (0, 1)),
       (count(*) FILTER (WHERE hosp_yn = 1))::DOUBLE / nullif(count(*) FILTER (WHERE hosp_yn IN (0, 1)), 0)
FROM cohort"""

CATEGORY_SHARES_SQL = "WITH " + COHORT_CTE + """,
pairs AS (
  SELECT 'sex' AS column_name, CASE sex WHEN 1 THEN 'Male' ELSE 'Female' END AS level FROM cohort
  UNION ALL SELECT 'race_ethnicity_combined', race_ethnicity_combined FROM cohort
  UNION ALL SELECT 'age_group', age_group FROM cohort
)
SELECT column_name, level, count(*) AS cases,
       count(*) / (SELECT count(*) FROM cohort)::DOUBLE AS share
FROM pairs GROUP BY column_name, level"""

RACE_SEX_CROSSTAB_SQL = "WITH " + COHORT_CTE + """
SELECT race_ethnicity_combined,
       nullif(count(*) FILTER (WHERE sex = 0), 0) AS female,
       nullif(count(*) FILTER (WHERE sex = 1), 0) AS male
FROM cohort GROUP BY race_ethnicity_combined"""

DEATH_RATE_BY_GROUP_SQL = "WITH " + COHORT_CTE + """
SELECT age_group, sex, count(*) AS cases, sum(death_yn)::BIGINT AS deaths,
       sum(hosp_yn)::BIGINT AS hospitalised, sum(death_yn) / count(*)::DOUBLE AS death_rate
FROM cohort GROUP BY age_group, sex"""

OUTCOME_BY_FLAG_SQL = "WITH " + COHORT_CTE + """,
long AS (
  UNPIVOT (SELECT death_yn AS d, hosp_yn AS h, """ + ", ".join(STRATIFYING_FLAGS) + """ FROM cohort)
  ON """ + ", ".join(STRATIFYING_FLAGS) + """ INTO NAME flag VALUE value
)
SELECT flag, value, count(*) AS cases, sum(d)::BIGINT AS deaths, sum(h)::BIGINT AS hospitalised,
       sum(d) / count(*)::DOUBLE AS death_rate, sum(h) / count(*)::DOUBLE AS hosp_rate
FROM long GROUP BY flag, value"""

COHORT_PREVIEW_SQL = "WITH " + COHORT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY case_id) AS INTEGER) AS rank, case_id, res_state,
       date_month, sex, age_group, death_yn
FROM cohort ORDER BY case_id LIMIT 5"""

COHORT_ATTRITION_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
flags AS (
  SELECT current_status = 'Laboratory-confirmed case' AS conf,
         coalesce(""" + VALUE_RULES_SQL + """, false) AS ok,
         coalesce(res_state <> 'VI', true) AS not_vi,
         death_yn
  FROM current_records
)
SELECT 1 AS step, 'delivered' AS name, (SELECT count(*) FROM case_reports) AS rows
UNION ALL SELECT 2, 'current', count(*) FROM flags
UNION ALL SELECT 3, 'confirmed', count(*) FILTER (WHERE conf) FROM flags
UNION ALL SELECT 4, 'complete', count(*) FILTER (WHERE conf AND ok) FROM flags
UNION ALL SELECT 5, 'cohort', count(*) FILTER (WHERE conf AND ok AND not_vi) FROM flags
UNION ALL SELECT 6, 'deaths', count(*) FILTER (WHERE conf AND ok AND not_vi AND death_yn = 'Yes') FROM flags"""

COMPLETENESS_BY_STATE_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT res_state, count(*) AS confirmed,
       count(*) FILTER (WHERE coalesce(""" + VALUE_RULES_SQL + """, false)) AS complete,
       (count(*) FILTER (WHERE coalesce(""" + VALUE_RULES_SQL + """, false)))::DOUBLE / count(*) AS share
FROM current_records
WHERE current_status = 'Laboratory-confirmed case'
GROUP BY res_state"""

COHORT_WEEKLY_CURVE_SQL = "WITH " + COHORT_CTE + """
SELECT CAST(date_trunc('week', CAST(cdc_case_earliest_dt AS DATE)) AS DATE) AS week_start,
       res_state, count(*) AS cases, sum(death_yn)::BIGINT AS deaths,
       sum(death_yn) / count(*)::DOUBLE AS death_rate
FROM cohort GROUP BY ALL"""
