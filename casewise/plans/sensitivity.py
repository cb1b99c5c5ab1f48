"""Whether the study's results hold beyond its fully recorded cases and across states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.columns import PROFILED_COLUMNS, is_missing, safe_ratio
from casewise.operators.clean import min_filled, missing_indicator, sentinels_to_null
from casewise.plans.cohort import (COHORT_CTE, COHORT_SOURCE_COLUMNS, CURRENT_RECORDS_CTE, cohort_frame, confirmed,
                                   current_records, not_excluded_state, passes_value_rules)
from casewise.sources.tables import Tables

#: Filled cells, of the 27 profiled ones, that a nearly complete case has at least.
NEARLY = 24
COMPARED = ("sex", "age_group", "race_ethnicity_combined", "res_state", "hosp_yn", "death_yn", "case_month")


def near_complete_cases(spark: SparkSession, tables_dir: str, least: int = NEARLY) -> DataFrame:
    """Confirmed cases with at least ``least`` filled cells; what is missing becomes null."""
    current = current_records(Tables(spark, tables_dir), ["current_status", *PROFILED_COLUMNS])
    kept = sentinels_to_null(min_filled(current.filter(confirmed(current)), least, PROFILED_COLUMNS), PROFILED_COLUMNS)
    filled = sum((F.when(missing_indicator(kept, c), 0).otherwise(1) for c in PROFILED_COLUMNS), F.lit(0))
    return kept.select("case_id", filled.alias("filled"), *PROFILED_COLUMNS)


def standardised_death_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality by state as if all states' patients had the cohort's ages and sexes."""
    cells = cohort_frame(Tables(spark, tables_dir)).groupBy("res_state", "age_group", "sex").agg(
        F.count("*").alias("n"), F.sum("death_yn").alias("died")).checkpoint()
    # From here on, a few rows for each state.
    rates = cells.groupBy("age_group", "sex").agg((F.sum("died") / F.sum("n")).alias("rate"))
    states = cells.join(F.broadcast(rates), ["age_group", "sex"]).groupBy("res_state").agg(
        F.sum("n").alias("cases"), F.sum("died").alias("deaths"), F.sum(F.col("n") * F.col("rate")).alias("expected_deaths"))
    everywhere = Window.partitionBy(F.lit(0))
    ratio = F.when(F.col("expected_deaths") != 0, F.col("deaths") / F.col("expected_deaths"))
    return states.select(
        "res_state", "cases", "deaths", (F.col("deaths") / F.col("cases")).alias("crude_rate"), "expected_deaths",
        ratio.alias("ratio"),
        (ratio * F.sum("deaths").over(everywhere) / F.sum("cases").over(everywhere)).alias("standardised_rate"))


def cohort_representativeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each level among fully recorded cases against its share among all confirmed ones."""
    current = current_records(Tables(spark, tables_dir), COHORT_SOURCE_COLUMNS)
    cases = current.filter(confirmed(current)).withColumn("case_month", F.substring("cdc_case_earliest_dt", 1, 7))
    levels = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("level")) for c in COMPARED])
    counts = (cases.select((passes_value_rules() & not_excluded_state()).alias("kept"), F.inline(levels))
              .filter(~is_missing("level")).groupBy("variable", "level")
              .agg(F.count("*").alias("confirmed"), F.count_if("kept").alias("cohort")))
    # One row for each level.
    own = Window.partitionBy("variable")
    shares = counts.withColumns({"confirmed_share": F.col("confirmed") / F.sum("confirmed").over(own),
                                 "cohort_share": safe_ratio(F.col("cohort"), F.sum("cohort").over(own))})
    return shares.withColumn("representation", F.col("cohort_share") / F.col("confirmed_share"))


_CONFIRMED = "current_records WHERE current_status = 'Laboratory-confirmed case'"
_CELLS = {c: c if c == "county_fips_code" else f"CASE WHEN {c} NOT IN ('Unknown', 'Missing') THEN {c} END"
          for c in PROFILED_COLUMNS}

NEAR_COMPLETE_CASES_SQL = "WITH " + CURRENT_RECORDS_CTE + f""",
cells AS (SELECT case_id, {", ".join(f"{cell} AS {c}" for c, cell in _CELLS.items())} FROM {_CONFIRMED})
SELECT case_id, ({" + ".join(f"({c} IS NOT NULL)::INTEGER" for c in PROFILED_COLUMNS)}) AS filled,
  {", ".join(PROFILED_COLUMNS)} FROM cells WHERE filled >= {NEARLY}"""

STANDARDISED_DEATH_RATES_SQL = "WITH " + COHORT_CTE + """,
rated AS (SELECT *, avg(death_yn) OVER (PARTITION BY age_group, sex) AS rate, avg(death_yn) OVER () AS overall FROM cohort),
states AS (SELECT res_state, count(*) AS cases, sum(death_yn)::BIGINT AS deaths, sum(rate) AS expected_deaths,
                  any_value(overall) AS overall FROM rated GROUP BY res_state)
SELECT res_state, cases, deaths, deaths / cases::DOUBLE AS crude_rate, expected_deaths,
       CASE WHEN expected_deaths <> 0 THEN deaths / expected_deaths END AS ratio,
       CASE WHEN expected_deaths <> 0 THEN deaths / expected_deaths * overall END AS standardised_rate
FROM states"""

COHORT_REPRESENTATIVENESS_SQL = "WITH " + COHORT_CTE + """,
levels AS (""" + " UNION ALL ".join(
    f"SELECT case_id, '{c}' AS variable, "
    + ("substr(cdc_case_earliest_dt, 1, 7)" if c == "case_month" else c) + f" AS level FROM {_CONFIRMED}"
    for c in COMPARED) + """),
counts AS (
  SELECT variable, level, count(*) AS confirmed, count(k.case_id) AS cohort
  FROM levels l LEFT JOIN cohort k ON k.case_id = l.case_id
  WHERE level NOT IN ('Unknown', 'Missing') GROUP BY variable, level)
SELECT *, confirmed / sum(confirmed) OVER w AS confirmed_share, cohort / nullif(sum(cohort) OVER w, 0) AS cohort_share,
       (cohort / nullif(sum(cohort) OVER w, 0)) / (confirmed / sum(confirmed) OVER w) AS representation
FROM counts WINDOW w AS (PARTITION BY variable)"""
