"""A case table that can be passed on: rare combinations of traits, which could
identify a patient, are made coarser until enough cases share them, or withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.operators.enrich import broadcast_if_small
from casewise.plans.cohort import CURRENT_RECORDS_CTE, confirmed, current_records
from casewise.session import new_location, write_stage
from casewise.sources.tables import Tables

TRAITS = ["case_month", "res_state", "county_fips_code", "age_group", "sex", "race_ethnicity_combined"]
#: Traits given up one after the other.
GIVEN_UP = ["county_fips_code", "race_ethnicity_combined", "res_state"]
#: Cases that share a published combination, at least.
ALIKE = 11


def publishable(combinations: DataFrame, traits: list[str], given_up: list[str], least: int) -> DataFrame:
    """Add ``stage`` to combinations of traits with their number of cases ``n``: how many of
    ``given_up`` have to go, in order, until ``least`` cases are alike among those not
    published before; null where even giving up all is not enough.  Null equals null."""
    staged = combinations.withColumn("stage", F.lit(None).cast("int"))
    for stage in range(len(given_up) + 1):
        kept = [c for c in traits if c not in given_up[:stage]]
        # Combinations, not cases: as many as the levels of the traits given up allow.
        alike = F.sum(F.when(F.col("stage").isNull(), F.col("n"))).over(Window.partitionBy(*kept))
        staged = staged.withColumn("_alike", alike).withColumn(
            "stage", F.when(F.col("stage").isNull() & (F.col("_alike") >= least), stage).otherwise(F.col("stage"))
        ).drop("_alike")
    return staged


def publish_case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases with their traits as far as at least eleven cases share them, and
    their outcomes.  Also writes how many cases each stage published; stage null was withheld."""
    current = current_records(Tables(spark, tables_dir), [
        "current_status", "cdc_case_earliest_dt", "hosp_yn", "death_yn", *TRAITS[1:]])
    cases = current.filter(confirmed(current)).withColumn("case_month", F.substring("cdc_case_earliest_dt", 1, 7))
    stages = publishable(cases.groupBy(*TRAITS).agg(F.count("*").alias("n")), TRAITS, GIVEN_UP, ALIKE).checkpoint()
    write_stage(stages.groupBy("stage").agg(F.sum("n").alias("cases")), new_location(spark, "published-counts"))
    # In a struct, null equals null.
    alike = F.struct(*TRAITS).alias("_traits")
    found = cases.select(alike, "hosp_yn", "death_yn").join(
        broadcast_if_small(stages.filter("stage IS NOT NULL").select(alike, "stage")), "_traits")
    shown = [F.when(F.col("stage") <= GIVEN_UP.index(c), F.col(f"_traits.{c}")).alias(c) if c in GIVEN_UP
             else F.col(f"_traits.{c}") for c in TRAITS]
    return write_stage(found.select(*shown, "hosp_yn", "death_yn"), new_location(spark, "published-cases"))


PUBLISH_CASE_TABLE_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
cases AS (
  SELECT cdc_case_earliest_dt[1:7] AS case_month, res_state, county_fips_code, age_group, sex, race_ethnicity_combined,
         hosp_yn, death_yn
  FROM current_records WHERE current_status = 'Laboratory-confirmed case'),
whole AS (SELECT *, count(*) OVER (
  PARTITION BY case_month, res_state, county_fips_code, age_group, sex, race_ethnicity_combined) AS n FROM cases),
no_county AS (SELECT * REPLACE (NULL AS county_fips_code, count(*) OVER (
  PARTITION BY case_month, res_state, age_group, sex, race_ethnicity_combined) AS n) FROM whole WHERE n < 11),
no_race AS (SELECT * REPLACE (NULL AS race_ethnicity_combined, count(*) OVER (
  PARTITION BY case_month, res_state, age_group, sex) AS n) FROM no_county WHERE n < 11),
no_state AS (SELECT * REPLACE (NULL AS res_state, count(*) OVER (
  PARTITION BY case_month, age_group, sex) AS n) FROM no_race WHERE n < 11)
SELECT * EXCLUDE n FROM (FROM whole UNION ALL FROM no_county UNION ALL FROM no_race UNION ALL FROM no_state) WHERE n >= 11"""
