"""From raw case deliveries to the clean, recoded analysis cohort.

The cohort is every current record (latest delivery per case) that is
laboratory-confirmed and fully recorded: a valid case date, sex Male or
Female, known age group, race/ethnicity and state, a county code that
truncates to an integer, and every yes/no flag exactly 'Yes' or 'No'.  Cases
from the Virgin Islands are left out.  Flags and sex are recoded to 0/1.

Every delivery is judged and recoded where it is read.  The one aggregation that
folds deliveries into current records so carries columns only for those that belong
to the cohort; of the others it needs no more than the time of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.catalogue import Catalogue
from casewise.functions.columns import (
    COHORT_EXCLUDED_STATES, CONFIRMED_STATUS, FLAGS, is_missing, male_female,
    parse_date, truncate_to_int, valid_date, yes_no,
)
from casewise.operators.records import latest_per_key
from casewise.sources.tables import Tables

COHORT_SOURCE_COLUMNS = (
    "current_status", "cdc_case_earliest_dt", "sex", "age_group",
    "race_ethnicity_combined", "res_state", "county_fips_code",
) + FLAGS


def current_records(t: Tables, columns=None) -> DataFrame:
    """Latest delivery per case_id, optionally restricted to some columns."""
    return latest_per_key(t.case_reports, "case_id", "received_at", columns, stored=True)


def confirmed(df: DataFrame) -> Column:
    return F.coalesce(F.col("current_status") == CONFIRMED_STATUS, F.lit(False))


def passes_value_rules() -> Column:
    """Every completeness and value rule of the cohort except the state exclusion."""
    cond = valid_date("cdc_case_earliest_dt")
    cond = cond & F.coalesce(F.col("sex").isin("Male", "Female"), F.lit(False))
    for c in ("age_group", "race_ethnicity_combined", "res_state"):
        cond = cond & ~is_missing(c)
    cond = cond & truncate_to_int("county_fips_code").isNotNull()
    for f in FLAGS:
        cond = cond & F.coalesce(F.col(f).isin("Yes", "No"), F.lit(False))
    return cond


def not_excluded_state() -> Column:
    return ~F.coalesce(F.col("res_state").isin(*COHORT_EXCLUDED_STATES), F.lit(False))


def in_cohort(df: DataFrame) -> Column:
    return confirmed(df) & passes_value_rules() & not_excluded_state()


def recoded_columns() -> list[Column]:
    """The recoded columns of a record that belongs to the cohort."""
    return [
        F.col("cdc_case_earliest_dt"),
        F.month(parse_date("cdc_case_earliest_dt")).alias("date_month"),
        male_female("sex").alias("sex"),
        F.col("age_group"),
        F.col("race_ethnicity_combined"),
        F.col("res_state"),
        truncate_to_int("county_fips_code").alias("county_fips_code"),
        *[yes_no(f).alias(f) for f in FLAGS],
    ]


def recode_cohort(df: DataFrame) -> DataFrame:
    """Project kept current records into the recoded cohort schema."""
    return df.select("case_id", *recoded_columns())


def cohort_from_current(current: DataFrame) -> DataFrame:
    return recode_cohort(current.filter(in_cohort(current)))


def judged(deliveries: DataFrame) -> DataFrame:
    """(case_id, received_at, member): each delivery's recoded cohort columns, null if
    its case does not belong to the cohort while this delivery is the latest."""
    return deliveries.select("case_id", "received_at",
                             F.when(in_cohort(deliveries), F.struct(*recoded_columns())).alias("member"))


def members(latest: DataFrame) -> DataFrame:
    """The cohort, from the latest judged delivery of each case."""
    return latest.filter("member IS NOT NULL").select("case_id", "member.*")


def cohort_frame(t: Tables) -> DataFrame:
    """The cohort as a lazy plan over the raw deliveries."""
    return members(latest_per_key(judged(t.case_reports)))


def build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cohort, built anew if case records have changed."""
    t = Tables(spark, tables_dir)
    return Catalogue(spark, tables_dir).build("cohort", ["case_reports"], lambda: cohort_frame(t))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results over the raw tables.

CURRENT_RECORDS_CTE = """
current_records AS (
  SELECT * FROM case_reports
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC) = 1
)"""

_FLAG_RULES_SQL = "\n    AND ".join(f"{f} IN ('Yes', 'No')" for f in FLAGS)

VALUE_RULES_SQL = f"""(
    regexp_full_match(cdc_case_earliest_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(cdc_case_earliest_dt, '%Y-%m-%d') IS NOT NULL
    AND sex IN ('Male', 'Female')
    AND age_group IS NOT NULL AND age_group NOT IN ('Unknown', 'Missing')
    AND race_ethnicity_combined IS NOT NULL
    AND race_ethnicity_combined NOT IN ('Unknown', 'Missing')
    AND res_state IS NOT NULL AND res_state NOT IN ('Unknown', 'Missing')
    AND NOT isnan(county_fips_code)
    AND try_cast(trunc(county_fips_code) AS INTEGER) IS NOT NULL
    AND {_FLAG_RULES_SQL})"""

_FLAG_CODES_SQL = ",\n    ".join(
    f"CASE {f} WHEN 'Yes' THEN 1 ELSE 0 END AS {f}" for f in FLAGS)

COHORT_CTE = CURRENT_RECORDS_CTE + f""",
cohort AS (
  SELECT
    case_id,
    cdc_case_earliest_dt,
    CAST(month(CAST(cdc_case_earliest_dt AS DATE)) AS INTEGER) AS date_month,
    CASE sex WHEN 'Male' THEN 1 ELSE 0 END AS sex,
    age_group,
    race_ethnicity_combined,
    res_state,
    CAST(trunc(county_fips_code) AS INTEGER) AS county_fips_code,
    {_FLAG_CODES_SQL}
  FROM current_records
  WHERE current_status = 'Laboratory-confirmed case'
    AND {VALUE_RULES_SQL}
    AND res_state <> 'VI'
)"""

BUILD_COHORT_SQL = "WITH " + COHORT_CTE + "\nSELECT * FROM cohort"
