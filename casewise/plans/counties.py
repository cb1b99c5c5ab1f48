"""Confirmed cases by county: recent incidence, and counties found by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import SENTINELS, parse_date, truncate_to_int, valid_date
from casewise.operators.enrich import broadcast_if_small
from casewise.plans.cohort import CURRENT_RECORDS_CTE, confirmed, current_records
from casewise.sources.tables import Tables


def rolling_counts(daily: DataFrame, key: str, day: str, days: int, last) -> DataFrame:
    """(key, day, new_cases, cases): each day's ``n`` and the sum of the ``days`` up to
    it, for every day that has any in them, ``last`` at the latest.

    Each day's count is added to the days that still see it, so days without cases
    appear and no window has to hold a key's whole history.
    """
    seen = F.explode(F.sequence(F.lit(0), F.least(F.lit(days - 1), F.datediff(F.lit(last), F.col(day)))))
    return (daily.select(key, day, "n", seen.alias("ago")).groupBy(key, F.date_add(day, F.col("ago")).alias(day))
            .agg(F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("n"))), F.lit(0)).alias("new_cases"),
                 F.sum("n").alias("cases")))


def county_incidence_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases of the last seven days per 100,000 residents, for each county and day."""
    t = Tables(spark, tables_dir)
    current = current_records(t, ["current_status", "cdc_case_earliest_dt", "county_fips_code"])
    daily = (current.filter(confirmed(current) & valid_date("cdc_case_earliest_dt"))
             .select(truncate_to_int("county_fips_code").alias("fips"), parse_date("cdc_case_earliest_dt").alias("day"))
             .filter("fips IS NOT NULL").groupBy("fips", "day").agg(F.count("*").alias("n")).checkpoint())
    counts = rolling_counts(daily, "fips", "day", 7, daily.agg(F.max("day")).first()[0])
    known = (F.min("POPULATION") == F.max("POPULATION")) & (F.count("POPULATION") == F.count("*")) & (F.min("POPULATION") > 0)
    population = t.county_census.groupBy(F.col("FIPS").alias("fips")).agg(
        F.when(known, F.min("POPULATION")).alias("population"))
    return counts.join(broadcast_if_small(population), "fips", "left").select(
        "fips", "day", "new_cases", F.col("cases").alias("cases_7d"), "population",
        (100000 * F.col("cases") / F.col("population")).alias("incidence_7d"))


def _plain_name(name: str) -> Column:
    """A name in lower case without outer white space; null where it names nothing."""
    plain = F.lower(F.btrim(F.col(name), F.lit(" \t\n\r")))
    return F.when(~plain.isin(*[s.lower() for s in SENTINELS]), plain)


def recover_county_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties of confirmed cases without a known code, found by county and state name."""
    t = Tables(spark, tables_dir)
    current = current_records(t, ["current_status", "res_state", "res_county", "county_fips_code"])
    codes = t.county_census.select(F.col("FIPS").alias("_code")).distinct()
    lost = current.filter(confirmed(current)).withColumn("_code", truncate_to_int("county_fips_code")).join(
        broadcast_if_small(codes), "_code", "left_anti")
    named = t.county_census.groupBy(_plain_name("NAME").alias("_county"), _plain_name("STATE_ABBR").alias("_state")).agg(
        F.count_distinct("FIPS").alias("candidates"), F.min("FIPS").alias("_fips"))
    found = lost.withColumns({"_county": _plain_name("res_county"), "_state": _plain_name("res_state")}).join(
        broadcast_if_small(named), ["_county", "_state"], "left")
    return found.select("case_id", "res_state", "res_county", "county_fips_code",
                        F.coalesce("candidates", F.lit(0)).alias("candidates"),
                        F.when(F.col("candidates") == 1, F.col("_fips")).alias("recovered_fips"))


COUNTY_INCIDENCE_7DAY_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
daily AS (
  SELECT try_cast(trunc(county_fips_code) AS INTEGER) AS fips, try_strptime(cdc_case_earliest_dt, '%Y-%m-%d')::DATE AS day,
         count(*) AS n
  FROM current_records WHERE current_status = 'Laboratory-confirmed case' AND NOT isnan(county_fips_code)
    AND regexp_full_match(cdc_case_earliest_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY ALL HAVING fips IS NOT NULL AND day IS NOT NULL),
calendar AS (
  SELECT f.fips, d.day::DATE AS day FROM (SELECT DISTINCT fips FROM daily) f,
    (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM daily) d),
sums AS (
  SELECT c.fips, c.day, coalesce(n, 0) AS new_cases,
         sum(coalesce(n, 0)) OVER (PARTITION BY c.fips ORDER BY c.day ROWS 6 PRECEDING)::BIGINT AS cases_7d
  FROM calendar c LEFT JOIN daily USING (fips, day)),
people AS (
  SELECT FIPS AS fips, CASE WHEN count(DISTINCT coalesce(POPULATION, -1)) = 1 AND min(POPULATION) > 0
                            THEN min(POPULATION) END AS population
  FROM county_census GROUP BY FIPS)
SELECT fips, day, new_cases, cases_7d, population, 100000 * cases_7d / population::DOUBLE AS incidence_7d
FROM sums LEFT JOIN people USING (fips) WHERE cases_7d > 0"""

RECOVER_COUNTY_CODES_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
lost AS (
  SELECT * FROM current_records WHERE current_status = 'Laboratory-confirmed case' AND NOT EXISTS (
    SELECT 1 FROM county_census WHERE FIPS = try_cast(trunc(county_fips_code) AS INTEGER)))
SELECT case_id, res_state, res_county, county_fips_code, count(DISTINCT FIPS) AS candidates,
       CASE WHEN count(DISTINCT FIPS) = 1 THEN min(FIPS) END AS recovered_fips
FROM lost LEFT JOIN county_census ON lower(trim(NAME, E' \\t\\n\\r')) = lower(trim(res_county, E' \\t\\n\\r'))
  AND lower(trim(STATE_ABBR, E' \\t\\n\\r')) = lower(trim(res_state, E' \\t\\n\\r'))
  AND lower(trim(NAME, E' \\t\\n\\r')) NOT IN ('unknown', 'missing')
GROUP BY case_id, res_state, res_county, county_fips_code"""
