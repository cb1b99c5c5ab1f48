"""Climate and census dimensions, and the enriched modelling table.

Station tables hold long-run monthly normals per weather station, wide by
month.  They are unpivoted once, averaged per state and month (exactly, on the
stored decimals, rounded half to even as published tables are), and pivoted
back to one row per (state, month).  The county census is reduced to one row
per county code, with codes whose copies disagree marked ambiguous.  The
modelling table is the cohort with both lookups attached by left joins, so it
keeps exactly one row per cohort case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.columns import (
    CLIMATE_FEATURES, FLAGS, SUMMARY_EXCLUDED_STATES, decimal_mean_half_even, safe_ratio,
)
from casewise.operators import aggregates as agg
from casewise.operators import enrich as E
from casewise.plans.cohort import COHORT_CTE, cohort_frame
from casewise.session import new_location, write_stage
from casewise.sources.tables import Tables

MODEL_TABLE_COLUMNS = (
    ("case_id", "sex", "age_group", "race_ethnicity_combined") + FLAGS
    + ("avg_temp", "avg_wind", "avg_humidity_A", "avg_humidity_M", "pop_density"))


def station_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in ("station_temperature", "station_wind", "station_humidity")}


# --------------------------------------------------------------------------- climate

def station_monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly normals per station, measure and month (non-null values only)."""
    long = E.station_months_long(station_tables(Tables(spark, tables_dir)))
    return long.select("STATION", "STATE", "measure", "month", "value")


def state_means_frame(t: Tables) -> DataFrame:
    return E.state_month_means(E.station_months_long(station_tables(t), keep_nulls=True))


def state_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean normal across each state's stations per measure and month."""
    return state_means_frame(Tables(spark, tables_dir)).select(
        "STATE", "measure", "month", "mean", "stations")


def climate_summary_frame(t: Tables) -> DataFrame:
    def annual(df: DataFrame, column: str, name: str) -> DataFrame:
        return (df.distinct().groupBy("STATE")
                .agg(decimal_mean_half_even(column, 2).alias(name)))

    hum = t.station_humidity
    humidity = (hum.distinct().groupBy("STATE").agg(
        decimal_mean_half_even("afternoon_annual", 2).alias("humidity_afternoon"),
        decimal_mean_half_even("morning_annual", 2).alias("humidity_morning")))
    out = (humidity
           .join(annual(t.station_temperature, "annual", "temperature"), "STATE", "left")
           .join(annual(t.station_wind, "annual", "wind_speed"), "STATE", "left"))
    return out.filter(~F.col("STATE").isin(*SUMMARY_EXCLUDED_STATES)).select(
        "STATE", "humidity_afternoon", "humidity_morning", "temperature", "wind_speed")


def state_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual humidity, temperature and wind per state with humidity stations."""
    return climate_summary_frame(Tables(spark, tables_dir))


def climate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest, coldest, windiest and calmest states by annual state mean."""
    summary = climate_summary_frame(Tables(spark, tables_dir))
    long = summary.select(F.explode(F.array(
        F.struct(F.lit("temperature").alias("measure"), F.col("STATE"),
                 F.col("temperature").alias("value")),
        F.struct(F.lit("wind_speed").alias("measure"), F.col("STATE"),
                 F.col("wind_speed").alias("value")))).alias("r")).select("r.*")
    long = long.filter(F.col("value").isNotNull())
    hi = Window.partitionBy("measure").orderBy(F.desc("value"), F.asc("STATE"))
    lo = Window.partitionBy("measure").orderBy(F.asc("value"), F.asc("STATE"))
    ranked = long.withColumn("_hi", F.row_number().over(hi)).withColumn(
        "_lo", F.row_number().over(lo))
    top = ranked.filter("_hi = 1").select("measure", F.lit("max").alias("direction"),
                                          "STATE", "value")
    bottom = ranked.filter("_lo = 1").select("measure", F.lit("min").alias("direction"),
                                             "STATE", "value")
    return top.unionByName(bottom)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and months without any value, per state and measure."""
    t = Tables(spark, tables_dir)
    long = E.station_months_long(station_tables(t), keep_nulls=True)
    per_month = long.groupBy("STATE", "measure", "month").agg(
        F.count("value").alias("_vals"))
    months = per_month.groupBy("STATE", "measure").agg(
        F.count_if(F.col("_vals") > 0).alias("_filled"))
    stations = None
    for name, measure, _ in E.STATION_MEASURES:
        s = (getattr(t, name).distinct().groupBy("STATE")
             .agg(F.count(F.lit(1)).alias("stations"))
             .withColumn("measure", F.lit(measure)))
        stations = s if stations is None else stations.unionByName(s)
    states = stations.select("STATE").distinct()
    measures = F.array(*[F.lit(m) for _, m, _ in E.STATION_MEASURES])
    grid = states.select("STATE", F.explode(measures).alias("measure"))
    out = (grid.join(stations, ["STATE", "measure"], "left")
           .join(months, ["STATE", "measure"], "left"))
    return out.select(
        "STATE", "measure",
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"),
        (F.lit(12) - F.coalesce(F.col("_filled"), F.lit(0))).cast("int").alias("empty_months"))


# --------------------------------------------------------------------------- census

def county_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County codes listed more than once, and whether their copies agree."""
    lookup = E.county_lookup(Tables(spark, tables_dir).county_census)
    return lookup.filter(F.col("copies") > 1).select(
        "FIPS", "copies", "distinct_rows", "consistent")


def _populated_counties(t: Tables) -> DataFrame:
    return t.county_census.distinct().filter(F.col("POPULATION") > 0)


def national_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total population over total area of counties with a known positive population."""
    kept = _populated_counties(Tables(spark, tables_dir))
    row = kept.agg(F.count(F.lit(1)).alias("counties"),
                   F.sum("POPULATION").alias("population"),
                   # Summed as decimals: exact, so the same at any partitioning.
                   F.sum(F.col("SQMI").cast("decimal(30,8)")).cast("double").alias("area"))
    return row.select("counties", "population", "area",
                      F.when(F.col("area") != 0, safe_ratio(F.col("population"), F.col("area")))
                      .alias("density"))


def county_density_extremes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k densest and k sparsest populated counties by published density."""
    kept = _populated_counties(Tables(spark, tables_dir)).filter(F.col("POP_SQMI").isNotNull())
    top = agg.top_k(kept, k, [F.desc("POP_SQMI"), F.asc("FIPS"), F.asc("NAME")]).withColumn(
        "direction", F.lit("max"))
    low = agg.top_k(kept, k, [F.asc("POP_SQMI"), F.asc("FIPS"), F.asc("NAME")]).withColumn(
        "direction", F.lit("min"))
    cols = ["direction", "rank", "FIPS", "NAME", "POP_SQMI"]
    return top.select(*cols).unionByName(low.select(*cols))


# --------------------------------------------------------------------------- modelling table

def enriched_cohort(t: Tables) -> DataFrame:
    """Cohort rows with climate means (by state and month) and county lookups.

    Keeps res_state, date_month and county_fips_code plus match markers for
    the miss report; both lookups are one row per key, so the left joins keep
    exactly one row per case."""
    return attach_lookups(cohort_frame(t), t)


def attach_lookups(cohort: DataFrame, t: Tables) -> DataFrame:
    """Left-join climate means and county density onto cohort rows."""
    climate = E.climate_by_state_month(state_means_frame(t)).withColumn("_climate", F.lit(True))
    counties = (E.county_lookup(t.county_census)
                .select(F.col("FIPS"), F.col("consistent").alias("_consistent"),
                        F.col("POP_SQMI").alias("pop_density")))
    climate = E.broadcast_if_small(climate)
    counties = E.broadcast_if_small(counties)
    joined = (cohort
              .join(climate, (cohort.res_state == climate.STATE)
                    & (cohort.date_month == climate.month), "left")
              .join(counties, cohort.county_fips_code == counties.FIPS, "left"))
    return joined.drop("STATE", "month")


def model_table_frame(t: Tables) -> DataFrame:
    return enriched_cohort(t).select(*MODEL_TABLE_COLUMNS)


def miss_reasons(enriched: DataFrame) -> DataFrame:
    """One row per (case, reason) for cases that enrichment cannot complete."""
    first_missing: Column = F.lit(None).cast("string")
    for measure, column in reversed(list(E.CLIMATE_COLUMNS.items())):
        first_missing = F.when(F.col(column).isNull(), F.lit(measure)).otherwise(first_missing)
    county_reason = (F.when(F.col("FIPS").isNull(), F.lit("no_county"))
                     .when(~F.col("_consistent"), F.lit("ambiguous_county"))
                     .when(F.col("pop_density").isNull(), F.lit("null_density")))
    rows = F.array(
        F.struct(F.when(first_missing.isNotNull(), F.lit("no_state_month")).alias("reason"),
                 first_missing.alias("measure")),
        F.struct(county_reason.alias("reason"), F.lit(None).cast("string").alias("measure")))
    return (enriched.select("case_id", F.explode(rows).alias("r"))
            .filter(F.col("r.reason").isNotNull())
            .select("case_id", "r.reason", "r.measure"))


def enrichment_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort cases that lack a climate normal or an unambiguous county density."""
    return miss_reasons(enriched_cohort(Tables(spark, tables_dir)))


def build_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the modelling table and its miss report as stage tables; return the table."""
    t = Tables(spark, tables_dir)
    root = new_location(spark, "model_table")
    enriched = write_stage(enriched_cohort(t), f"{root}/enriched")
    write_stage(miss_reasons(enriched), f"{root}/misses")
    return write_stage(enriched.select(*MODEL_TABLE_COLUMNS), f"{root}/table")


# --------------------------------------------------------------------------- reports on it

def state_month_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per state and case month beside that state-month's climate normals."""
    e = enriched_cohort(Tables(spark, tables_dir))
    return e.groupBy("res_state", "date_month").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("death_yn") == 1).alias("deaths"),
        F.count_if(F.col("hosp_yn") == 1).alias("hospitalised"),
        *[F.max(c).alias(c) for c in CLIMATE_FEATURES],
    ).select("res_state", "date_month", "cases", "deaths", "hospitalised",
             safe_ratio(F.col("deaths"), F.col("cases")).alias("death_rate"),
             "avg_temp", "avg_wind", "avg_humidity_M", "avg_humidity_A")


CLIMATE_BAND_WIDTHS = {"avg_temp": 5.0, "avg_humidity_M": 5.0, "avg_humidity_A": 5.0,
                       "avg_wind": 1.0}


def death_rate_by_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality by band of each climate normal the case was exposed to."""
    m = model_table_frame(Tables(spark, tables_dir))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("measure"),
                 (F.floor(F.col(c) / w) * w).cast("double").alias("band"))
        for c, w in CLIMATE_BAND_WIDTHS.items()])
    long = m.select("death_yn", F.explode(pairs).alias("p")).select("p.measure", "p.band",
                                                                     "death_yn")
    return agg.rates_by_group(long, ["measure", "band"], {"deaths": "death_yn"},
                              {"death_rate": "deaths"})


def death_rate_by_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality by order of magnitude of county population density."""
    m = model_table_frame(Tables(spark, tables_dir))
    d = F.col("pop_density")
    band = F.when(d > 0, F.floor(F.log10(d)).cast("int")).when(d <= 0, F.lit(-99))
    return agg.rates_by_group(m.withColumn("band", band), ["band"], {"deaths": "death_yn"},
                              {"death_rate": "deaths"})


def top_counties(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k counties with most cohort cases, with deaths and census name."""
    t = Tables(spark, tables_dir)
    per_county = cohort_frame(t).groupBy("county_fips_code").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("death_yn") == 1).alias("deaths"))
    top = agg.top_k(per_county, k, [F.desc("cases"), F.asc("county_fips_code")])
    names = E.county_lookup(t.county_census).select("FIPS", "NAME")
    return (top.join(names, top.county_fips_code == names.FIPS, "left")
            .select("rank", "county_fips_code", "NAME", "cases", "deaths"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _mean2_sql(v: str) -> str:
    num = f"sum(round({v} * 100000000)::HUGEINT)"
    den = f"(count({v})::HUGEINT * 1000000)"
    q = f"({num} // {den})"
    r2 = f"(2 * ({num} - {q} * {den}))"
    return (f"CASE WHEN count({v}) = 0 THEN NULL ELSE ({q} + CASE WHEN {r2} > {den} OR "
            f"({r2} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100 END")


def _long_sql(table: str, measure: str, prefix: str) -> str:
    cols = ", ".join(f"{prefix}{m:02d}" for m in range(1, 13))
    return (f"SELECT STATION, STATE, '{measure}' AS measure, "
            f"CAST(right(name, 2) AS INTEGER) AS month, value FROM "
            f"(SELECT DISTINCT * FROM {table}) d "
            f"UNPIVOT INCLUDE NULLS (value FOR name IN ({cols}))")


STATION_LONG_CTE = "station_long AS (\n" + "\nUNION ALL ".join(
    _long_sql(tbl, m, p) for tbl, m, p in E.STATION_MEASURES) + "\n)"

STATE_MEANS_CTE = STATION_LONG_CTE + """,
state_means AS (
  SELECT STATE, measure, month, """ + _mean2_sql("value") + """ AS mean, count(value) AS stations
  FROM station_long GROUP BY STATE, measure, month
)"""

MODEL_TABLE_CTE = COHORT_CTE + ",\n" + STATE_MEANS_CTE + """,
climate AS (
  SELECT STATE, month,
    max(CASE WHEN measure = 'temperature' THEN mean END) AS avg_temp,
    max(CASE WHEN measure = 'wind' THEN mean END) AS avg_wind,
    max(CASE WHEN measure = 'humidity_morning' THEN mean END) AS avg_humidity_M,
    max(CASE WHEN measure = 'humidity_afternoon' THEN mean END) AS avg_humidity_A
  FROM state_means GROUP BY STATE, month
),
county AS (
  SELECT FIPS, count(*) AS distinct_rows,
         CASE WHEN count(*) = 1 THEN max(POP_SQMI) END AS pop_density
  FROM (SELECT DISTINCT * FROM county_census) GROUP BY FIPS
),
enriched AS (
  SELECT c.*, cl.avg_temp, cl.avg_wind, cl.avg_humidity_A, cl.avg_humidity_M,
         co.pop_density, co.FIPS AS matched_fips, co.distinct_rows
  FROM cohort c
  LEFT JOIN climate cl ON cl.STATE = c.res_state AND cl.month = c.date_month
  LEFT JOIN county co ON co.FIPS = c.county_fips_code
),
model_table AS (SELECT """ + ", ".join(MODEL_TABLE_COLUMNS) + """ FROM enriched)"""

STATION_MONTHLY_LONG_SQL = "WITH " + STATION_LONG_CTE + """
SELECT STATION, STATE, measure, month, value FROM station_long WHERE value IS NOT NULL"""

STATE_MONTHLY_MEANS_SQL = "WITH " + STATE_MEANS_CTE + "\nSELECT * FROM state_means"

_ANNUAL_SQL = "(SELECT STATE, {mean} AS {name} FROM (SELECT DISTINCT * FROM {table}) GROUP BY STATE)"

STATE_CLIMATE_SUMMARY_CTE = """summary AS (
  SELECT h.STATE, h.humidity_afternoon, h.humidity_morning, t.temperature, w.wind_speed
  FROM (SELECT STATE, """ + _mean2_sql("afternoon_annual") + """ AS humidity_afternoon,
               """ + _mean2_sql("morning_annual") + """ AS humidity_morning
        FROM (SELECT DISTINCT * FROM station_humidity) GROUP BY STATE) h
  LEFT JOIN """ + _ANNUAL_SQL.format(mean=_mean2_sql("annual"), name="temperature",
                                      table="station_temperature") + """ t ON t.STATE = h.STATE
  LEFT JOIN """ + _ANNUAL_SQL.format(mean=_mean2_sql("annual"), name="wind_speed",
                                      table="station_wind") + """ w ON w.STATE = h.STATE
  WHERE h.STATE NOT IN ('DC', 'NH', 'PC', 'PR', 'HI')
)"""

STATE_CLIMATE_SUMMARY_SQL = "WITH " + STATE_CLIMATE_SUMMARY_CTE + "\nSELECT * FROM summary"

CLIMATE_EXTREMES_SQL = "WITH " + STATE_CLIMATE_SUMMARY_CTE + """,
long AS (
  SELECT 'temperature' AS measure, STATE, temperature AS value FROM summary WHERE temperature IS NOT NULL
  UNION ALL SELECT 'wind_speed', STATE, wind_speed FROM summary WHERE wind_speed IS NOT NULL
)
SELECT measure, 'max' AS direction, STATE, value FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, STATE) AS rn FROM long)
WHERE rn = 1
UNION ALL
SELECT measure, 'min', STATE, value FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value, STATE) AS rn FROM long)
WHERE rn = 1"""

STATION_COVERAGE_SQL = "WITH " + STATION_LONG_CTE + """,
stations AS (
  SELECT STATE, 'temperature' AS measure, count(*) AS n FROM (SELECT DISTINCT * FROM station_temperature) GROUP BY STATE
  UNION ALL SELECT STATE, 'wind', count(*) FROM (SELECT DISTINCT * FROM station_wind) GROUP BY STATE
  UNION ALL SELECT STATE, 'humidity_morning', count(*) FROM (SELECT DISTINCT * FROM station_humidity) GROUP BY STATE
  UNION ALL SELECT STATE, 'humidity_afternoon', count(*) FROM (SELECT DISTINCT * FROM station_humidity) GROUP BY STATE
),
filled AS (
  SELECT STATE, measure, count(DISTINCT month) AS f FROM station_long WHERE value IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT s.STATE, m.measure FROM (SELECT DISTINCT STATE FROM stations) s,
  (VALUES ('temperature'), ('wind'), ('humidity_morning'), ('humidity_afternoon')) m(measure)
)
SELECT g.STATE, g.measure, coalesce(s.n, 0) AS stations, (12 - coalesce(f.f, 0))::INTEGER AS empty_months
FROM grid g LEFT JOIN stations s USING (STATE, measure) LEFT JOIN filled f USING (STATE, measure)"""

COUNTY_KEY_CHECK_SQL = """
SELECT FIPS, copies, distinct_rows, distinct_rows = 1 AS consistent FROM (
  SELECT FIPS, count(*) AS copies,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM county_census d WHERE d.FIPS = c.FIPS)) AS distinct_rows
  FROM county_census c GROUP BY FIPS HAVING count(*) > 1)"""

NATIONAL_DENSITY_SQL = """
SELECT count(*) AS counties, sum(POPULATION)::BIGINT AS population,
       sum(SQMI::DECIMAL(30, 8))::DOUBLE AS area,
       CASE WHEN sum(SQMI) <> 0 THEN sum(POPULATION) / sum(SQMI::DECIMAL(30, 8))::DOUBLE END AS density
FROM (SELECT DISTINCT * FROM county_census) WHERE POPULATION > 0"""

COUNTY_DENSITY_EXTREMES_SQL = """
WITH kept AS (SELECT DISTINCT * FROM county_census WHERE POPULATION > 0 AND POP_SQMI IS NOT NULL)
SELECT 'max' AS direction, (row_number() OVER (ORDER BY POP_SQMI DESC, FIPS, NAME))::INTEGER AS rank,
       FIPS, NAME, POP_SQMI FROM kept QUALIFY rank <= 5
UNION ALL
SELECT 'min', (row_number() OVER (ORDER BY POP_SQMI, FIPS, NAME))::INTEGER, FIPS, NAME, POP_SQMI
FROM kept QUALIFY row_number() OVER (ORDER BY POP_SQMI, FIPS, NAME) <= 5"""

BUILD_MODEL_TABLE_SQL = "WITH " + MODEL_TABLE_CTE + "\nSELECT * FROM model_table"

ENRICHMENT_MISSES_SQL = "WITH " + MODEL_TABLE_CTE + """
SELECT case_id, 'no_state_month' AS reason,
       CASE WHEN avg_temp IS NULL THEN 'temperature' WHEN avg_wind IS NULL THEN 'wind'
            WHEN avg_humidity_M IS NULL THEN 'humidity_morning' ELSE 'humidity_afternoon' END AS measure
FROM enriched
WHERE avg_temp IS NULL OR avg_wind IS NULL OR avg_humidity_M IS NULL OR avg_humidity_A IS NULL
UNION ALL
SELECT case_id, CASE WHEN matched_fips IS NULL THEN 'no_county'
                     WHEN distinct_rows > 1 THEN 'ambiguous_county' ELSE 'null_density' END, NULL
FROM enriched WHERE pop_density IS NULL"""

STATE_MONTH_OUTCOMES_SQL = "WITH " + MODEL_TABLE_CTE + """
SELECT res_state, date_month, count(*) AS cases, sum(death_yn)::BIGINT AS deaths,
       sum(hosp_yn)::BIGINT AS hospitalised,
       sum(death_yn) / count(*)::DOUBLE AS death_rate, max(avg_temp) AS avg_temp, max(avg_wind) AS avg_wind,
       max(avg_humidity_M) AS avg_humidity_M, max(avg_humidity_A) AS avg_humidity_A
FROM enriched GROUP BY res_state, date_month"""

DEATH_RATE_BY_CLIMATE_SQL = "WITH " + MODEL_TABLE_CTE + """,
long AS (
  SELECT 'avg_temp' AS measure, floor(avg_temp / 5) * 5 AS band, death_yn FROM model_table
  UNION ALL SELECT 'avg_humidity_M', floor(avg_humidity_M / 5) * 5, death_yn FROM model_table
  UNION ALL SELECT 'avg_humidity_A', floor(avg_humidity_A / 5) * 5, death_yn FROM model_table
  UNION ALL SELECT 'avg_wind', floor(avg_wind / 1) * 1, death_yn FROM model_table
)
SELECT measure, band::DOUBLE AS band, count(*) AS cases, sum(death_yn)::BIGINT AS deaths,
       sum(death_yn) / count(*)::DOUBLE AS death_rate
FROM long GROUP BY measure, band"""

DEATH_RATE_BY_DENSITY_SQL = "WITH " + MODEL_TABLE_CTE + """
SELECT CASE WHEN pop_density > 0 THEN floor(log10(pop_density))::INTEGER
            WHEN pop_density <= 0 THEN -99 END AS band,
       count(*) AS cases, sum(death_yn)::BIGINT AS deaths, sum(death_yn) / count(*)::DOUBLE AS death_rate
FROM model_table GROUP BY band"""

TOP_COUNTIES_SQL = "WITH " + COHORT_CTE + """,
per AS (SELECT county_fips_code, count(*) AS cases, sum(death_yn)::BIGINT AS deaths FROM cohort GROUP BY 1),
names AS (SELECT FIPS, CASE WHEN count(*) = 1 THEN max(NAME) END AS NAME
          FROM (SELECT DISTINCT * FROM county_census) GROUP BY FIPS)
SELECT (row_number() OVER (ORDER BY cases DESC, county_fips_code))::INTEGER AS rank,
       county_fips_code, n.NAME, cases, deaths
FROM per LEFT JOIN names n ON n.FIPS = per.county_fips_code
ORDER BY cases DESC, county_fips_code LIMIT 20"""
