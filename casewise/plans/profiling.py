"""Profiles of the raw feed and of the current confirmed records.

A first look at a case feed asks how much of each case column is missing, of which
kind (null, 'Unknown', 'Missing'), how complete rows are, and whether columns
could be numeric.  These jobs answer that over the whole feed; the 1% sample
variant gives the same quick look at a fraction of the cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import PROFILED_COLUMNS, is_sentinel
from casewise.operators import profile as P
from casewise.operators.clean import numeric_coercion_report
from casewise.operators.records import latest_per_key
from casewise.operators.sampling import draw_place, sample_fraction
from casewise.plans.cohort import CURRENT_RECORDS_CTE, confirmed, current_records
from casewise.session import new_location, write_stage
from casewise.sources.tables import Tables

SAMPLE_SEED = 31
SAMPLE_FRACTION = 0.01


def confirmed_current(t: Tables, columns=None) -> DataFrame:
    """Current records (latest delivery per case) that are laboratory-confirmed."""
    cols = None if columns is None else ["current_status", *columns]
    cur = current_records(t, cols)
    return cur.filter(confirmed(cur))


def known_outcome(df: DataFrame) -> DataFrame:
    """Rows whose death_yn is not a sentinel; null outcomes stay."""
    return df.filter(~is_sentinel("death_yn"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and, per column of the raw feed, its type and filled cells."""
    return P.table_profile(Tables(spark, tables_dir).case_reports)


def missingness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case column, rates of null, 'Unknown' and 'Missing' among confirmed
    current cases with a known (or null) outcome."""
    pop = known_outcome(confirmed_current(Tables(spark, tables_dir), PROFILED_COLUMNS))
    return P.missingness_rates(pop, PROFILED_COLUMNS)


def completeness_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of confirmed current cases with at least k of the 27 case columns filled."""
    pop = confirmed_current(Tables(spark, tables_dir), PROFILED_COLUMNS)
    return P.completeness_curve(pop, PROFILED_COLUMNS)


def missingness_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of missing-value indicators between case columns, per kind."""
    pop = confirmed_current(Tables(spark, tables_dir), PROFILED_COLUMNS)
    return P.missingness_correlation(pop, PROFILED_COLUMNS)


def coerce_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which case columns could be made numeric: all filled cells parse as numbers."""
    t = Tables(spark, tables_dir)
    cols = [c for c in t.case_reports.columns if c not in ("case_id", "received_at")]
    pop = confirmed_current(t)
    return numeric_coercion_report(pop, cols).select("column_name", "numeric", "bad_cells")


def profile_confirmed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the missingness and completeness tables; return both as one long table."""
    t = Tables(spark, tables_dir)
    root = new_location(spark, "profile_confirmed_cases")
    # Both tables read the records, which are folded once.
    pop = write_stage(confirmed_current(t, PROFILED_COLUMNS), f"{root}/records")
    rates = P.missingness_rates(known_outcome(pop), PROFILED_COLUMNS)
    missing_long = rates.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col("column_name").alias("item"),
                     F.col(f"{k}_rate").alias("share")) for k in P.KINDS])).alias("r")
    ).select("r.*")
    curve = P.completeness_curve(pop, PROFILED_COLUMNS).select(
        F.lit("at_least_k").alias("kind"), F.col("k").cast("string").alias("item"), "share")
    missing_tbl = write_stage(missing_long, f"{root}/missingness")
    curve_tbl = write_stage(curve, f"{root}/completeness")
    return missing_tbl.unionByName(curve_tbl)


def sample_cases_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reproducible 1% exploration sample of confirmed current cases."""
    pop = confirmed_current(Tables(spark, tables_dir), [])
    return sample_fraction(pop.select("case_id"), "case_id", SAMPLE_FRACTION, SAMPLE_SEED)


def sampled_missingness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """missingness_profile over the 1% sample only, with the sample size."""
    t = Tables(spark, tables_dir)
    ids = sample_fraction(confirmed_current(t, []).select("case_id"), "case_id", SAMPLE_FRACTION, SAMPLE_SEED)
    # The sample is the first cases in the order of the draw, so deliveries of
    # later ones are left out before the wide columns are shuffled.
    place = draw_place("case_id", SAMPLE_SEED)
    early = t.case_reports.filter(place <= ids.agg(F.max(place)).scalar())
    current = latest_per_key(early, columns=["current_status", *PROFILED_COLUMNS])
    sampled = known_outcome(current.filter(confirmed(current)))
    rates = P.missingness_rates(sampled, PROFILED_COLUMNS, rows_name="sample_rows")
    return rates.select("column_name", "sample_rows", "null_rate", "unknown_rate", "missing_rate")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_COLS = ", ".join(PROFILED_COLUMNS)
_TEXT_COLS = [c for c in PROFILED_COLUMNS if c != "county_fips_code"]

CONFIRMED_CTE = CURRENT_RECORDS_CTE + """,
confirmed AS (SELECT * FROM current_records WHERE current_status = 'Laboratory-confirmed case')"""


def _half_even_sql(num: str, den: str, digits: int = 3) -> str:
    s = 10 ** digits
    n = f"(({num})::HUGEINT * {s})"
    d = f"(({den})::HUGEINT)"
    q = f"({n} // {d})"
    r2 = f"(2 * ({n} - {q} * {d}))"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE ({q} + CASE WHEN {r2} > {d} OR ({r2} = {d} "
            f"AND {q} % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / {s} END")


_KIND_SQL = {
    "null": "{c} IS NULL",
    "unknown": "{c} = 'Unknown'",
    "missing": "{c} = 'Missing'",
}


def _rates_select(source: str) -> str:
    parts = []
    for c in PROFILED_COLUMNS:
        cells = []
        for kind, pred in _KIND_SQL.items():
            if c == "county_fips_code" and kind != "null":
                cnt = "0"
            else:
                cnt = f"count(*) FILTER (WHERE {pred.format(c=c)})"
            cells.append(f"{_half_even_sql(cnt, 'count(*)')} AS {kind}_rate")
        parts.append(f"SELECT '{c}' AS column_name, {', '.join(cells)} FROM {source}")
    return "\nUNION ALL ".join(parts)


MISSINGNESS_PROFILE_SQL = "WITH " + CONFIRMED_CTE + """,
kept AS (SELECT * FROM confirmed WHERE death_yn IS NULL OR death_yn NOT IN ('Unknown', 'Missing'))
""" + _rates_select("kept")


def _filled_sql(c: str) -> str:
    if c == "county_fips_code":
        return f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)"
    return f"(CASE WHEN {c} IS NULL OR {c} IN ('Unknown', 'Missing') THEN 0 ELSE 1 END)"


COMPLETENESS_CURVE_SQL = "WITH " + CONFIRMED_CTE + """,
filled AS (SELECT """ + " + ".join(_filled_sql(c) for c in PROFILED_COLUMNS) + """ AS f FROM confirmed),
ks AS (SELECT range::INTEGER AS k FROM range(0, 28))
SELECT k, (SELECT count(*) FROM filled WHERE f >= k)::DOUBLE
          / nullif((SELECT count(*) FROM filled), 0) AS share
FROM ks"""

TABLE_PROFILE_SQL = """
SELECT (row_number() OVER ())::INTEGER AS position, column_name, data_type, non_null, rows
FROM (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', '{t}', (SELECT count({c}) FROM case_reports))"
    for c, t in [("case_id", "bigint"), ("current_status", "string"), ("cdc_report_dt", "string"),
                 ("onset_dt", "string"), ("pos_spec_dt", "string"),
                 ("cdc_case_earliest_dt", "string"), ("sex", "string"), ("age_group", "string"),
                 ("race_ethnicity_combined", "string"), ("res_state", "string"),
                 ("res_county", "string"), ("county_fips_code", "double")]
    + [(f, "string") for f in PROFILED_COLUMNS[6:]] + [("received_at", "timestamp")]
) + """) v(column_name, data_type, non_null)),
     (SELECT count(*) AS rows FROM case_reports)"""

def _indicator_sql(kind: str, c: str) -> str:
    if kind == "any":
        return f"1 - {_filled_sql(c)}"
    if c == "county_fips_code" and kind != "null":
        return "0"
    return f"CASE WHEN {_KIND_SQL[kind].format(c=c)} THEN 1 ELSE 0 END"


MISSINGNESS_CORRELATION_SQL = "WITH " + CONFIRMED_CTE + """,
numbered AS (SELECT row_number() OVER () AS rid, * FROM confirmed),
ind AS (
""" + "\nUNION ALL ".join(
    f"SELECT rid, '{k}' AS kind, '{c}' AS col, {_indicator_sql(k, c)} AS v FROM numbered"
    for k in ("any", "null", "unknown", "missing") for c in PROFILED_COLUMNS) + """
),
sums AS (SELECT kind, col, sum(v)::DOUBLE AS s FROM ind GROUP BY kind, col),
n AS (SELECT count(*)::DOUBLE AS n FROM confirmed),
pairs AS (
  SELECT a.kind, a.col AS column_a, b.col AS column_b, sum(a.v * b.v)::DOUBLE AS sab
  FROM ind a JOIN ind b ON a.rid = b.rid AND a.kind = b.kind AND a.col < b.col
  GROUP BY a.kind, a.col, b.col
)
SELECT p.kind, p.column_a, p.column_b,
  CASE WHEN n.n * sa.s - sa.s * sa.s > 0 AND n.n * sb.s - sb.s * sb.s > 0
       THEN (n.n * p.sab - sa.s * sb.s) / sqrt((n.n * sa.s - sa.s * sa.s) * (n.n * sb.s - sb.s * sb.s))
  END AS corr
FROM pairs p, n
JOIN sums sa ON sa.kind = p.kind AND sa.col = p.column_a
JOIN sums sb ON sb.kind = p.kind AND sb.col = p.column_b"""

_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _coerce_sql() -> str:
    cols = [("current_status", "string"), ("cdc_report_dt", "string"), ("onset_dt", "string"),
            ("pos_spec_dt", "string"), ("cdc_case_earliest_dt", "string"), ("sex", "string"),
            ("age_group", "string"), ("race_ethnicity_combined", "string"),
            ("res_state", "string"), ("res_county", "string"), ("county_fips_code", "double")]
    cols += [(f, "string") for f in PROFILED_COLUMNS[6:]]
    parts = []
    for c, t in cols:
        if t == "double":
            parts.append(f"SELECT '{c}' AS column_name, true AS numeric, 0::BIGINT AS bad_cells")
        else:
            bad = (f"(SELECT count(*) FROM confirmed WHERE {c} IS NOT NULL AND {c} NOT IN "
                   f"('Unknown', 'Missing') AND NOT regexp_matches(trim({c}), '{_NUM_RE}'))")
            parts.append(f"SELECT '{c}' AS column_name, {bad} = 0 AS numeric, {bad} AS bad_cells")
    return "WITH " + CONFIRMED_CTE + "\n" + "\nUNION ALL ".join(parts)


COERCE_NUMERIC_COLUMNS_SQL = _coerce_sql()

PROFILE_CONFIRMED_CASES_SQL = "WITH " + CONFIRMED_CTE + """,
kept AS (SELECT * FROM confirmed WHERE death_yn IS NULL OR death_yn NOT IN ('Unknown', 'Missing')),
rates AS (""" + _rates_select("kept") + """),
filled AS (SELECT """ + " + ".join(_filled_sql(c) for c in PROFILED_COLUMNS) + """ AS f FROM confirmed)
SELECT 'null' AS kind, column_name AS item, null_rate AS share FROM rates
UNION ALL SELECT 'unknown', column_name, unknown_rate FROM rates
UNION ALL SELECT 'missing', column_name, missing_rate FROM rates
UNION ALL SELECT 'at_least_k', k::VARCHAR,
  (SELECT count(*) FROM filled WHERE f >= k)::DOUBLE / nullif((SELECT count(*) FROM filled), 0)
FROM (SELECT range AS k FROM range(0, 28))"""
