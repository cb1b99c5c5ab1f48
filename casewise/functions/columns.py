"""Vocabularies of the case feed and the scalar expressions built on them.

Every expression here is a plain ``pyspark.sql.functions`` composition, so it
stays inside whole-stage code generation and is evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two sentinel strings a respondent or a form leaves in a field; compared
# whole-cell and case-sensitively.
SENTINELS = ("Unknown", "Missing")

CONFIRMED_STATUS = "Laboratory-confirmed case"
PROBABLE_STATUS = "Probable Case"
CASE_STATUSES = (CONFIRMED_STATUS, PROBABLE_STATUS)

# The 21 yes/no flags in table order; death_yn is the outcome label.
FLAGS = (
    "hosp_yn", "icu_yn", "death_yn", "hc_work_yn", "pna_yn", "abxchest_yn",
    "acuterespdistress_yn", "mechvent_yn", "fever_yn", "sfever_yn", "chills_yn",
    "myalgia_yn", "runnose_yn", "sthroat_yn", "cough_yn", "sob_yn",
    "nauseavomit_yn", "headache_yn", "abdom_yn", "diarrhea_yn", "medcond_yn",
)
LABEL = "death_yn"
PREDICTOR_FLAGS = tuple(f for f in FLAGS if f != LABEL)

# Twelve symptoms and the underlying-condition flag, as reported in prevalence tables.
PREVALENCE_FLAGS = (
    "fever_yn", "sfever_yn", "chills_yn", "myalgia_yn", "runnose_yn", "sthroat_yn",
    "cough_yn", "sob_yn", "nauseavomit_yn", "headache_yn", "abdom_yn",
    "diarrhea_yn", "medcond_yn",
)

# The 27 case columns that completeness and missingness are judged on.
PROFILED_COLUMNS = (
    "cdc_case_earliest_dt", "sex", "age_group", "race_ethnicity_combined",
    "res_state", "county_fips_code",
) + FLAGS

# Case states left out of the cohort, and states left out of the annual climate summary.
COHORT_EXCLUDED_STATES = ("VI",)
SUMMARY_EXCLUDED_STATES = ("DC", "NH", "PC", "PR", "HI")

CLIMATE_FEATURES = ("avg_temp", "avg_wind", "avg_humidity_A", "avg_humidity_M")
NUMERIC_FEATURES = ("sex",) + PREDICTOR_FLAGS + CLIMATE_FEATURES + ("pop_density",)
ONE_HOT_COLUMNS = ("race_ethnicity_combined", "age_group")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column) -> Column:
    """True when the cell is exactly one of the sentinels (never null)."""
    return F.coalesce(col(c).isin(*SENTINELS), F.lit(False))


def is_missing(c: str | Column) -> Column:
    """True for null or a sentinel: the merged missing-value indicator."""
    x = col(c)
    return x.isNull() | is_sentinel(x)


def is_filled(c: str | Column) -> Column:
    return ~is_missing(c)


def valid_date(c: str | Column) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd (never null)."""
    x = col(c)
    return F.coalesce(
        x.rlike(DATE_PATTERN) & F.try_to_date(x, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def parse_date(c: str | Column) -> Column:
    """DateType of a yyyy-MM-dd text, null when it is not a valid date."""
    x = col(c)
    return F.when(valid_date(x), F.try_to_date(x, "yyyy-MM-dd"))


def truncate_to_int(c: str | Column) -> Column:
    """Integer part of a double key such as 57001.0; null for NaN, infinities and
    values outside the int range."""
    x = col(c)
    return F.when(~F.isnan(x), x.try_cast("int"))


def yes_no(c: str | Column) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', else null."""
    x = col(c)
    return F.when(x == "Yes", F.lit(1)).when(x == "No", F.lit(0))


def male_female(c: str | Column) -> Column:
    """1 for exactly 'Male', 0 for exactly 'Female', else null."""
    x = col(c)
    return F.when(x == "Male", F.lit(1)).when(x == "Female", F.lit(0))


def epoch_day(ts: str | Column) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(epoch_day(ts))


def lag_days(date_text: str | Column, ts: str | Column) -> Column:
    """Whole days, rounded down, from a yyyy-MM-dd date (midnight UTC) to a timestamp."""
    day0 = F.unix_date(parse_date(date_text)).cast("long")
    micros = F.unix_micros(col(ts)) - day0 * F.lit(86_400_000_000)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def ratio_half_even(num: str | Column, den: str | Column, digits: int) -> Column:
    """num / den rounded half to even at ``digits`` decimals, decided exactly in
    integer arithmetic; null when den is 0 or null."""
    scale = 10 ** digits
    n = col(num).cast("long") * F.lit(scale)
    d = col(den).cast("long")
    q0 = F.floor(n / d).cast("long")
    # Correct the floating-point quotient by one step either way, so q is exact.
    q = (q0 - F.when(n - q0 * d < 0, F.lit(1)).otherwise(F.lit(0))
         + F.when(n - q0 * d >= d, F.lit(1)).otherwise(F.lit(0)))
    r2 = (n - q * d) * 2
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))


def decimal_mean_half_even(c: str | Column, digits: int = 2) -> Column:
    """Aggregate: mean of the stored decimal values (exact), rounded half to even.

    Doubles are cast to decimals through their shortest text form, so 1.015 is
    averaged as 1.015 and not as its binary neighbour."""
    exact = F.avg(col(c).cast("decimal(24,8)"))
    return F.bround(exact, digits).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0 (precision/recall/F1 convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def seeded_hash(key: str | Column, seed: int, draw: str) -> Column:
    """A 64-bit pseudo-random value that depends only on the key, the seed and the
    name of the draw, so that draws with one seed are independent."""
    return F.xxhash64(F.lit(seed).cast("int"), F.lit(draw), col(key))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson correlation of x and y over rows where both are set;
    null (not an error) when either is constant or there are no rows."""
    both = col(x).isNotNull() & col(y).isNotNull()
    a, b = F.when(both, col(x)), F.when(both, col(y))
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
