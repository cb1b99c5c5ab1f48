"""Cleaning operators: sentinels, completeness, recoding and numeric coercion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.functions.columns import SENTINELS, is_sentinel


def string_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    names = cols or df.columns
    types = dict(df.dtypes)
    return [c for c in names if types[c] == "string"]


def missing_indicator(df: DataFrame, c: str) -> Column:
    """Null, or a sentinel for text columns: the merged missing-value test."""
    x = F.col(c)
    if dict(df.dtypes)[c] == "string":
        return x.isNull() | is_sentinel(x)
    return x.isNull()


def sentinels_to_null(df: DataFrame, cols: Sequence[str] | None = None,
                      sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Replace whole-cell sentinel strings by null in the given text columns."""
    targets = set(string_columns(df, cols))
    return df.select(*[
        F.when(~F.coalesce(F.col(c).isin(*sentinels), F.lit(False)), F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns])


def filter_known(df: DataFrame, c: str, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Drop rows whose value is a sentinel; null values stay (null-safe test)."""
    return df.filter(~is_sentinel(c) if sentinels == SENTINELS
                     else ~F.coalesce(F.col(c).isin(*sentinels), F.lit(False)))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where none of ``cols`` is null or a sentinel."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing_indicator(df, c)
    return df.filter(cond)


def min_filled(df: DataFrame, k: int, cols: Sequence[str]) -> DataFrame:
    """Keep rows with at least k filled cells among ``cols``."""
    filled = sum((F.when(missing_indicator(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    return df.filter(filled >= k)


def recode(df: DataFrame, mapping: Mapping[str, int], cols: Sequence[str]) -> DataFrame:
    """Map text values to integers in ``cols``; values outside the mapping become null."""
    targets = set(cols)

    def code(c):
        expr = None
        for text, value in mapping.items():
            expr = (F.when(F.col(c) == text, F.lit(value)) if expr is None
                    else expr.when(F.col(c) == text, F.lit(value)))
        return expr.alias(c)

    return df.select(*[code(c) if c in targets else F.col(c) for c in df.columns])


WHITE_SPACE = " \t\n\r\f\v"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_coercion_report(df: DataFrame, cols: Sequence[str] | None = None,
                            sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Per column, whether every filled cell parses as a number.

    One aggregate pass counts, for every text column, the filled cells (not
    null, not a sentinel) that fail the decimal-number pattern after trimming.
    Columns that are numeric already report (True, 0).
    """
    names = list(cols or df.columns)
    types = dict(df.dtypes)
    numeric_types = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    texts = [c for c in names if types[c] == "string"]
    if texts:
        aggs = []
        for i, c in enumerate(texts):
            x = F.col(c)
            filled = x.isNotNull() & ~F.coalesce(x.isin(*sentinels), F.lit(False))
            fails = filled & ~F.coalesce(F.btrim(x, F.lit(WHITE_SPACE)).rlike(NUMBER_PATTERN), F.lit(False))
            aggs.append(F.count_if(fails).alias(f"b{i}"))
        counts = df.agg(*aggs)
    else:
        counts = df.sparkSession.range(1).select(F.lit(0).alias("_"))
    rows = []
    for pos, c in enumerate(names):
        if c in texts:
            bad_col = F.col(f"b{texts.index(c)}")
        elif types[c] in numeric_types or types[c].startswith("decimal"):
            bad_col = F.lit(0).cast("long")
        else:
            bad_col = None  # dates, timestamps and others are not numbers
        if bad_col is None:
            rows.append(F.struct(F.lit(pos).alias("pos"), F.lit(c).alias("column_name"),
                                 F.lit(False).alias("numeric"),
                                 F.lit(None).cast("long").alias("bad_cells")))
        else:
            rows.append(F.struct(F.lit(pos).alias("pos"), F.lit(c).alias("column_name"),
                                 (bad_col == 0).alias("numeric"),
                                 bad_col.cast("long").alias("bad_cells")))
    return (counts.select(F.explode(F.array(*rows)).alias("r"))
            .select("r.pos", "r.column_name", "r.numeric", "r.bad_cells"))


def coerce_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast to double every text column whose filled cells all parse as numbers;
    leave the others unchanged.  One aggregate decides, one projection casts."""
    report = numeric_coercion_report(df, cols).filter("numeric").select("column_name")
    to_cast = {r.column_name for r in report.collect()} & set(string_columns(df, cols))
    return df.select(*[
        F.when(~F.coalesce(F.col(c).isin(*SENTINELS), F.lit(False)),
               F.btrim(F.col(c), F.lit(WHITE_SPACE)).try_cast(T.DoubleType())).alias(c)
        if c in to_cast else F.col(c)
        for c in df.columns])


def exclude_values(df: DataFrame, c: str, values: Sequence) -> DataFrame:
    """Drop rows whose ``c`` is one of ``values``; null values stay (null-safe)."""
    return df.filter(~F.coalesce(F.col(c).isin(*values), F.lit(False)))
