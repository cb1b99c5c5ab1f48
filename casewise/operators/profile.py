"""Profiling operators: column fill counts, missing-value kinds, completeness
and correlation of missingness.

Every operator is a single aggregate over its input, whatever the number of
columns profiled, followed by a reshape of the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions.columns import ratio_half_even, safe_ratio
from casewise.operators.aggregates import unpivot_row
from casewise.operators.clean import missing_indicator

KINDS = ("null", "unknown", "missing")
# Columns whose indicators share one word of a mask.
WORD_BITS = 62


def kind_indicator(df: DataFrame, c: str, kind: str):
    """Indicator of one missing-value kind: 'any', 'null', 'unknown' or 'missing'."""
    x = F.col(c)
    is_text = dict(df.dtypes)[c] == "string"
    if kind == "any":
        return missing_indicator(df, c)
    if kind == "null":
        return x.isNull()
    if not is_text:
        return F.lit(False)
    word = {"unknown": "Unknown", "missing": "Missing"}[kind]
    return F.coalesce(x == word, F.lit(False))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type, non-null count and row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    return unpivot_row(row, [
        ({"position": i + 1, "column_name": c, "data_type": t},
         {"non_null": F.col(f"_n{i}"), "rows": F.col("_rows")})
        for i, (c, t) in enumerate(df.dtypes)])


def missingness_rates(df: DataFrame, cols: Sequence[str], digits: int = 3,
                      rows_name: str | None = None) -> DataFrame:
    """Per column, the share of rows that are null, 'Unknown' and 'Missing',
    rounded half to even from the exact fraction; null rates for no rows.
    ``rows_name`` adds the row count under that name."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        for kind in KINDS:
            aggs.append(F.count_if(kind_indicator(df, c, kind)).alias(f"_{kind}{i}"))
    row = df.agg(*aggs)
    # Unpivot the counts first and round once on the long table, so the
    # rounding expression is not repeated for every column.
    long = unpivot_row(row, [
        ({"column_name": c}, {"_n": F.col("_n"),
                              **{f"_{kind}": F.col(f"_{kind}{i}") for kind in KINDS}})
        for i, c in enumerate(cols)])
    extra = [F.col("_n").alias(rows_name)] if rows_name else []
    return long.select(
        "column_name", *extra,
        *[ratio_half_even(F.col(f"_{kind}"), F.col("_n"), digits).alias(f"{kind}_rate")
          for kind in KINDS])


def completeness_curve(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For k = 0..len(cols), the share of rows with at least k filled cells."""
    filled = sum((F.when(missing_indicator(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    counted = df.select(filled.alias("_f"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col("_f") >= k).alias(f"_k{k}") for k in range(len(cols) + 1)]
    row = counted.agg(*aggs)
    return unpivot_row(row, [
        ({"k": k}, {"share": safe_ratio(F.col(f"_k{k}"), F.col("_n"))})
        for k in range(len(cols) + 1)])


def missingness_correlation(df: DataFrame, cols: Sequence[str],
                            kinds: Sequence[str] = ("any",) + KINDS) -> DataFrame:
    """Pearson correlation of missing-value indicators for every column pair
    (column_a < column_b) and kind; null when either indicator is constant.

    Each row's indicators of one kind form a bit mask over the columns, in as
    many words as they need.  One aggregation counts rows per (kind, mask):
    missingness comes in patterns, so this table is small, and the pair counts
    are expanded from it rather than from the rows.  All counts are exact
    integers, so the correlation is computed from exact sums."""
    names = sorted(cols)
    masks = []
    for k in kinds:
        words = [sum((F.when(kind_indicator(df, c, k), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                      for i, c in enumerate(names[begin:begin + WORD_BITS])), F.lit(0).cast("long"))
                 for begin in range(0, len(names), WORD_BITS)]
        masks.append(F.struct(F.lit(k).alias("kind"), F.array(*words).alias("mask")))
    patterns = (df.select(F.explode(F.array(*masks)).alias("p"))
                .groupBy("p.kind", "p.mask").agg(F.count(F.lit(1)).alias("rows")))
    idx = F.sequence(F.lit(0), F.lit(len(names) - 1))

    def is_set(bit: str) -> Column:
        return F.expr(f"(shiftright(mask[CAST({bit} DIV {WORD_BITS} AS INT)], {bit} % {WORD_BITS}) & 1) = 1")

    singles = (patterns.select("kind", "mask", "rows", F.explode(idx).alias("i"))
               .filter(is_set("i"))
               .groupBy("kind", "i").agg(F.sum("rows").alias("s")))
    pairs = (patterns.select("kind", "mask", "rows", F.explode(idx).alias("i"))
             .filter(is_set("i"))
             .select("kind", "mask", "rows", "i", F.explode(idx).alias("j"))
             .filter((F.col("j") > F.col("i")) & is_set("j"))
             .groupBy("kind", "i", "j").agg(F.sum("rows").alias("sab")))
    totals = patterns.groupBy("kind").agg(F.sum("rows").alias("n"))
    # The pair grid is metadata: one row per kind and column pair.
    grid = df.sparkSession.createDataFrame(
        [(k, a, b, i, j) for k in kinds for i, a in enumerate(names)
         for j, b in enumerate(names) if j > i],
        "kind string, column_a string, column_b string, i int, j int")
    sa = singles.select("kind", F.col("i"), F.col("s").alias("sa"))
    sb = singles.select("kind", F.col("i").alias("j"), F.col("s").alias("sb"))
    out = (grid.join(pairs, ["kind", "i", "j"], "left")
           .join(sa, ["kind", "i"], "left").join(sb, ["kind", "j"], "left")
           .join(totals, "kind", "left"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    a = F.coalesce(F.col("sa"), F.lit(0)).cast("double")
    b = F.coalesce(F.col("sb"), F.lit(0)).cast("double")
    ab = F.coalesce(F.col("sab"), F.lit(0)).cast("double")
    va, vb = n * a - a * a, n * b - b * b
    corr = F.when((va > 0) & (vb > 0), (n * ab - a * b) / F.sqrt(va * vb))
    return out.select("kind", "column_a", "column_b", corr.alias("corr"))


def column_contents(df: DataFrame) -> DataFrame:
    """(column_name, rows, filled, distinct_values): filled cells and different values of
    each column.  Equal values are folded before they are shuffled."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in df.columns])
    values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
