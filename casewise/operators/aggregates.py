"""Aggregations that summarise a table in one pass.

Each operator computes all of its statistics in a single aggregate (partial
aggregation on the map side, one small final aggregate) and only then reshapes
the one-row or few-row result into a long table.  None of them shuffles the
input rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.columns import safe_ratio


def unpivot_row(df: DataFrame, entries: Sequence[tuple[dict, dict]]) -> DataFrame:
    """Turn one aggregated row into many: each entry is (literal fields, column fields).

    ``entries`` lists, per output row, a dict of literal values and a dict of
    expressions over ``df``'s columns; all entries must share the same keys.
    """
    structs = []
    for lits, exprs in entries:
        fields = [F.lit(v).alias(k) for k, v in lits.items()]
        fields += [e.alias(k) for k, e in exprs.items()]
        structs.append(F.struct(*fields))
    names = list(entries[0][0]) + list(entries[0][1])
    return df.select(F.explode(F.array(*structs)).alias("_r")).select(
        *[F.col(f"_r.{n}").alias(n) for n in names])


def flag_prevalence(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Percent of all rows with each 0/1 flag equal to 1, ranked high to low.

    rank breaks ties by flag name; percent is null when the table is empty."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(f) == 1).alias(f"_p{i}") for i, f in enumerate(flags)]
    row = df.agg(*aggs)
    long = unpivot_row(row, [
        ({"flag": f}, {"percent": safe_ratio(F.col(f"_p{i}") * 100, F.col("_n"))})
        for i, f in enumerate(flags)])
    w = Window.orderBy(F.desc_nulls_last("percent"), F.asc("flag"))
    return long.withColumn("rank", F.row_number().over(w))


def outcome_rates(df: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Per 0/1 outcome column: positives, known (0 or 1) and their ratio."""
    aggs = []
    for i, c in enumerate(outcomes):
        aggs += [F.count_if(F.col(c) == 1).alias(f"_p{i}"),
                 F.count_if(F.col(c).isin(0, 1)).alias(f"_k{i}")]
    row = df.agg(*aggs)
    return unpivot_row(row, [
        ({"outcome": c}, {"positives": F.col(f"_p{i}"), "known": F.col(f"_k{i}"),
                          "rate": safe_ratio(F.col(f"_p{i}"), F.col(f"_k{i}"))})
        for i, c in enumerate(outcomes)])


def category_shares(df: DataFrame, columns: Sequence[str],
                    labels: dict[str, Column] | None = None) -> DataFrame:
    """Rows and share of all rows per (column, level) for several columns at once.

    Each row contributes one (column, level) pair per column; the pairs are
    counted in one aggregation and shares are taken within each column.
    ``labels`` may map a column to an expression giving its level text."""
    labels = labels or {}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (labels.get(c, F.col(c).cast("string"))).alias("level"))
        for c in columns])
    counted = (df.select(F.explode(pairs).alias("_p"))
               .groupBy(F.col("_p.column_name").alias("column_name"),
                        F.col("_p.level").alias("level"))
               .agg(F.count(F.lit(1)).alias("cases")))
    w = Window.partitionBy("column_name")
    return counted.withColumn("share", safe_ratio(F.col("cases"), F.sum("cases").over(w)))


def crosstab_counts(df: DataFrame, row: str, col: str, levels: Sequence,
                    names: Sequence[str]) -> DataFrame:
    """Counts by ``row`` with one column per level of ``col``; an empty cell is null.

    Rows whose ``row`` key is null are skipped."""
    aggs = []
    for lvl, name in zip(levels, names):
        n = F.count_if(F.col(col) == F.lit(lvl))
        aggs.append(F.when(n > 0, n).alias(name))
    return df.filter(F.col(row).isNotNull()).groupBy(row).agg(*aggs)


def rates_by_group(df: DataFrame, keys: Sequence[str], positives: dict[str, str],
                   rates: dict[str, str]) -> DataFrame:
    """Per group: cases, counts of each 0/1 column equal to 1, and rates over cases.

    ``positives`` maps an output count name to its 0/1 column; ``rates`` maps a
    rate name to a count name."""
    aggs = [F.count(F.lit(1)).alias("cases")]
    aggs += [F.count_if(F.col(c) == 1).alias(name) for name, c in positives.items()]
    out = df.groupBy(*keys).agg(*aggs)
    for name, count_name in rates.items():
        out = out.withColumn(name, safe_ratio(F.col(count_name), F.col("cases")))
    return out


def rates_by_flag(df: DataFrame, flags: Sequence[str], positives: dict[str, str],
                  rates: dict[str, str]) -> DataFrame:
    """rates_by_group for every (flag, value 0/1) pair, in one pass over ``df``."""
    aggs = []
    for i, f in enumerate(flags):
        for v in (0, 1):
            sel = F.col(f) == v
            aggs.append(F.count_if(sel).alias(f"_c{i}_{v}"))
            for j, c in enumerate(positives.values()):
                aggs.append(F.count_if(sel & (F.col(c) == 1)).alias(f"_p{i}_{v}_{j}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(flags):
        for v in (0, 1):
            exprs = {"cases": F.col(f"_c{i}_{v}")}
            for j, name in enumerate(positives):
                exprs[name] = F.col(f"_p{i}_{v}_{j}")
            entries.append(({"flag": f, "value": v}, exprs))
    out = unpivot_row(row, entries).filter(F.col("cases") > 0)
    for name, count_name in rates.items():
        out = out.withColumn(name, safe_ratio(F.col(count_name), F.col("cases")))
    return out


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    Runs as a bounded top-k (each partition keeps k rows), so only k rows per
    partition move."""
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def ratio_of_sums(df: DataFrame, num: str, den: str, by: Sequence[str] = ()) -> DataFrame:
    """sum(num) / sum(den) (null when the denominator sums to 0), with both sums."""
    out = df.groupBy(*by).agg(F.sum(num).alias(f"sum_{num}"), F.sum(den).alias(f"sum_{den}"))
    return out.withColumn("ratio", safe_ratio(F.col(f"sum_{num}"), F.col(f"sum_{den}")))


def column_total(df: DataFrame, c: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum of a column (0 for no rows), optionally per group."""
    return df.groupBy(*by).agg(F.coalesce(F.sum(c), F.lit(0)).alias(f"total_{c}"))
