"""Enrichment: climate normals by state and month, density by county.

Dimension tables are reduced to one row per lookup key before any join
(aggregate before join), so a lookup can never repeat or drop a case row.
They are broadcast only after a count shows they are within a fixed row
bound; beyond it the join falls back to a shuffle join, where adaptive
execution can still split a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.columns import decimal_mean_half_even

# Largest estimated size (bytes) of a lookup table that is broadcast to a
# join.  The estimate comes from the optimizer's statistics (file sizes of the
# scans below it, never smaller than the real output for these plans), so the
# check costs no extra job.  Above it the join stays a shuffle join.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``max_bytes``.

    Where the estimate cannot be read (a session without the JVM handle), no
    hint is given and Spark's own size threshold decides."""
    try:
        size = estimated_bytes(df)
    except AttributeError:
        return df
    if size <= max_bytes:
        return F.broadcast(df)
    return df


# Station tables: (table, measure, column prefix before the two-digit month).
STATION_MEASURES = (
    ("station_temperature", "temperature", "m"),
    ("station_wind", "wind", "m"),
    ("station_humidity", "humidity_morning", "morning_m"),
    ("station_humidity", "humidity_afternoon", "afternoon_m"),
)


def unpivot_months(stations: DataFrame, measure: str, prefix: str,
                   keys: Sequence[str] = ("STATION", "STATE")) -> DataFrame:
    """Wide monthly columns <prefix>01..<prefix>12 to rows (keys, measure, month, value).

    Exact repeated station rows count once; null values are kept."""
    distinct = stations.distinct()
    cells = F.array(*[F.struct(F.lit(m).alias("month"),
                               F.col(f"{prefix}{m:02d}").cast("double").alias("value"))
                      for m in range(1, 13)])
    return (distinct
            .select(*keys, F.lit(measure).alias("measure"), F.explode(cells).alias("_c"))
            .select(*keys, "measure", "_c.month", "_c.value"))


def station_months_long(tables: dict[str, DataFrame], keep_nulls: bool = False) -> DataFrame:
    """All station tables as one long table of monthly normals."""
    parts = [unpivot_months(tables[name], measure, prefix)
             for name, measure, prefix in STATION_MEASURES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if keep_nulls else out.filter(F.col("value").isNotNull())


def state_month_means(long_with_nulls: DataFrame, digits: int = 2) -> DataFrame:
    """Per STATE, measure and month: the exact mean of non-null station values,
    rounded half to even, and the number of stations contributing."""
    return (long_with_nulls.groupBy("STATE", "measure", "month")
            .agg(decimal_mean_half_even("value", digits).alias("mean"),
                 F.count("value").alias("stations")))


CLIMATE_COLUMNS = {
    "temperature": "avg_temp",
    "wind": "avg_wind",
    "humidity_morning": "avg_humidity_M",
    "humidity_afternoon": "avg_humidity_A",
}


def climate_by_state_month(means: DataFrame) -> DataFrame:
    """One row per (STATE, month) with one mean column per measure."""
    aggs = [F.max(F.when(F.col("measure") == m, F.col("mean"))).alias(c)
            for m, c in CLIMATE_COLUMNS.items()]
    return means.groupBy("STATE", "month").agg(*aggs)


def county_lookup(census: DataFrame, key: str = "FIPS") -> DataFrame:
    """One row per county code: copies, distinct rows, and the row's values
    when all copies agree (null when they disagree)."""
    distinct = census.distinct()
    value_cols = [c for c in census.columns if c != key]
    rows = F.struct(*[F.col(c) for c in value_cols])
    per_key = distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(rows).alias("_row"))
    copies = census.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    out = per_key.join(copies, key)
    consistent = F.col("distinct_rows") == 1
    return out.select(key, "copies", "distinct_rows", consistent.alias("consistent"),
                      *[F.when(consistent, F.col(f"_row.{c}")).alias(c) for c in value_cols])
