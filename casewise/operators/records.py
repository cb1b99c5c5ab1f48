"""Folding repeated deliveries of keyed records into one current row per key.

A case may be delivered many times: exact repeats and later corrections.  The
current record of a key is its latest delivery.  The fold is a single hash
aggregation on the key with ``max_by``, which Spark runs as a partial
(map-side) aggregate followed by a final one: a hot key that holds a large
share of all deliveries is reduced to one row per input partition before the
shuffle, so no task ever receives all of its copies.

A key's only row is its latest one.  In stored tables with wide rows, such rows
skip the aggregation and are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Carried columns from which on reading rows twice costs less than shuffling them all.
WIDE = 16
#: Keys with several rows are marked in the bits of at most so many numbers.
MARKS = 1 << 20


def _alone_and_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key no other row has, and the others.

    Keys share marks by hash, so a few rows that are alone are in the second part."""
    def place(column: str):
        spot = F.pmod(F.xxhash64(column), F.lit(64 * MARKS))
        return F.floor(spot / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))

    number, bit = place(key)
    marks = (df.groupBy(key).count().filter("count > 1").groupBy(number.alias("_number"))
             .agg(F.bit_or(bit).alias("_marks")))
    marked = (number == F.col("_number")) & (F.col("_marks").bitwiseAND(bit) != 0)
    # At most MARKS rows.
    return tuple(df.join(F.broadcast(marks), marked, how) for how in ("left_anti", "left_semi"))


def latest_per_key(df: DataFrame, key: str = "case_id", order: str = "received_at",
                   columns: Sequence[str] | None = None, stored: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that tie on (key, order) must be identical, as the feed promises.
    ``columns`` restricts the carried columns (the key and order column are
    always kept), which keeps the shuffle narrow for jobs that need few fields.
    ``stored`` tells that ``df`` is cheap to read several times, as a stored table is.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    ordered = [c for c in df.columns if c == key or c == order or c in cols]
    alone, rows = _alone_and_repeated(df, key) if stored and len(cols) >= WIDE else (None, df)
    carried = F.struct(*[F.col(c) for c in cols], F.col(order))
    picked = (rows.groupBy(key)
              .agg(F.max_by(carried, F.col(order)).alias("_r")))
    out = picked.select(F.col(key), *[F.col(f"_r.{c}").alias(c) for c in cols],
                        F.col(f"_r.{order}").alias(order)).select(*ordered)
    return out if alone is None else alone.select(*ordered).union(out)


def earliest_per_key(df: DataFrame, key: str = "case_id", order: str = "received_at",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (first delivery)."""
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    carried = F.struct(*[F.col(c) for c in cols], F.col(order))
    picked = df.groupBy(key).agg(F.min_by(carried, F.col(order)).alias("_r"))
    out = picked.select(F.col(key), *[F.col(f"_r.{c}").alias(c) for c in cols],
                        F.col(f"_r.{order}").alias(order))
    ordered = [c for c in df.columns if c == key or c == order or c in cols]
    return out.select(*ordered)
