"""Shared test utilities: DuckDB views over the input tables and result comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("case_reports", "county_census", "station_temperature", "station_wind",
          "station_humidity", "booster_nodes")


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=12):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql, digits=12):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same(spark_df, con, sql, digits=12):
    got = rows_of(spark_df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n spark: {a}\n sql:   {b}"
