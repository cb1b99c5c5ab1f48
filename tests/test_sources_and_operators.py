"""Unit checks of readers and small operators on rows built here."""

import os
import tempfile

from pyspark.sql import functions as F

from casewise.functions.columns import ratio_half_even, truncate_to_int
from casewise.operators import aggregates as A
from casewise.operators import clean as C
from casewise.operators import profile as P
from casewise.operators import records
from casewise.sources import delimited as D


def test_na_tokens_become_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "cells.csv")
    with open(path, "w") as f:
        f.write("id,v\n1,NA\n2,NaN\n3,\n4,Unknown\n5,\"Hispanic/Latino, x\"\n")
    df = D.read_delimited(spark, path).orderBy("id")
    assert [r.v for r in df.collect()] == [None, None, None, "Unknown", "Hispanic/Latino, x"]


def test_station_headers():
    assert D.station_column_name("1.00") == "m01"
    assert D.station_column_name("10.00") == "m10"
    assert D.station_column_name("ANN") == "annual"
    assert D.station_column_name("1-M") == "morning_m01"
    assert D.station_column_name("12-A") == "afternoon_m12"
    assert D.station_column_name("ANNUAL-A") == "afternoon_annual"
    assert D.station_column_name("STATE") is None


def test_read_station_normals(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "temp.csv")
    with open(path, "w") as f:
        f.write("STATE;1.00;10.00;ANN\nOH;30.5;NA;52.25\n")
    row = D.read_station_normals(spark, path, keys=["STATE"]).head()
    assert row.asDict() == {"STATE": "OH", "m01": 30.5, "m10": None, "annual": 52.25}


def test_csv_round_trip_null_and_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, None, 0.1), (2, "", 1e-300), (3, "a, b/c", None)],
                               "id int, s string, x double")
    D.write_delimited(df, os.path.join(folder, "out"))
    back = D.read_written(spark, os.path.join(folder, "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_known_outcome_keeps_null(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("Unknown",), ("Missing",), (None,)], "d string")
    assert sorted((r.d or "") for r in C.filter_known(df, "d").collect()) == ["", "No", "Yes"]


def test_missingness_rates_by_kind(spark):
    df = spark.createDataFrame([("Yes",), ("Unknown",), ("Unknown",), ("Missing",), (None,)],
                               "c string")
    r = P.missingness_rates(df, ["c"]).head()
    assert (r.null_rate, r.unknown_rate, r.missing_rate) == (0.2, 0.4, 0.2)


def test_completeness_curve_small(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", "b", None), ("a", None, "Missing"),
                                (None, None, None)], "x string, y string, z string")
    got = {r.k: r.share for r in P.completeness_curve(df, ["x", "y", "z"]).collect()}
    assert got == {0: 1.0, 1: 0.75, 2: 0.5, 3: 0.25}


def test_coercion_decides_per_column(spark):
    df = spark.createDataFrame([("1", "1"), ("2.5", "x"), (None, "3")], "a string, b string")
    out = C.coerce_numeric(df)
    assert dict(out.dtypes) == {"a": "double", "b": "string"}


def test_truncate_and_half_even(spark):
    df = spark.createDataFrame([(1001.0, 1, 8), (57001.9, 1, 2000), (float("nan"), 5, 2000)],
                               "x double, n long, d long")
    rows = df.select(truncate_to_int("x").alias("t"),
                     ratio_half_even(F.col("n"), F.col("d"), 3).alias("r")).collect()
    assert [r.t for r in rows] == [1001, 57001, None]
    assert [r.r for r in rows] == [0.125, 0.0, 0.002]


def test_crosstab_null_for_empty_cells(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1)], "r string, s int")
    got = {r.r: (r.female, r.male) for r in
           A.crosstab_counts(df, "r", "s", [0, 1], ["female", "male"]).collect()}
    assert got == {"a": (2, None), "b": (None, 1)}


def test_exclude_values_is_null_safe(spark):
    df = spark.createDataFrame([("VI",), ("CA",), (None,)], "s string")
    assert sorted((r.s or "") for r in C.exclude_values(df, "s", ["VI"]).collect()) == ["", "CA"]


def test_latest_per_key_with_hot_key(spark):
    from casewise.operators.records import earliest_per_key, latest_per_key
    # One key holds most rows, with repeated identical deliveries at the last time.
    rows = [(1, i, f"v{i}") for i in range(2000)] + [(1, 2000, "last"), (1, 2000, "last")]
    rows += [(2, 5, "a"), (2, 3, "b"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(7)
    latest = {r.k: (r.t, r.v) for r in latest_per_key(df, "k", "t").collect()}
    assert latest == {1: (2000, "last"), 2: (5, "a"), 3: (1, None)}
    first = {r.k: (r.t, r.v) for r in earliest_per_key(df, "k", "t").collect()}
    assert first == {1: (0, "v0"), 2: (3, "b"), 3: (1, None)}


def test_stream_path_for_file_and_folder():
    from casewise.streaming.case_stream import stream_path
    assert stream_path("/data/case_reports.parquet") == "/data/case_reports.parque[t]"
    assert stream_path("/data/landing") == "/data/landing"


def test_single_rows_of_wide_tables_skip_the_fold(spark):
    """Rows made up for the test: one key has many rows, one has two, one is null."""
    keys = [*range(200), *[7] * 50, 8, None]
    columns = [f"c{i}" for i in range(records.WIDE)]
    df = spark.createDataFrame([(k, t, *[f"{k} {t} {i}" for i in range(len(columns))]) for t, k in enumerate(keys)],
                               f"k long, t int, {', '.join(f'{c} string' for c in columns)}").repartition(4)
    alone, repeated = records._alone_and_repeated(df, "k")
    assert {r.k for r in repeated.collect()} == {7, 8} and alone.count() == 199
    newest = {k: t for t, k in enumerate(keys)}
    found = records.latest_per_key(df, "k", "t", stored=True)
    assert found.columns == df.columns
    assert sorted(found.collect(), key=lambda r: r.t) == sorted(
        (r for r in df.collect() if newest[r.k] == r.t), key=lambda r: r.t)
