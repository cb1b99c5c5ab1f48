"""Results that must not depend on how many levels, columns or scores there are, or on odd text."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from casewise.operators import profile
from casewise.plans import profiling
from casewise.sources import delimited


def test_delimited_text_keeps_odd_cells(spark):
    # Cells made up for the test.
    cells = [None, "", " padded ", "\ttab\t", "two\nlines", "old\r\nlines\r", 'a "quoted" word', '"', "\\", "\\N",
             "\\n", "\\\\n", "ends with \\", ",", "a, b", "#", "null", "é ü 語"]
    df = spark.createDataFrame(list(enumerate(cells)), "id int, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    delimited.write_delimited(df.withColumn("last", F.col("text")), path)
    back = delimited.read_written(spark, path, df.withColumn("last", F.col("text")).schema).orderBy("id").collect()
    assert [r.text for r in back] == cells
    assert [r.last for r in back] == cells


def test_missingness_correlation_of_many_columns(spark):
    names = [f"c{i:02d}" for i in range(70)]
    rows = [tuple(None if (r * 7 + i * i) % 5 < 2 else "x" for i in range(70)) for r in range(12)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = profile.missingness_correlation(df, names, kinds=("null",)).toPandas()
    expected = pd.DataFrame(rows, columns=names).isna().astype(float).corr()
    assert len(got) == 70 * 69 // 2
    for r in got.itertuples():
        assert r.corr == pytest.approx(expected.loc[r.column_a, r.column_b], abs=1e-12)


def test_sampled_profile_covers_exactly_the_sample(spark, small_dir):
    ids = profiling.sample_cases_fraction(spark, small_dir)
    current = profiling.confirmed_current(profiling.Tables(spark, small_dir), profiling.PROFILED_COLUMNS)
    sample = profiling.known_outcome(current.join(ids, "case_id", "left_semi"))
    got = {r.column_name: r for r in profiling.sampled_missingness_profile(spark, small_dir).collect()}
    assert {r.sample_rows for r in got.values()} == {sample.count()}
    nulls = sample.filter("fever_yn IS NULL").count()
    assert got["fever_yn"].null_rate == pytest.approx(nulls / sample.count(), abs=0.00051)
