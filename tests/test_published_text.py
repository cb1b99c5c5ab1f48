"""Published text files come into typed tables unchanged.  All cells are made up for the test."""

import pytest
from pyspark.sql import types as T

from casewise.operators.profile import column_contents
from casewise.sources.delimited import import_published, read_delimited
from casewise.sources.tables import STATION_HUMIDITY_SCHEMA

CELLS = ["", " outer ", "a\nb", "a\r\nb", "\r", 'q"q', '"', "a,b", "NA", "null", "\\", "\\n", "é", "\t", "#c", "\\N", None]


def quoted(cell):
    return "" if cell is None else '"' + cell.replace('"', '""') + '"'


def test_odd_cells_are_kept(spark, tmp_path):
    lines = ["b,a,n", *(f"{quoted(cell)},{i},{i / 3}" for i, cell in enumerate(CELLS))]
    (tmp_path / "odd.csv").write_bytes(("\n".join(lines) + "\n").encode())
    schema = T.StructType().add("a", "integer").add("b", "string").add("n", "double")
    found = import_published(spark, f"{tmp_path}/odd.csv", schema)
    assert found.schema == schema
    assert sorted(map(tuple, found.collect())) == [(i, cell, i / 3) for i, cell in enumerate(CELLS)]
    assert {r.column_name: (r.rows, r.filled, r.distinct_values) for r in column_contents(found).collect()} == {
        "a": (17, 17, 17), "b": (17, 16, 16), "n": (17, 17, 17)}
    assert read_delimited(spark, f"{tmp_path}/odd.csv").count() == len(CELLS)


def test_month_headers_find_their_columns(spark, tmp_path):
    months = [f"{m}-{part}" for m in range(12, 0, -1) for part in "AM"]
    header = ";".join(["STATE", "STATION", *months, "ANNUAL-M", "ANNUAL-A"])
    (tmp_path / "humidity.csv").write_text(f"{header}\nOH;\"KELTORVAL, OH\";" + ";".join(map(str, range(24))) + ";;99.5\n")
    row = import_published(spark, f"{tmp_path}/humidity.csv", STATION_HUMIDITY_SCHEMA, ";").first()
    assert (row.STATION, row.morning_m12, row.afternoon_m12, row.morning_m01) == ("KELTORVAL, OH", 1.0, 0.0, 23.0)
    assert (row.morning_annual, row.afternoon_annual) == (None, 99.5)


def test_missing_columns_and_wrong_numbers_are_errors(spark, tmp_path):
    (tmp_path / "wrong.csv").write_text("a\nx\n")
    with pytest.raises(ValueError, match="lacks the columns b"):
        import_published(spark, f"{tmp_path}/wrong.csv", T.StructType().add("a", "integer").add("b", "integer"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        import_published(spark, f"{tmp_path}/wrong.csv", T.StructType().add("a", "integer")).collect()


def test_a_large_file_is_read_in_parts_unless_cells_have_several_lines(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for name, cell, split in (("plain", 'a\r ""word""', True), ("lines", "two\nlines", False)):
            path = tmp_path / f"{name}.csv"
            path.write_text("id,note\n" + "".join(f'{i},"{cell}"\n' for i in range(2000)))
            table = import_published(spark, str(path), schema)
            assert (table.rdd.getNumPartitions() > 1) == split
            assert [tuple(r) for r in table.orderBy("id").collect()] == [(i, cell.replace('""', '"')) for i in range(2000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
