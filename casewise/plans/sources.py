"""Importing the study's published text files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.profile import column_contents
from casewise.session import new_location, write_stage
from casewise.sources.delimited import import_published
from casewise.sources.tables import SCHEMAS


def import_tables(spark: SparkSession, texts: Mapping[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """Import ``texts``, table name to (path, separator), and store them as tables of these names."""
    root = new_location(spark, "imported")
    return {name: write_stage(import_published(spark, path, SCHEMAS[name], sep), f"{root}/{name}.parquet")
            for name, (path, sep) in texts.items()}


def imported_contents(spark: SparkSession, texts: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Rows, filled cells and different values of every column that an import stores."""
    return reduce(DataFrame.union, [
        column_contents(table).select(F.lit(name).alias("source"), "column_name", "rows", "filled", "distinct_values")
        for name, table in import_tables(spark, texts).items()])
