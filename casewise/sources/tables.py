"""Declared schemas and readers for the six input tables.

Inputs are read with a declared schema, never inferred, so that a stray value
in a new delivery cannot silently change a column type.  Each table lives in
``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casewise.functions.columns import FLAGS
from casewise.session import ship_package

_S = T.StringType()
_D = T.DoubleType()


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


CASE_REPORTS_SCHEMA = T.StructType(
    [T.StructField("case_id", T.LongType(), True)]
    + _fields(
        ["current_status", "cdc_report_dt", "onset_dt", "pos_spec_dt",
         "cdc_case_earliest_dt", "sex", "age_group", "race_ethnicity_combined",
         "res_state", "res_county"], _S)
    + [T.StructField("county_fips_code", _D, True)]
    + _fields(FLAGS, _S)
    + [T.StructField("received_at", T.TimestampType(), True)]
)

COUNTY_CENSUS_SCHEMA = T.StructType([
    T.StructField("FIPS", T.IntegerType(), True),
    T.StructField("NAME", _S, True),
    T.StructField("STATE_ABBR", _S, True),
    T.StructField("POPULATION", T.LongType(), True),
    T.StructField("SQMI", _D, True),
    T.StructField("POP_SQMI", _D, True),
])

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]

STATION_TEMPERATURE_SCHEMA = T.StructType(
    _fields(["STATION", "STATE"], _S) + _fields(MONTH_COLUMNS + ["annual"], _D))
STATION_WIND_SCHEMA = STATION_TEMPERATURE_SCHEMA
STATION_HUMIDITY_SCHEMA = T.StructType(
    _fields(["STATION", "STATE"], _S)
    + _fields([f"morning_{m}" for m in MONTH_COLUMNS] + ["morning_annual"], _D)
    + _fields([f"afternoon_{m}" for m in MONTH_COLUMNS] + ["afternoon_annual"], _D))

BOOSTER_NODES_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), True),
    T.StructField("node_id", T.IntegerType(), True),
    T.StructField("feature", _S, True),
    T.StructField("threshold", _D, True),
    T.StructField("left", T.IntegerType(), True),
    T.StructField("right", T.IntegerType(), True),
    T.StructField("value", _D, True),
    T.StructField("cover", _D, True),
])

SCHEMAS = {
    "case_reports": CASE_REPORTS_SCHEMA,
    "county_census": COUNTY_CENSUS_SCHEMA,
    "station_temperature": STATION_TEMPERATURE_SCHEMA,
    "station_wind": STATION_WIND_SCHEMA,
    "station_humidity": STATION_HUMIDITY_SCHEMA,
    "booster_nodes": BOOSTER_NODES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, and see that tasks can import this package."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Tables:
    """Lazily read input tables of one folder; each is read once per instance."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
