"""The study's stored tables, each built from the one stored before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.catalogue import Catalogue
from casewise.plans.cohort import cohort_from_current
from casewise.plans.enrichment import MODEL_TABLE_COLUMNS, attach_lookups
from casewise.plans.feed import merge_deliveries
from casewise.plans.modelling import MODEL_SOURCES, split_frame
from casewise.plans.scoring import given_model, score_frame
from casewise.sources.tables import Tables

CASES = ("case_reports",)


def refresh(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Bring all stored tables up to date, in order.  Tables whose sources have not
    changed stay as they are, also those that a stopped run had finished."""
    t, stored = Tables(spark, tables_dir), Catalogue(spark, tables_dir)
    steps = {
        "current_cases": (CASES, lambda: merge_deliveries(None, t.case_reports)),
        "cohort": (CASES, lambda: cohort_from_current(stored.read("current_cases"))),
        "model_table": (MODEL_SOURCES, lambda: attach_lookups(stored.read("cohort"), t).select(*MODEL_TABLE_COLUMNS)),
        "split": (MODEL_SOURCES, lambda: split_frame(stored.read("model_table"))),
        "scores": ((*MODEL_SOURCES, "booster_nodes"), lambda: score_frame(stored.read("model_table"), given_model(t))),
    }
    return {name: stored.build(name, sources, make) for name, (sources, make) in steps.items()}


def refresh_study_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored tables and report the rows and deaths that each now holds."""
    tables = refresh(spark, tables_dir)
    died = tables["cohort"].select("case_id", (F.col("death_yn") == 1).alias("died"))
    marked = {name: table.select("case_id").join(died, "case_id", "left") for name, table in tables.items()}
    marked["current_cases"] = tables["current_cases"].select((F.col("death_yn") == "Yes").alias("died"))
    counts = [marked[name].agg(F.lit(step).alias("step"), F.lit(name).alias("stage"), F.count("*").alias("rows"),
                               F.count_if("died").alias("deaths")) for step, name in enumerate(tables, 1)]
    return reduce(DataFrame.union, counts)
