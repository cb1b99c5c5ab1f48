"""The history of every case record: which version held when, and what changed.

The stored history keeps one row for each different delivery.  Late deliveries may
fall between stored ones and part a version in two, so versions are told apart anew
from all rows; the order in which deliveries arrive never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.catalogue import Catalogue
from casewise.functions.columns import epoch_day
from casewise.plans.feed import previous_in_key
from casewise.session import new_location, write_stage
from casewise.sources.tables import CASE_REPORTS_SCHEMA, Tables

CONTENT = [c for c in CASE_REPORTS_SCHEMA.names if c not in ("case_id", "received_at")]
#: Up to so many cases with several deliveries, their ids are sent to all tasks.
BROADCAST_CASES = 4_000_000
SHOWN = ["current_status", "hosp_yn", "icu_yn", "death_yn"]


def _numbered(starts: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` to the (case_id, received_at) that start versions.
    Cases are dealt by day as well, so one with very many versions is not one task's work."""
    days = starts.withColumn("_day", epoch_day("received_at"))
    earlier = Window.partitionBy("case_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.groupBy("case_id", "_day").agg(F.count("*").alias("_n")).select(
        "case_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("case_id", "_day").orderBy("received_at"))
    numbered = days.withColumn("_place", place).join(before, ["case_id", "_day"]).select(
        "case_id", "received_at", (F.col("_before") + F.col("_place")).cast("int").alias("version"),
        (-F.unix_micros("received_at")).alias("_back"))
    # The version after is the one before it in reverse.
    return previous_in_key(numbered, "case_id", "_back", "received_at", -epoch_day("received_at")).drop(
        "_back").withColumnRenamed("_prev", "valid_to")


def with_deliveries(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The stored history after a batch of deliveries, of which any may be known.

    One row per case_id and received_at with the delivery's columns.  Rows that start a
    version have its number, ``valid_to`` (null while it holds) and the ``changed``
    columns; rows that repeat the delivery before them have nulls there.
    """
    rows = batch.select(CASE_REPORTS_SCHEMA.names)
    if history is not None:
        rows = rows.union(history.select(CASE_REPORTS_SCHEMA.names))
    spark = batch.sparkSession
    rows = rows.groupBy("case_id", "received_at").agg(F.any_value(F.struct(*CONTENT)).alias("_now"))
    rows = write_stage(rows.select("case_id", "received_at", "_now.*"), new_location(spark, "deliveries"))
    # A case's only delivery has nothing to be compared with.
    several = write_stage(rows.groupBy("case_id").agg(F.count("*").alias("_n")).filter("_n > 1").select("case_id"),
                          new_location(spark, "several"))
    if several.count() <= BROADCAST_CASES:
        several = F.broadcast(several)
    alone = rows.join(several, "case_id", "left_anti").select(
        *CASE_REPORTS_SCHEMA.names, F.lit(1).alias("version"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.array().cast("array<string>").alias("changed"))
    rows = rows.join(several, "case_id", "left_semi").select("case_id", "received_at", F.struct(*CONTENT).alias("_now"))
    rows = previous_in_key(rows, "case_id", "received_at", "_now", epoch_day("received_at"))
    differing = F.filter(F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in CONTENT]),
                         lambda c: c.isNotNull())
    changed = F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).when(F.size(differing) > 0, differing)
    rows = write_stage(rows.select("case_id", "received_at", "_now.*", changed.alias("changed")),
                       new_location(spark, "compared"))
    starts = _numbered(rows.filter("changed IS NOT NULL").select("case_id", "received_at"))
    return alone.union(rows.join(starts, ["case_id", "received_at"], "left").select(
        *CASE_REPORTS_SCHEMA.names, "version", "valid_to", "changed"))


def case_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every case record, after the deliveries at hand are added to the stored history."""
    reports, stored = Tables(spark, tables_dir).case_reports, Catalogue(spark, tables_dir)

    def make() -> DataFrame:
        known = stored.read("case_history") if stored.versions("case_history") else None
        return with_deliveries(known, reports)

    return stored.build("case_history", ["case_reports"], make).filter("version IS NOT NULL").select(
        "case_id", "version", F.col("received_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "changed", *SHOWN)


CASE_VERSION_HISTORY_SQL = f"""
WITH deliveries AS (SELECT DISTINCT * FROM case_reports),
compared AS (
  SELECT *, lag(received_at) OVER w AS before,
    {", ".join(f"lag({c}) OVER w AS before_{c}" for c in CONTENT)}
  FROM deliveries WINDOW w AS (PARTITION BY case_id ORDER BY received_at)),
versions AS (
  SELECT *, CASE WHEN before IS NULL THEN [] ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in CONTENT)}], lambda x: x IS NOT NULL)
    END AS changed FROM compared)
SELECT case_id, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  lead(received_at) OVER w IS NULL AS is_current, changed, {", ".join(SHOWN)}
FROM versions WHERE before IS NULL OR len(changed) > 0
WINDOW w AS (PARTITION BY case_id ORDER BY received_at)"""
