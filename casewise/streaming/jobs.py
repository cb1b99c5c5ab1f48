"""Streaming jobs over the case feed; each runs until caught up, then reads its result.

Every job takes the path of the delivered case files (a folder, or one file)
and a ``root`` folder for its checkpoint and output.  Running a job again on
the same root resumes from its checkpoint: files already processed are not
read again, and a batch interrupted half-way is replayed idempotently.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.columns import parse_date, utc_date, yes_no
from casewise.operators.records import latest_per_key
from casewise.plans.cohort import (
    COHORT_CTE, COHORT_SOURCE_COLUMNS, CURRENT_RECORDS_CTE, confirmed, in_cohort, judged, members,
)
from casewise.plans.enrichment import MODEL_TABLE_COLUMNS, attach_lookups
from casewise.plans.feed import (
    INGEST_CASE_REPORTS_SQL, MONTHS_OPEN, by_verdict, merge_deliveries, read_verdicts, with_verdict,
)
from casewise.plans.scoring import SCORES_CTE, given_model, score_frame
from casewise.session import new_location, settings
from casewise.sources.tables import Tables, table_path
from casewise.streaming import case_stream as S


def _paths(root: str, *names: str) -> list[str]:
    return [os.path.join(root, n) for n in names]


# --------------------------------------------------------------------------- upsert

UPSERT_COLUMNS = ["case_id", "received_at", "current_status", "cdc_case_earliest_dt",
                  "death_yn", "hosp_yn", "icu_yn"]


def run_case_upsert(spark: SparkSession, source: str, root: str,
                    files_per_trigger: int | None = None) -> None:
    """Keep the current case table as an upsert log: each batch adds the latest of its
    deliveries of every case.  The time of arrival tells which record of a case holds,
    so records need not be kept in the state of the stream as well."""
    checkpoint, log = _paths(root, "checkpoint", "log")

    def upsert(batch: DataFrame, epoch: int) -> None:
        S.write_epoch(merge_deliveries(None, batch), log, epoch)

    S.run_available(S.read_case_stream(spark, source, files_per_trigger), upsert, checkpoint, output_mode="append")


def read_case_upsert(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current case table, or some of its columns."""
    log = S.read_epochs(spark, os.path.join(root, "log")).drop("epoch")
    return latest_per_key(log, columns=columns)


def stream_case_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current case table maintained from the case stream."""
    root = new_location(spark, "stream_case_upsert")
    run_case_upsert(spark, table_path(tables_dir, "case_reports"), root)
    return read_case_upsert(spark, root, UPSERT_COLUMNS).select(*UPSERT_COLUMNS)


# --------------------------------------------------------------------------- validation

def run_validated_ingest(spark: SparkSession, source: str, root: str,
                         files_per_trigger: int | None = None) -> None:
    """Judge each delivered row once and keep it in one exactly-once file sink:
    valid rows by case month, rejected rows apart with their reason."""
    checkpoint, stored = _paths(root, "checkpoint", "deliveries")
    rows = by_verdict(with_verdict(S.read_case_stream(spark, source, files_per_trigger)))
    with settings(spark, MONTHS_OPEN):
        query = (rows.writeStream.format("parquet").partitionBy("verdict", "case_month").option("path", stored)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_validated_ingest(spark: SparkSession, root: str) -> DataFrame:
    return read_verdicts(spark, os.path.join(root, "deliveries"))


def stream_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per delivered row, from the streaming valid and quarantine tables."""
    root = new_location(spark, "stream_validated_ingest")
    run_validated_ingest(spark, table_path(tables_dir, "case_reports"), root)
    return read_validated_ingest(spark, root)


# --------------------------------------------------------------------------- grouped counts

def run_group_counts(spark: SparkSession, source: str, root: str, columns: Sequence[str],
                     member: Callable[[DataFrame], Column], groups, measures, earliest: bool = False,
                     files_per_trigger: int | None = None) -> None:
    """Maintain group counts over current (or first) records as per-batch deltas.

    ``member`` makes of a delivery's ``columns`` its groups and measures, or null if it
    counts in no group.  No more than that is kept of a case."""
    checkpoint, log, folded, deltas = _paths(root, "checkpoint", "log", "folded", "deltas")
    deliveries = S.read_case_stream(spark, source, files_per_trigger).select("case_id", "received_at", *columns)
    current = S.current_per_case(deliveries.select("case_id", "received_at", member(deliveries).alias("member")),
                                 ["member"], earliest=earliest)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = S.write_epoch(batch, log, epoch)
        previous = S.replaced_records(batch, log, folded, epoch)
        S.write_epoch(S.membership_deltas(batch, previous, groups, measures), deltas, epoch)

    S.run_available(current, apply, checkpoint)


def read_group_counts(spark: SparkSession, root: str, groups, measures) -> DataFrame:
    deltas = S.read_epochs(spark, os.path.join(root, "deltas"))
    return S.fold_deltas(deltas, groups, measures)


COHORT_GROUPS = ["res_state", "date_month"]
COHORT_MEASURES = ["cases", "deaths", "hospitalised"]


def cohort_member(deliveries: DataFrame) -> Column:
    return F.when(in_cohort(deliveries), F.struct(
        "res_state", F.month(parse_date("cdc_case_earliest_dt")).alias("date_month"), F.lit(1).alias("cases"),
        yes_no("death_yn").alias("deaths"), yes_no("hosp_yn").alias("hospitalised")))


def stream_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort cases, deaths and hospitalisations per state and case month, from the stream."""
    root = new_location(spark, "stream_cohort_counts")
    run_group_counts(spark, table_path(tables_dir, "case_reports"), root,
                     COHORT_SOURCE_COLUMNS, cohort_member, COHORT_GROUPS, COHORT_MEASURES)
    return read_group_counts(spark, root, COHORT_GROUPS, COHORT_MEASURES)


CURVE_GROUPS = ["case_date", "res_state"]
CURVE_MEASURES = ["confirmed", "deaths"]
CURVE_COLUMNS = ["current_status", "cdc_case_earliest_dt", "res_state", "death_yn"]


def confirmed_member(deliveries: DataFrame) -> Column:
    return F.when(confirmed(deliveries), F.struct(
        parse_date("cdc_case_earliest_dt").alias("case_date"), "res_state", F.lit(1).alias("confirmed"),
        F.coalesce(F.col("death_yn") == "Yes", F.lit(False)).cast("int").alias("deaths")))


def stream_epidemic_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed cases and deaths by case date and state, revised as records change."""
    root = new_location(spark, "stream_epidemic_curve")
    run_group_counts(spark, table_path(tables_dir, "case_reports"), root,
                     CURVE_COLUMNS, confirmed_member, CURVE_GROUPS, CURVE_MEASURES)
    return read_group_counts(spark, root, CURVE_GROUPS, CURVE_MEASURES)


ARRIVAL_GROUPS = ["arrival_date", "res_state"]


def first_delivery_member(deliveries: DataFrame) -> Column:
    return F.struct(utc_date("received_at").alias("arrival_date"), "res_state", F.lit(1).alias("new_cases"))


def run_arrivals(spark: SparkSession, source: str, root: str,
                 files_per_trigger: int | None = None) -> None:
    """Deliveries per arrival day and state (stateless deltas), and new cases by
    each case's first delivery (stateful, earliest per case)."""
    checkpoint, deltas = _paths(root, "deliveries_checkpoint", "deliveries")
    raw = S.read_case_stream(spark, source, files_per_trigger)

    def count(batch: DataFrame, epoch: int) -> None:
        S.write_epoch(batch.groupBy(utc_date("received_at").alias("arrival_date"), "res_state")
                      .agg(F.count(F.lit(1)).alias("deliveries")), deltas, epoch)

    S.run_available(raw, count, checkpoint, output_mode="append")
    run_group_counts(spark, source, os.path.join(root, "first"), ["res_state"],
                     first_delivery_member, ARRIVAL_GROUPS, ["new_cases"], earliest=True,
                     files_per_trigger=files_per_trigger)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    deliveries = S.fold_deltas(S.read_epochs(spark, os.path.join(root, "deliveries")),
                               ARRIVAL_GROUPS, ["deliveries"])
    new_cases = read_group_counts(spark, os.path.join(root, "first"), ARRIVAL_GROUPS,
                                  ["new_cases"])
    joined = S.group_key_join(deliveries, new_cases, ARRIVAL_GROUPS, "left")
    return joined.select(*ARRIVAL_GROUPS, "deliveries",
                         F.coalesce(F.col("new_cases"), F.lit(0)).cast("long").alias("new_cases"))


def stream_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and newly seen cases per arrival day and state, from the stream."""
    root = new_location(spark, "stream_arrivals_by_day")
    run_arrivals(spark, table_path(tables_dir, "case_reports"), root)
    return read_arrivals(spark, root)


# --------------------------------------------------------------------------- scoring

def run_score_cases(spark: SparkSession, source: str, tables_dir: str, root: str,
                    files_per_trigger: int | None = None) -> None:
    """Score cases as their records change: upsert scores of cases in the
    cohort, tombstone cases that left it.  Lookups and model are static."""
    t = Tables(spark, tables_dir)
    trees = given_model(t)
    checkpoint, log, changed = _paths(root, "checkpoint", "log", "changed")
    current = S.current_per_case(judged(S.read_case_stream(spark, source, files_per_trigger)), ["member"])

    def rescore(batch: DataFrame, epoch: int) -> None:
        batch = S.write_epoch(batch, changed, epoch)
        table = attach_lookups(members(batch), t).select(*MODEL_TABLE_COLUMNS)
        scored = score_frame(table, trees).select("case_id", "margin", "score", "predicted", F.lit(True).alias("in_cohort"))
        left = batch.filter("member IS NULL").select("case_id", F.lit(False).alias("in_cohort"))
        S.write_epoch(scored.unionByName(left, allowMissingColumns=True), log, epoch)

    S.run_available(current, rescore, checkpoint)


def read_score_cases(spark: SparkSession, root: str) -> DataFrame:
    log = S.read_epochs(spark, os.path.join(root, "log"))
    return (S.latest_by_epoch(log).filter("in_cohort")
            .select("case_id", "margin", "score", "predicted"))


def stream_score_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every current cohort case, maintained from the case stream."""
    root = new_location(spark, "stream_score_cases")
    run_score_cases(spark, table_path(tables_dir, "case_reports"), tables_dir, root)
    return read_score_cases(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of each stream.


STREAM_CASE_UPSERT_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT """ + ", ".join(UPSERT_COLUMNS) + " FROM current_records"

STREAM_VALIDATED_INGEST_SQL = INGEST_CASE_REPORTS_SQL

STREAM_COHORT_COUNTS_SQL = "WITH " + COHORT_CTE + """
SELECT res_state, date_month, count(*) AS cases, sum(death_yn)::BIGINT AS deaths,
       sum(hosp_yn)::BIGINT AS hospitalised
FROM cohort GROUP BY res_state, date_month"""

STREAM_EPIDEMIC_CURVE_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT try_strptime(cdc_case_earliest_dt, '%Y-%m-%d')::DATE AS case_date, res_state,
       count(*) AS confirmed, count(*) FILTER (WHERE death_yn = 'Yes') AS deaths
FROM current_records
WHERE current_status = 'Laboratory-confirmed case'
GROUP BY ALL"""

STREAM_ARRIVALS_BY_DAY_SQL = """
WITH firsts AS (
  SELECT * FROM case_reports
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at) = 1
),
d AS (SELECT CAST(received_at AS DATE) AS arrival_date, res_state, count(*) AS deliveries
      FROM case_reports GROUP BY ALL),
n AS (SELECT CAST(received_at AS DATE) AS arrival_date, res_state, count(*) AS new_cases
      FROM firsts GROUP BY ALL)
SELECT d.arrival_date, d.res_state, d.deliveries, coalesce(n.new_cases, 0) AS new_cases
FROM d LEFT JOIN n ON n.arrival_date = d.arrival_date
                  AND n.res_state IS NOT DISTINCT FROM d.res_state"""

STREAM_SCORE_CASES_SQL = "WITH RECURSIVE " + SCORES_CTE + """
SELECT case_id, margin, score, predicted FROM scores"""
