"""Jobs over the raw delivery feed: validation, merging and delivery quality.

Deliveries are the unit here, repeats included.  Validation is a narrow
projection; merging is the one-aggregation fold into current records;
delivery-quality comparison of each delivery with the previous one of the
same case uses windows split by (case, arrival day), so a case delivered
very often is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.catalogue import Catalogue
from casewise.functions.columns import (
    CASE_STATUSES, FLAGS, SENTINELS, epoch_day, lag_days, utc_date, valid_date,
)
from casewise.operators.records import earliest_per_key, latest_per_key
from casewise.session import new_location, settings
from casewise.sources.tables import CASE_REPORTS_SCHEMA, Tables

#: A task keeps a file open for each of so many months, and sorts only what goes beyond them.
MONTHS_OPEN = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

VERDICT_COLUMNS = ["case_id", "received_at", "is_valid", "reason", "case_month"]


def _null_or_sentinel_or(c: str, ok: Column) -> Column:
    x = F.col(c)
    return x.isNull() | F.coalesce(x.isin(*SENTINELS), F.lit(False)) | F.coalesce(ok, F.lit(False))


def field_rules() -> list[tuple[str, Column]]:
    """(column, passes) for every checked column, in table column order."""
    rules: list[tuple[str, Column]] = []
    for field in CASE_REPORTS_SCHEMA.fieldNames():
        c = F.col(field)
        if field == "current_status":
            rules.append((field, F.coalesce(c.isin(*CASE_STATUSES), F.lit(False))))
        elif field in ("cdc_report_dt", "onset_dt", "pos_spec_dt"):
            rules.append((field, _null_or_sentinel_or(field, valid_date(c))))
        elif field == "cdc_case_earliest_dt":
            rules.append((field, valid_date(c)))
        elif field == "sex":
            rules.append((field, _null_or_sentinel_or(field, c.isin("Male", "Female", "Other"))))
        elif field == "res_state":
            rules.append((field, _null_or_sentinel_or(field, c.rlike(r"\A[A-Z]{2}\z"))))
        elif field == "county_fips_code":
            whole = (~F.isnan(c)) & (c == F.floor(c)) & (c >= 1000) & (c <= 99999)
            rules.append((field, c.isNull() | F.coalesce(whole, F.lit(False))))
        elif field in FLAGS:
            rules.append((field, _null_or_sentinel_or(field, c.isin("Yes", "No"))))
    return rules


def with_verdict(df: DataFrame) -> DataFrame:
    """Add is_valid, reason (first failing column) and case_month."""
    # Each rule is its own column first, so code generation compiles them as
    # separate small methods; the reason is then the first failing column in
    # table order.
    rules = field_rules()
    checked = df.select("*", *[ok.alias(f"_ok{i}") for i, (_, ok) in enumerate(rules)])
    reason = F.coalesce(*[F.when(~F.col(f"_ok{i}"), F.lit(field))
                          for i, (field, _) in enumerate(rules)], F.lit(None).cast("string"))
    out = (checked.withColumn("reason", reason)
           .drop(*[f"_ok{i}" for i in range(len(rules))])
           .withColumn("is_valid", F.col("reason").isNull()))
    return out.withColumn(
        "case_month", F.when(F.col("is_valid"), F.substring("cdc_case_earliest_dt", 1, 7)))


def by_verdict(judged: DataFrame) -> DataFrame:
    """Judged rows with ``verdict``, valid or quarantine, in place of ``is_valid``."""
    return judged.withColumn("verdict", F.when(F.col("is_valid"), F.lit("valid")).otherwise(
        F.lit("quarantine"))).drop("is_valid")


def store_verdicts(judged: DataFrame, root: str) -> None:
    """One pass, one write: valid rows land under ``root/verdict=valid``
    partitioned by case_month, rejected rows with their reason under
    ``root/verdict=quarantine``.  Each of the two folders reads as a table."""
    with settings(judged.sparkSession, MONTHS_OPEN):
        by_verdict(judged).write.mode("overwrite").partitionBy("verdict", "case_month").parquet(root)


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict row per stored delivery, also when all or none are valid."""
    stored = spark.read.schema("case_id long, received_at timestamp, reason string, "
                               "verdict string, case_month string").parquet(root)
    return stored.select("case_id", "received_at", (F.col("verdict") == "valid").alias("is_valid"),
                         "reason", "case_month")


def ingest_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered row, store valid rows and quarantine the rest;
    return one verdict per delivered row."""
    t = Tables(spark, tables_dir)  # read with the declared schema
    root = new_location(spark, "ingest")
    store_verdicts(with_verdict(t.case_reports), root)
    return read_verdicts(spark, root)


def merge_deliveries(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into a current table: latest delivery wins.

    The fold is idempotent and order-free, so replaying a merged batch or
    merging batches in another order gives the same table."""
    both = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(both, "case_id", "received_at", stored=current is None)


def merge_case_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current case table, one row per case, brought up to date if deliveries have changed."""
    t = Tables(spark, tables_dir)
    return Catalogue(spark, tables_dir).build("current_cases", ["case_reports"],
                                              lambda: merge_deliveries(None, t.case_reports))


def previous_in_key(df: DataFrame, key: str, order: str, value: str,
                    bucket: Column) -> DataFrame:
    """Return df with ``_prev``: ``value`` of the row before, in ``order``,
    with the same ``key`` (null for the first).  Rows are windowed per
    (key, bucket); the first row of each bucket takes the last value of the
    key's previous non-empty bucket, found from one row per (key, bucket)."""
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(key, "_bk").orderBy(order)
    b = b.withColumn("_lag", F.lag(value).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    last = b.groupBy(key, "_bk").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    last = last.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_bk")))
    b = b.join(last.select(key, "_bk", "_before"), [key, "_bk"])
    return b.withColumn("_prev", F.when(F.col("_first"), F.col("_before"))
                        .otherwise(F.col("_lag"))).drop("_lag", "_first", "_before", "_bk")


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per arrival month that were first, repeat or correction.

    Records are compared by a 128-bit digest taken at the scan, so only an id, a
    time and the digest are shuffled, not the whole record."""
    raw = Tables(spark, tables_dir).case_reports
    content = [c for c in raw.columns if c not in ("case_id", "received_at")]
    digest = F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in content]))))
    groups = raw.select("case_id", "received_at", digest.alias("_rec")).groupBy("case_id", "received_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_rec").alias("_rec"))
    with_prev = previous_in_key(groups, "case_id", "received_at", "_rec",
                                epoch_day("received_at"))
    kind = (F.when(F.col("_prev").isNull(), F.lit("first"))
            .when(F.col("_prev").eqNullSafe(F.col("_rec")), F.lit("repeat"))
            .otherwise(F.lit("correction")))
    month = F.date_format(utc_date("received_at"), "yyyy-MM")
    parts = F.array(F.struct(kind.alias("kind"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("repeat").alias("kind"),
                             (F.col("_n") - 1).cast("long").alias("n")))
    long = with_prev.select(month.alias("arrival_month"), F.explode(parts).alias("p"))
    return (long.groupBy("arrival_month", F.col("p.kind").alias("kind"))
            .agg(F.sum("p.n").alias("rows")).filter(F.col("rows") > 0))


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received more than 30 days after the case date, per case month."""
    raw = Tables(spark, tables_dir).case_reports
    ok = raw.filter(valid_date("cdc_case_earliest_dt"))
    lag = lag_days("cdc_case_earliest_dt", "received_at")
    out = ok.groupBy(F.substring("cdc_case_earliest_dt", 1, 7).alias("case_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(lag > 30).alias("late"),
        F.max(lag).alias("max_lag_days"))
    return out.select("case_month", "deliveries", "late",
                      (F.col("late") / F.col("deliveries")).alias("late_share"),
                      "max_lag_days")


def approx_distinct_cases_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cases per state over all deliveries (HyperLogLog++,
    about 2% relative error), never above the exact delivery count."""
    raw = Tables(spark, tables_dir).case_reports
    out = raw.groupBy("res_state").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("case_id", 0.02).alias("_est"))
    return out.select("res_state", "deliveries",
                      F.least(F.col("_est"), F.col("deliveries")).alias("distinct_cases"))


def report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reporting lag of
    each case's first delivery, per state."""
    raw = Tables(spark, tables_dir).case_reports
    first = earliest_per_key(raw, "case_id", "received_at",
                             ["cdc_case_earliest_dt", "res_state"])
    ok = first.filter(valid_date("cdc_case_earliest_dt")).withColumn(
        "_lag", lag_days("cdc_case_earliest_dt", "received_at"))
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], 10000)
    out = ok.groupBy("res_state").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q"))
    return out.select("res_state", "cases", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DATE_OK = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")


def _rule_sql(field: str) -> str:
    ns = f"({field} IS NULL OR {field} IN ('Unknown', 'Missing'))"
    if field == "current_status":
        return f"coalesce({field} IN ('Laboratory-confirmed case', 'Probable Case'), false)"
    if field in ("cdc_report_dt", "onset_dt", "pos_spec_dt"):
        return f"({ns} OR coalesce({_DATE_OK.format(c=field)}, false))"
    if field == "cdc_case_earliest_dt":
        return f"coalesce({_DATE_OK.format(c=field)}, false)"
    if field == "sex":
        return f"({ns} OR {field} IN ('Male', 'Female', 'Other'))"
    if field == "res_state":
        return f"({ns} OR regexp_full_match({field}, '[A-Z]{{2}}'))"
    if field == "county_fips_code":
        return (f"({field} IS NULL OR (NOT isnan({field}) AND {field} = floor({field}) "
                f"AND {field} BETWEEN 1000 AND 99999))")
    return f"({ns} OR {field} IN ('Yes', 'No'))"


_CHECKED = [f for f in CASE_REPORTS_SCHEMA.fieldNames()
            if f not in ("case_id", "age_group", "race_ethnicity_combined", "res_county",
                         "received_at")]

INGEST_CASE_REPORTS_SQL = """
WITH judged AS (
  SELECT case_id, received_at, CASE """ + " ".join(
    f"WHEN NOT {_rule_sql(f)} THEN '{f}'" for f in _CHECKED) + """ END AS reason,
  cdc_case_earliest_dt FROM case_reports
)
SELECT case_id, received_at, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN substr(cdc_case_earliest_dt, 1, 7) END AS case_month
FROM judged"""

MERGE_CASE_CORRECTIONS_SQL = """
SELECT * FROM case_reports
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC) = 1"""

_CONTENT = [c for c in CASE_REPORTS_SCHEMA.fieldNames() if c not in ("case_id", "received_at")]

DELIVERY_QUALITY_SQL = """
WITH groups AS (
  SELECT case_id, received_at, count(*) AS n, """ + ", ".join(
    f"any_value({c}) AS {c}" for c in _CONTENT) + """
  FROM case_reports GROUP BY case_id, received_at
),
prev AS (
  SELECT *, """ + ", ".join(
    f"lag({c}) OVER w AS p_{c}" for c in _CONTENT) + """,
    row_number() OVER w AS rn
  FROM groups WINDOW w AS (PARTITION BY case_id ORDER BY received_at)
),
kinds AS (
  SELECT strftime(received_at, '%Y-%m') AS arrival_month, n,
    CASE WHEN rn = 1 THEN 'first'
         WHEN """ + " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in _CONTENT) + """
         THEN 'repeat' ELSE 'correction' END AS kind
  FROM prev
),
long AS (
  SELECT arrival_month, kind, 1 AS n FROM kinds
  UNION ALL SELECT arrival_month, 'repeat', n - 1 FROM kinds
)
SELECT arrival_month, kind, sum(n)::BIGINT AS rows FROM long GROUP BY ALL HAVING sum(n) > 0"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH ok AS (
  SELECT substr(cdc_case_earliest_dt, 1, 7) AS case_month,
         floor((epoch_us(received_at) - epoch_us(CAST(cdc_case_earliest_dt AS DATE)::TIMESTAMPTZ))
               / 86400000000.0)::INTEGER AS lag
  FROM case_reports
  WHERE regexp_full_match(cdc_case_earliest_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(cdc_case_earliest_dt, '%Y-%m-%d') IS NOT NULL
)
SELECT case_month, count(*) AS deliveries, count(*) FILTER (WHERE lag > 30) AS late,
       (count(*) FILTER (WHERE lag > 30))::DOUBLE / count(*) AS late_share, max(lag) AS max_lag_days
FROM ok GROUP BY case_month"""
