"""Scoring, evaluation and explanation of a given tree ensemble.

The ensemble comes as a node table (booster_nodes, or one exported by
training).  Every modelling-table case is scored with a single JVM
expression; metrics aggregate the scores; attributions are exact
path-dependent Shapley values computed in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions.columns import NUMERIC_FEATURES, ONE_HOT_COLUMNS, safe_corr, safe_ratio
from casewise.operators import metrics as M
from casewise.operators import trees as TR
from casewise.plans.enrichment import MODEL_TABLE_CTE, enriched_cohort, model_table_frame
from casewise.session import new_location, write_stage
from casewise.sources.tables import Tables

SWEEP_THRESHOLDS = [i / 20 for i in range(1, 20)]


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def model_feature(name: str | None) -> str:
    """SQL for a model feature's value on a modelling-table row: numeric
    columns as they are, one-hot '<column>_<level>' as 1/0 (exact match),
    unknown names as 0."""
    if name is None:
        return "CAST(0 AS DOUBLE)"
    if name in NUMERIC_FEATURES:
        return f"CAST(`{name}` AS DOUBLE)"
    for c in ONE_HOT_COLUMNS:
        if name.startswith(c + "_"):
            level = _sql_string(name[len(c) + 1:])
            return f"CAST((`{c}` <=> {level}) AS DOUBLE)"
    return "CAST(0 AS DOUBLE)"


def model_feature_column(name: str | None) -> Column:
    return F.expr(model_feature(name))


def score_frame(table: DataFrame, trees: TR.Ensemble, carry: Sequence[str] = ()) -> DataFrame:
    """label, margin, score and predicted class for every row of a modelling table,
    beside the columns to ``carry``."""
    margin = TR.margin_expression(trees, model_feature)
    scored = table.select("case_id", *carry, F.col("death_yn").alias("label"), margin.alias("margin"))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.withColumn("score", score).withColumn(
        "predicted", (F.col("score") > 0.5).cast("int"))


def given_model(t: Tables) -> TR.Ensemble:
    return TR.collect_ensemble(t.booster_nodes)


def scored_cases(t: Tables) -> DataFrame:
    return score_frame(model_table_frame(t), given_model(t))


def score_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every modelling case with the given ensemble and write the scores."""
    t = Tables(spark, tables_dir)
    return write_stage(scored_cases(t), new_location(spark, "scores"))


def accuracy_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, accuracy, precision, recall and F1 of the death class."""
    out = M.confusion_counts(scored_cases(Tables(spark, tables_dir)))
    return out.select("rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted death counts, four rows."""
    return M.confusion_matrix(scored_cases(Tables(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinned ROC curve of the given model's scores."""
    return M.roc_curve(scored_cases(Tables(spark, tables_dir)))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve (ties count one half)."""
    return M.roc_auc(scored_cases(Tables(spark, tables_dir)))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.05 to 0.95."""
    return M.threshold_sweep(scored_cases(Tables(spark, tables_dir)), SWEEP_THRESHOLDS)


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed death rate against mean predicted probability in ten bands."""
    return M.calibration(scored_cases(Tables(spark, tables_dir))).select(
        "band", "cases", "deaths", "mean_score", "observed_rate")


AUDITED = ("sex", "age_group", "race_ethnicity_combined", "res_state", "case_month")


def model_audit_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the given model works for each sex, age group, race, state and case month."""
    t = Tables(spark, tables_dir)
    cases = enriched_cohort(t).withColumn("case_month", F.substring("cdc_case_earliest_dt", 1, 7))
    levels = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("level")) for c in AUDITED])
    scored = score_frame(cases, given_model(t), AUDITED).select(
        F.inline(levels), "label", "score", "predicted", F.round("margin", 9).alias("margin")).checkpoint()
    died, caught = F.col("label") == 1, F.col("predicted") == 1
    rates = scored.groupBy("dimension", "level").agg(
        F.count("*").alias("cases"), F.count_if(died).alias("deaths"), F.sum("score").alias("expected_deaths"),
        safe_ratio(F.count_if(died & caught), F.count_if(died)).alias("recall"),
        safe_ratio(F.count_if(~died & caught), F.count_if(~died)).alias("false_alarm_rate"))
    # Scores are ranked in ranges over all groups at once, so a large group is many tasks' work.
    ranked = M.roc_auc(scored, score="margin", by=["dimension", "level"]).select("dimension", "level", "auc")
    return rates.join(ranked, ["dimension", "level"])


# --------------------------------------------------------------------------- attribution

def shap_frame(t: Tables, carry=None) -> DataFrame:
    return TR.shap_long(model_table_frame(t), given_model(t), model_feature, carry=carry)


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution of every used feature for every modelling case; written as a table."""
    t = Tables(spark, tables_dir)
    return write_stage(shap_frame(t), new_location(spark, "shap_values"))


def shap_base_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected margin of the given ensemble, from its node table."""
    trees = given_model(Tables(spark, tables_dir))
    return spark.createDataFrame([(len(trees), TR.base_value(trees) if trees else None)],
                                 "trees long, base_value double")


def importance(phi: DataFrame) -> DataFrame:
    """Features of an attribution table ranked by mean absolute attribution."""
    out = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    # One row per model feature: a global window over them is small.
    w = Window.orderBy(F.desc("mean_abs_phi"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w))


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all modelling cases."""
    return importance(shap_frame(Tables(spark, tables_dir)))


def dependence(phi: DataFrame, by: str) -> DataFrame:
    """Attribution of one feature by whole unit of its value and by another column."""
    return phi.groupBy(F.floor("value").cast("int").alias("band"), by).agg(
        F.count(F.lit(1)).alias("cases"), F.avg("phi").alias("mean_phi"),
        F.min("phi").alias("min_phi"), F.max("phi").alias("max_phi"))


def shap_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """avg_temp attribution by whole-degree band of avg_temp and by hosp_yn."""
    t = Tables(spark, tables_dir)
    phi = TR.shap_long(model_table_frame(t), given_model(t), model_feature, carry=["hosp_yn"], only="avg_temp")
    return dependence(phi, "hosp_yn")


def spread(phi: DataFrame) -> DataFrame:
    """Per feature: mean, quantiles of phi and correlation of value with phi."""
    q = F.percentile_approx("phi", [0.05, 0.5, 0.95], 10000)
    out = phi.groupBy("feature").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("phi").alias("mean_phi"),
        safe_corr("value", "phi").alias("corr"), q.alias("_q"))
    return out.select("feature", "cases", "mean_phi", "corr",
                      F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread and direction of each feature's attributions over all modelling cases."""
    return spread(shap_frame(Tables(spark, tables_dir)))


def shap_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and mean absolute attribution of each feature within each age group."""
    phi = shap_frame(Tables(spark, tables_dir), carry=["age_group"])
    return phi.groupBy("age_group", "feature").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("phi").alias("mean_phi"),
        F.avg(F.abs("phi")).alias("mean_abs_phi"))


def coloured_dependence(table: DataFrame, trees: TR.Ensemble, feature: str) -> DataFrame:
    """Dependence of one feature's attribution, coloured by the feature that
    interacts with it most.

    Interaction strength of a candidate c: within each whole-unit band of the
    explained feature, the absolute correlation between the explained
    feature's attribution and c's value, summed over bands.  The strongest
    candidate (the first by name among equals) colours the plot; its value is
    reported per point group (whole units for continuous candidates)."""
    others = [f for f in TR.used_features(trees) if f != feature]
    values = F.array(*[model_feature_column(f) for f in others]).cast("array<double>")
    # One row for each case holds the attribution and every candidate's value.
    phi = TR.shap_long(table.withColumn("_values", values), trees, model_feature, carry=["_values"], only=feature)
    points = write_stage(phi.select(F.floor("value").cast("int").alias("band"), "phi", "_values"),
                         new_location(table.sparkSession, "dependence_points"))
    names = F.array(*[F.lit(f) for f in others]).cast("array<string>")
    pairs = points.select("band", "phi", F.posexplode("_values").alias("_i", "_v"))
    strength = (pairs.groupBy("_i", "band").agg(F.abs(safe_corr("phi", "_v")).alias("_c"))
                .groupBy("_i").agg(F.coalesce(F.sum("_c"), F.lit(0.0)).alias("_s")))
    best = strength.orderBy(F.desc("_s"), "_i").limit(1).select("_i", names[F.col("_i")].alias("colour_feature"))
    chosen = points.crossJoin(F.broadcast(best)).withColumn("_v", F.col("_values")[F.col("_i")])  # one row
    return chosen.groupBy("colour_feature", "band", F.floor("_v").cast("double").alias("colour_value")).agg(
        F.count(F.lit(1)).alias("cases"), F.avg("phi").alias("mean_phi"),
        F.min("phi").alias("min_phi"), F.max("phi").alias("max_phi"))


def shap_dependence_auto_colour(spark: SparkSession, tables_dir: str,
                                feature: str = "avg_temp") -> DataFrame:
    """Dependence of the temperature attribution, coloured by its strongest interaction."""
    t = Tables(spark, tables_dir)
    return coloured_dependence(model_table_frame(t), given_model(t), feature)


def case_reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three features that push each case's risk most; written as a table."""
    t = Tables(spark, tables_dir)
    codes = TR.reason_codes(model_table_frame(t), given_model(t), model_feature)
    return write_stage(codes, new_location(spark, "reason_codes"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): a recursive walk of every case down every tree.

def _feature_value_sql(feature: str, row: str) -> str:
    cases = [f"WHEN '{c}' THEN {row}.{c}::DOUBLE" for c in NUMERIC_FEATURES]
    onehot = " ".join(
        f"WHEN starts_with({feature}, '{c}_') THEN "
        f"CASE WHEN {row}.{c} = substr({feature}, {len(c) + 2}) THEN 1.0 ELSE 0.0 END"
        for c in ONE_HOT_COLUMNS)
    return (f"(CASE {feature} {' '.join(cases)} ELSE "
            f"(CASE {onehot} ELSE 0.0 END) END)")


# Only a node with a feature, a threshold and two children that exist is a split.
NODES_CTE = """nodes AS (
  SELECT DISTINCT n.*, n.feature IS NOT NULL AND n.threshold IS NOT NULL
    AND l.node_id IS NOT NULL AND r.node_id IS NOT NULL AS split
  FROM booster_nodes n
  LEFT JOIN booster_nodes l ON l.tree_id = n.tree_id AND l.node_id = n."left"
  LEFT JOIN booster_nodes r ON r.tree_id = n.tree_id AND r.node_id = n."right"
)"""

SCORES_CTE = MODEL_TABLE_CTE + ", " + NODES_CTE + """,
walk AS (
  SELECT m.case_id, n.tree_id, n.node_id FROM model_table m
  CROSS JOIN (SELECT tree_id, node_id FROM nodes WHERE node_id = 0) n
  UNION ALL
  SELECT w.case_id, w.tree_id,
         CASE WHEN """ + _feature_value_sql("n.feature", "m") + """ <= n.threshold
              THEN n."left" ELSE n."right" END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN model_table m ON m.case_id = w.case_id
  WHERE n.split
),
margins AS (
  SELECT w.case_id, list_sum(list(coalesce(n.value, 0.0) ORDER BY w.tree_id)) AS margin FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE NOT n.split GROUP BY w.case_id
),
scores AS (
  SELECT m.case_id, m.death_yn AS label, coalesce(g.margin, 0.0) AS margin,
         1.0 / (1.0 + exp(-coalesce(g.margin, 0.0))) AS score,
         CASE WHEN 1.0 / (1.0 + exp(-coalesce(g.margin, 0.0))) > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM model_table m LEFT JOIN margins g ON g.case_id = m.case_id
)"""

SCORE_CASES_SQL = "WITH RECURSIVE " + SCORES_CTE + "\nSELECT * FROM scores"

_COUNTS_SQL = """count(*) AS rows,
  count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn"""

ACCURACY_F1_SQL = "WITH RECURSIVE " + SCORES_CTE + """,
c AS (SELECT """ + _COUNTS_SQL + """ FROM scores)
SELECT rows, tp, fp, fn, tn, (tp + tn)::DOUBLE / nullif(rows, 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c"""

CONFUSION_MATRIX_SQL = "WITH RECURSIVE " + SCORES_CTE + """
SELECT a.actual, p.predicted, count(s.case_id) AS count
FROM (VALUES (1), (0)) a(actual) CROSS JOIN (VALUES (1), (0)) p(predicted)
LEFT JOIN scores s ON s.label = a.actual AND s.predicted = p.predicted
GROUP BY a.actual, p.predicted"""

ROC_POINTS_CTE = SCORES_CTE + """,
groups AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM scores GROUP BY score),
pts AS (SELECT score, pos, neg,
               sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               row_number() OVER (ORDER BY score DESC) AS idx FROM groups)"""

ROC_AUC_SQL = "WITH RECURSIVE " + ROC_POINTS_CTE + """
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (tp - pos + pos / 2.0)) / (sum(pos) * sum(neg))::DOUBLE END AS auc
FROM pts"""

ROC_CURVE_SQL = "WITH RECURSIVE " + ROC_POINTS_CTE + """,
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM groups),
kept AS (
  SELECT p.idx, p.score AS threshold, p.fp, p.tp FROM pts p
  LEFT JOIN pts a ON a.idx = p.idx - 1 LEFT JOIN pts b ON b.idx = p.idx + 1
  WHERE a.idx IS NULL OR b.idx IS NULL OR (p.fp - a.fp) <> (b.fp - p.fp) OR (p.tp - a.tp) <> (b.tp - p.tp)
  UNION ALL SELECT 0, NULL, 0, 0
)
SELECT (row_number() OVER (ORDER BY idx) - 1)::INTEGER AS point, threshold::DOUBLE AS threshold,
       fp::BIGINT AS fp, tp::BIGINT AS tp,
       fp / nullif(tot.N, 0)::DOUBLE AS fpr, tp / nullif(tot.P, 0)::DOUBLE AS tpr
FROM kept, tot"""

THRESHOLD_SWEEP_SQL = "WITH RECURSIVE " + SCORES_CTE + """,
t AS (SELECT unnest([""" + ", ".join(repr(x) for x in SWEEP_THRESHOLDS) + """]) AS threshold),
c AS (SELECT t.threshold,
        count(s.case_id) FILTER (WHERE s.label = 1 AND s.score > t.threshold) AS tp,
        count(s.case_id) FILTER (WHERE s.label = 0 AND s.score > t.threshold) AS fp,
        count(s.case_id) FILTER (WHERE s.label = 1 AND NOT s.score > t.threshold) AS fn
      FROM t LEFT JOIN scores s ON true GROUP BY t.threshold)
SELECT threshold::DOUBLE AS threshold, tp, fp, fn,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c"""

CALIBRATION_TABLE_SQL = "WITH RECURSIVE " + SCORES_CTE + """
SELECT least(floor(10 * score), 9)::INTEGER AS band, count(*) AS cases,
       count(*) FILTER (WHERE label = 1) AS deaths, avg(score) AS mean_score,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS observed_rate
FROM scores GROUP BY band"""

SHAP_BASE_VALUE_SQL = "WITH RECURSIVE " + NODES_CTE + """,
reached AS (
  SELECT * FROM nodes WHERE node_id = 0
  UNION ALL
  SELECT n.* FROM reached p JOIN nodes n ON n.tree_id = p.tree_id AND n.node_id IN (p."left", p."right") WHERE p.split
)
SELECT (SELECT count(DISTINCT tree_id) FROM nodes) AS trees,
       sum(coalesce(l.value, 0) * l.cover / r.cover) AS base_value
FROM reached l JOIN nodes r ON r.tree_id = l.tree_id AND r.node_id = 0
WHERE NOT l.split"""

MODEL_AUDIT_BY_GROUP_SQL = "WITH RECURSIVE " + SCORES_CTE + """,
levels AS (""" + " UNION ALL ".join(
    f"SELECT case_id, '{c}' AS dimension, " + ("substr(cdc_case_earliest_dt, 1, 7)" if c == "case_month" else f"{c}::VARCHAR")
    + " AS level FROM cohort" for c in AUDITED) + """),
scored AS (SELECT dimension, level, label, score, predicted, round(margin, 9) AS margin FROM levels JOIN scores USING (case_id)),
pairs AS (
  SELECT dimension, level, avg(CASE WHEN a.margin > b.margin THEN 1.0 WHEN a.margin = b.margin THEN 0.5 ELSE 0.0 END) AS auc
  FROM scored a JOIN scored b USING (dimension, level) WHERE a.label = 1 AND b.label = 0 GROUP BY ALL)
SELECT dimension, level, count(*) AS cases, count(*) FILTER (WHERE label = 1) AS deaths, sum(score) AS expected_deaths,
       avg(predicted) FILTER (WHERE label = 1) AS recall, avg(predicted) FILTER (WHERE label = 0) AS false_alarm_rate,
       any_value(auc) AS auc
FROM scored LEFT JOIN pairs USING (dimension, level) GROUP BY dimension, level"""
