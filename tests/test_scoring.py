import itertools
import math

import pytest
from pyspark.sql import functions as F

from casewise.operators import trees as TR
from casewise.plans import scoring as S
from casewise.sources.tables import BOOSTER_NODES_SCHEMA, Tables
from tests.helpers import assert_same, duck, rows_of

CASES = [
    (S.score_cases, S.SCORE_CASES_SQL),
    (S.accuracy_f1, S.ACCURACY_F1_SQL),
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.roc_auc, S.ROC_AUC_SQL),
    (S.roc_curve, S.ROC_CURVE_SQL),
    (S.threshold_sweep, S.THRESHOLD_SWEEP_SQL),
    (S.calibration_table, S.CALIBRATION_TABLE_SQL),
    (S.shap_base_value, S.SHAP_BASE_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


# A two-tree model small enough to check by hand.
SMALL_MODEL = [
    (0, 0, "medcond_yn", 0.5, 1, 2, None, 100.0),
    (0, 1, None, None, None, None, -3.0, 70.0),
    (0, 2, "hosp_yn", 0.5, 3, 4, None, 30.0),
    (0, 3, None, None, None, None, -2.0, 20.0),
    (0, 4, None, None, None, None, 1.0, 10.0),
    (1, 0, "avg_temp", 55.0, 1, 2, None, 100.0),
    (1, 1, None, None, None, None, -0.25, 60.0),
    (1, 2, None, None, None, None, 0.5, 40.0),
]


def brute_force_phi(trees, features, x):
    """Shapley values by enumerating every coalition of the path-dependent game."""
    def v(S):
        total = 0.0
        for tree in trees.values():
            def expect(nid):
                n = tree[nid]
                if n.is_leaf:
                    return n.leaf_value
                if n.feature in S:
                    val = x[n.feature]
                    go_left = val is not None and val <= n.threshold
                    return expect(n.left if go_left else n.right)
                return (tree[n.left].cover * expect(n.left)
                        + tree[n.right].cover * expect(n.right)) / n.cover
            total += expect(0)
        return total

    d = len(features)
    phi = {}
    for f in features:
        others = [g for g in features if g != f]
        acc = 0.0
        for k in range(d):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                acc += w * (v(set(S) | {f}) - v(set(S)))
        phi[f] = acc
    return phi


def test_small_model_by_hand(spark):
    trees = TR.collect_ensemble(spark.createDataFrame(SMALL_MODEL, BOOSTER_NODES_SCHEMA))
    assert abs(TR.base_value(trees) - (-2.35)) < 1e-12
    rows = spark.createDataFrame(
        [(1, 0, 0, 50.0), (2, 0, 1, 60.0), (3, 1, 0, None), (4, 1, 1, 55.0)],
        "case_id long, medcond_yn int, hosp_yn int, avg_temp double")
    got = {(r.case_id, r.feature): r.phi
           for r in TR.shap_long(rows, trees, S.model_feature).collect()}
    expected = {1: (-0.45, -0.15, -0.30), 2: (-0.90, 0.30, 0.45),
                3: (1.05, -0.65, 0.45), 4: (2.10, 1.30, -0.30)}
    for cid, (m, h, t) in expected.items():
        assert got[(cid, "medcond_yn")] == pytest.approx(m)
        assert got[(cid, "hosp_yn")] == pytest.approx(h)
        assert got[(cid, "avg_temp")] == pytest.approx(t)


def test_matches_brute_force_on_given_model(spark, small_dir):
    t = Tables(spark, small_dir)
    trees = S.given_model(t)
    features = TR.used_features(trees)
    table = S.model_table_frame(t).orderBy("case_id").limit(3)
    phi = TR.shap_long(table, trees, S.model_feature)
    by_case = {}
    for r in phi.collect():
        by_case.setdefault(r.case_id, {})[r.feature] = (r.value, r.phi)
    # Only trees touching few features keep the enumeration small: check tree by tree.
    for cid, vals in by_case.items():
        x = {f: (None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
             for f, (v, _) in vals.items()}
        total = {f: 0.0 for f in features}
        for tid, tree in trees.items():
            feats = sorted({n.feature for n in tree.values() if not n.is_leaf})
            for f, p in brute_force_phi({tid: tree}, feats, x).items():
                total[f] += p
        for f in features:
            assert vals[f][1] == pytest.approx(total[f], abs=1e-9)


def test_attributions_add_up_to_margin(spark, odd_dir):
    t = Tables(spark, odd_dir)
    base = TR.base_value(S.given_model(t))
    sums = S.shap_frame(t).groupBy("case_id").agg(F.sum("phi").alias("s"))
    joined = sums.join(S.scored_cases(t), "case_id")
    worst = joined.select(F.max(F.abs(F.col("s") + base - F.col("margin")))).head()[0]
    assert worst < 1e-9


def test_reason_codes_are_top_three(spark, small_dir):
    t = Tables(spark, small_dir)
    codes = S.case_reason_codes(spark, small_dir)
    phi = S.shap_frame(t)
    from pyspark.sql import Window
    w = Window.partitionBy("case_id").orderBy(F.desc(F.abs("phi")), F.asc("feature"))
    want = (phi.withColumn("position", F.row_number().over(w)).filter("position <= 3")
            .select("case_id", "position", "feature"))
    got = codes.select("case_id", "position", "feature")
    assert sorted(want.collect()) == sorted(got.collect())


def test_roc_curve_laws(spark, odd_dir):
    pts = S.roc_curve(spark, odd_dir).orderBy("point").collect()
    assert pts[0].fp == 0 and pts[0].tp == 0 and pts[0].threshold is None
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0


# Three trees with gaps, worked by hand: a root without a threshold is a leaf; a split
# whose right child does not exist is one too, and cuts off node 3; a leaf without a
# value counts as 0.
GAPPY_MODEL = [
    (0, 0, "medcond_yn", None, 1, 2, 0.5, 10.0),
    (0, 1, "fever_yn", 0.5, 2, 2, 9.0, 5.0),
    (0, 2, None, None, None, None, 9.0, 5.0),
    (1, 0, "hosp_yn", 0.5, 1, 2, None, 10.0),
    (1, 1, "cough_yn", 0.5, 3, 7, 2.0, 6.0),
    (1, 2, None, None, None, None, None, 4.0),
    (1, 3, None, None, None, None, 9.0, 6.0),
    (2, 0, None, 0.5, 1, 2, None, 10.0),
    (2, 1, None, None, None, None, 9.0, 5.0),
    (2, 2, None, None, None, None, 9.0, 5.0),
]


def test_incomplete_splits_are_leaves(spark):
    trees = TR.collect_ensemble(spark.createDataFrame(GAPPY_MODEL, BOOSTER_NODES_SCHEMA))
    assert TR.used_features(trees) == ["hosp_yn"]
    assert TR.base_value(trees) == pytest.approx(0.5 + 2.0 * 0.6)
    cases = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "case_id long, hosp_yn int")
    margins = {r.case_id: r.m for r in cases.select(
        "case_id", TR.margin_expression(trees, S.model_feature).alias("m")).collect()}
    assert margins == {1: 2.5, 2: 0.5, 3: 0.5}
    for r in TR.shap_long(cases, trees, S.model_feature).collect():
        assert TR.base_value(trees) + r.phi == pytest.approx(margins[r.case_id])


@pytest.fixture(scope="module")
def small_cases(spark):
    """Four cases whose attributions under SMALL_MODEL are worked out in test_small_model_by_hand."""
    trees = TR.collect_ensemble(spark.createDataFrame(SMALL_MODEL, BOOSTER_NODES_SCHEMA))
    rows = spark.createDataFrame(
        [(1, 0, 0, 50.0), (2, 0, 1, 60.0), (3, 1, 0, None), (4, 1, 1, 50.5)],
        "case_id long, medcond_yn int, hosp_yn int, avg_temp double")
    return rows, trees


def test_importance_by_hand(small_cases):
    rows, trees = small_cases
    got = [(r.feature, pytest.approx(r.mean_abs_phi), r["rank"])
           for r in S.importance(TR.shap_long(rows, trees, S.model_feature)).orderBy("rank").collect()]
    assert got == [("medcond_yn", 4.5 / 4, 1), ("hosp_yn", 2.4 / 4, 2), ("avg_temp", 1.5 / 4, 3)]


def test_summary_by_hand(small_cases):
    rows, trees = small_cases
    got = {r.feature: r for r in S.spread(TR.shap_long(rows, trees, S.model_feature)).collect()}
    assert got["medcond_yn"].mean_phi == pytest.approx(1.8 / 4)
    assert [got["medcond_yn"][q] for q in ("p05", "p50", "p95")] == pytest.approx([-0.9, -0.45, 2.1])
    # Values 0, 0, 1, 1 against -0.45, -0.9, 1.05, 2.1.
    assert got["medcond_yn"]["corr"] == pytest.approx(2.25 / math.sqrt(5.7150), abs=1e-9)
    assert {r.cases for r in got.values()} == {4}


def test_dependence_by_hand(small_cases):
    rows, trees = small_cases
    phi = TR.shap_long(rows, trees, S.model_feature, carry=["hosp_yn"], only="avg_temp")
    got = {(r.band, r.hosp_yn): (r.cases, pytest.approx(r.mean_phi)) for r in S.dependence(phi, "hosp_yn").collect()}
    assert got == {(50, 0): (1, -0.3), (50, 1): (1, -0.3), (60, 1): (1, 0.45), (None, 0): (1, 0.45)}


def test_strongest_interaction_colours_the_dependence(small_cases):
    """Whether a case was hospitalised only matters beside a condition, so hosp_yn's
    attribution changes with medcond_yn and never with avg_temp."""
    rows, trees = small_cases
    got = S.coloured_dependence(rows, trees, "hosp_yn").collect()
    assert {r.colour_feature for r in got} == {"medcond_yn"}
    assert {(r.band, r.colour_value): pytest.approx(r.mean_phi) for r in got} == {
        (0, 0.0): -0.15, (0, 1.0): -0.65, (1, 0.0): 0.3, (1, 1.0): 1.3}


def test_one_feature_is_attributed_as_among_all(spark, odd_dir):
    t = Tables(spark, odd_dir)
    table, trees = S.model_table_frame(t), S.given_model(t)
    one = TR.shap_long(table, trees, S.model_feature, only="avg_temp")
    assert rows_of(one) == rows_of(S.shap_frame(t).filter("feature = 'avg_temp'"))
    assert S.shap_dependence_auto_colour(spark, odd_dir).select("colour_feature").distinct().count() == 1
