"""Metrics: hand-worked values, brute-force AUC, tier bounds, and DuckDB statements of the reports."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.functions.columns import incentive_tier
from ledgerframe.operators import metrics
from ledgerframe.plans import scores


@pytest.fixture(scope="module")
def hand_scored(spark):
    # Three positives and five negatives; predicted 1 above 0.5.
    rows = [(0.9, 1), (0.4, 1), (0.3, 1), (0.6, 0), (0.3, 0), (0.2, 0), (0.1, 0), (0.1, 0)]
    return spark.createDataFrame([("m", p, float(p > 0.5), t) for p, t in rows],
                                 "model string, proba double, prediction double, target int")


def test_hand_worked_classification_metrics(hand_scored):
    assert metrics.accuracy(hand_scored, ["model"]).first().accuracy == pytest.approx(0.625)
    assert metrics.weighted_f1(hand_scored, ["model"]).first().f1 == pytest.approx(0.604545, abs=1e-6)
    assert metrics.roc_auc(hand_scored, ["model"]).first().auc == pytest.approx(0.833333, abs=1e-6)


def test_hand_worked_regression_metrics(spark):
    df = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 3.0), ("m", 3.0, 2.0), ("m", 6.0, 4.0)],
                               "model string, median_house_value double, prediction double")
    r = metrics.regression_metrics(df, ["model"]).first()
    assert (r.n, r.mse, r.mae) == (4, pytest.approx(1.5), pytest.approx(1.0))
    assert r.rmse == pytest.approx(1.224745, abs=1e-6) and r.r2 == pytest.approx(0.571429, abs=1e-6)


def brute_auc(rows):
    pos = [p for p, t in rows if t == 1]
    neg = [p for p, t in rows if t == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_equals_brute_force_with_ties_and_groups(spark):
    rng = random.Random(7)
    data = []
    for g in ("a", "b"):
        for _ in range(400):
            p = round(rng.random(), 2) if rng.random() < 0.5 else rng.random()
            data.append((g, p, int(rng.random() < p)))
    data += [("b", None, 1), ("b", float("nan"), 0), ("c", 0.5, 1)]
    df = spark.createDataFrame(data, "model string, proba double, target int").repartition(5)
    got = {r.model: r.auc for r in metrics.roc_auc(df, ["model"]).collect()}
    for g in ("a", "b"):
        rows = [(p, t) for m, p, t in data if m == g and p is not None and p == p]
        assert got[g] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got["c"] is None


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = {r.model: r.auc for r in scores.roc_auc(spark, sf_mid).collect()}
    binned = {r.model: r.auc for r in scores.roc_auc_binned(spark, sf_mid).collect()}
    assert exact.keys() == binned.keys()
    for m in exact:
        assert abs(exact[m] - binned[m]) <= 0.002


def test_auc_does_not_depend_on_partitioning(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/churn_scores.parquet")
    a = sorted(metrics.roc_auc(df, ["model"]).collect())
    b = sorted(metrics.roc_auc(df.repartition(11), ["model"]).collect())
    assert a == b


def test_tier_bounds(spark):
    values = [0.0999, 0.1, 0.2, 0.3, 0.4, 0.4999, 0.5, 1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "proba double")
    tiers = [r[0] for r in df.select(incentive_tier("proba")).collect()]
    assert tiers == ["fallback", "v01", "v02", "v03", "v04", "v04", "v05", "v05", "fallback", "fallback"]


def test_tiers_never_fall_as_probability_rises(spark):
    df = spark.range(0, 1001).select((F.col("id") / 1000).alias("proba"))
    tiers = [r[0] for r in df.orderBy("proba").select(incentive_tier("proba")).collect()]
    order = ["fallback", "v01", "v02", "v03", "v04", "v05"]
    ranks = [order.index(t) for t in tiers]
    assert ranks == sorted(ranks)


def test_calibration_bins_bounds_go_up(spark):
    df = spark.createDataFrame([("m", 0.1, 1), ("m", 0.0999, 0), ("m", 1.0, 1), ("m", 0.95, 0)],
                               "model string, proba double, target int")
    got = {r.bin: r.n for r in metrics.calibration_table(df, ["model"]).collect()}
    assert got == {0: 1, 1: 1, 9: 2}


EXPECTED = [
    (scores.accuracy, scores.ACCURACY_SQL),
    (scores.weighted_f1, scores.WEIGHTED_F1_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.calibration_table, scores.CALIBRATION_TABLE_SQL),
    (scores.regression_metrics, scores.REGRESSION_METRICS_SQL),
    (scores.incentive_tiers, scores.INCENTIVE_TIERS_SQL),
    (scores.incentive_value_counts, scores.INCENTIVE_VALUE_COUNTS_SQL),
    (scores.incentive_budget_by_region, scores.INCENTIVE_BUDGET_BY_REGION_SQL),
    (scores.top_churn_risk, scores.TOP_CHURN_RISK_SQL),
    (scores.churn_lift_by_decile, scores.CHURN_LIFT_BY_DECILE_SQL),
]


@pytest.mark.parametrize("job,sql", EXPECTED, ids=[j.__name__ for j, _ in EXPECTED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql, approx=1e-9)


def test_lift_deciles_are_balanced(spark, sf_mid):
    out = scores.churn_lift_by_decile(spark, sf_mid)
    sizes = out.groupBy("model").agg(F.min("customers").alias("lo"), F.max("customers").alias("hi"),
                                     F.count("*").alias("k"),
                                     (F.sum(F.col("lift") * F.col("customers")) / F.sum("customers")).alias("avg_lift"))
    for r in sizes.collect():
        assert r.k == 10 and r.hi - r.lo <= 1
        assert r.avg_lift == pytest.approx(1.0)
