"""Model jobs checked against NumPy solves, reloads and the reports' own laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.plans import housing, models
from ledgerframe.sources.models import load_model


def newton_logistic(x, y, iters=100):
    """Maximum-likelihood logistic fit by Newton steps (pseudo-inverse for collinear columns)."""
    xb = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (y - p)
        hess = xb.T @ (xb * (p * (1 - p))[:, None])
        step = np.linalg.pinv(hess) @ grad
        w += step
        if np.abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-xb @ w))


def test_logistic_fit_matches_newton(spark, sf_small):
    out = models.logistic_regression_fit(spark, sf_small).toPandas().set_index("customer_id")
    rows = models.wide_rows(spark, sf_small).toPandas().set_index("customer_id")
    want = newton_logistic(rows[models.FEATURES].to_numpy(float), rows["target"].to_numpy(float))
    got = out.loc[rows.index, "proba"].to_numpy()
    assert np.allclose(got, want, rtol=1e-4, atol=1e-7)
    assert abs(got.mean() - rows["target"].mean()) < 1e-6
    assert ((out["proba"] > 0.5) == (out["prediction"] == 1.0)).all()


def test_least_squares_matches_numpy(spark, sf_small):
    coef = {r.term: r for r in housing.linear_regression_fit(spark, sf_small).collect()}
    rows = housing.complete_rows(spark, sf_small).toPandas()
    xb = np.column_stack([np.ones(len(rows)), rows["longitude"], rows["latitude"]])
    beta, *_ = np.linalg.lstsq(xb, rows["median_house_value"].to_numpy(), rcond=None)
    assert coef["intercept"].coefficient == pytest.approx(beta[0], rel=1e-6)
    assert coef["longitude"].coefficient == pytest.approx(beta[1], rel=1e-6)
    assert coef["latitude"].coefficient == pytest.approx(beta[2], rel=1e-6)
    assert coef["latitude"].n_rows == len(rows)


def test_regression_jobs_match_closed_form(spark, sf_small):
    assert_same(housing.linear_regression_fit(spark, sf_small), sf_small, housing.LINEAR_REGRESSION_FIT_SQL,
                approx=1e-6)
    assert_same(housing.model_roundtrip(spark, sf_small), sf_small, housing.MODEL_ROUNDTRIP_SQL, approx=1e-6)
    assert_same(housing.regression_report(spark, sf_small), sf_small, housing.REGRESSION_REPORT_SQL, approx=1e-6)


def test_regression_report_laws(spark, sf_mid):
    r = housing.regression_report(spark, sf_mid).first()
    assert r.rmse == pytest.approx(r.mse ** 0.5) and r.mae <= r.rmse and r.r2 <= 1
    assert 0.28 <= r.n_test / (r.n_train + r.n_test) <= 0.32


def test_classification_report_laws(spark, sf_mid):
    r = models.classification_report(spark, sf_mid).first()
    n = models.wide_rows(spark, sf_mid).count()
    assert r.n_train + r.n_test == n
    assert 0.18 <= r.n_test / n <= 0.22 and r.auc >= 0.70
    assert 0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1


def test_assembled_model_reloads_identically(spark, sf_small, scratch):
    path = f"{scratch}/assembled"
    first = models.assembled_logistic_model(spark, sf_small, model_path=path)
    reloaded = load_model(spark, path)
    rows = models.wide_split(spark, sf_small).where(F.col("split") == "test")
    again = reloaded.transform(rows).select("customer_id", "proba", "prediction")
    assert sorted(first.collect()) == sorted(again.collect())


def test_tuning_winner_has_best_mean(spark, sf_small):
    run = models.tuning_run(spark, sf_small)
    report = models.tuning_report(spark, sf_small, run).collect()
    assert len(report) == 6 and sum(r.is_best for r in report) == 1
    best = next(r for r in report if r.is_best)
    assert best.mean_auc == max(r.mean_auc for r in report)
    cv = models.cross_validate(spark, sf_small, run).first()
    assert (cv.reg_param, cv.elastic_net, cv.cv_auc) == (best.reg_param, best.elastic_net, best.mean_auc)


def test_tuning_follows_the_table(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/customer_wide.parquet")
    found = []
    for part in (rows, rows.withColumn("target", 1 - F.col("target")).where("customer_id % 3 > 0")):
        part.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/changing/customer_wide.parquet")
        found.append([r.mean_auc for r in models.tuning_report(spark, f"{scratch}/changing").collect()])
    assert found[0] != found[1]


def test_missing_model_is_an_error(spark, sf_small, scratch):
    with pytest.raises(FileNotFoundError):
        models.churn_incentives(spark, sf_small, model_path=f"{scratch}/no_such_model")


def test_churn_training_and_scoring(spark, sf_mid, scratch):
    model_path = f"{scratch}/forest"
    report = models.churn_training(spark, sf_mid, model_path=model_path).first()
    assert (report.n_trees, report.max_depth) == (100, 2)
    if report.n_rows >= 10_000:
        assert report.train_auc >= 0.65
    out = models.churn_incentives(spark, sf_mid, model_path=model_path, output_base=f"{scratch}/runs")
    again = models.churn_incentives(spark, sf_mid, model_path=model_path, output_base=f"{scratch}/runs")
    assert sorted(out.collect()) == sorted(again.collect())
    assert out.count() == out.select("customer_id").distinct().count()
    assert out.where((F.col("proba") < 0) | (F.col("proba") > 1)).count() == 0
    runs = [d for d in os.listdir(f"{scratch}/runs") if d.startswith("run_")]
    assert len(runs) == 2


def test_imputation_and_scaling(spark, odd_dir):
    assert_same(housing.impute_missing(spark, odd_dir), odd_dir, housing.IMPUTE_MISSING_SQL, approx=1e-9)
    assert_same(housing.standardize(spark, odd_dir), odd_dir, housing.STANDARDIZE_SQL, approx=1e-9)
    assert_same(housing.encode_categories(spark, odd_dir), odd_dir, housing.ENCODE_CATEGORIES_SQL)
    assert_same(housing.housing_drop_nulls(spark, odd_dir), odd_dir, housing.HOUSING_DROP_NULLS_SQL)
    assert_same(housing.housing_value_by_proximity(spark, odd_dir), odd_dir,
                housing.HOUSING_VALUE_BY_PROXIMITY_SQL, approx=1e-9)


def test_median_fill_is_a_rank_median(spark, sf_mid):
    filled = housing.median_impute(spark, sf_mid)
    raw = spark.read.parquet(f"{sf_mid}/housing.parquet")
    for c in housing.IMPUTED:
        present = raw.where(F.col(c).isNotNull() & ~F.isnan(c)).select(c).toPandas()[c].sort_values().to_numpy()
        missing_ids = raw.where(F.col(c).isNull() | F.isnan(c)).select("house_id")
        fills = {r[0] for r in filled.join(missing_ids, "house_id").select(c).distinct().collect()}
        assert len(fills) == 1
        value = fills.pop()
        n = len(present)
        lo, hi = np.searchsorted(present, value, "left"), np.searchsorted(present, value, "right")
        assert lo <= (0.5 + 0.001) * n and hi >= (0.5 - 0.001) * n


def test_full_rank_features_drop_only_a_complete_one_hot(spark):
    complete = spark.createDataFrame([(1, 0, 0), (0, 1, 0), (0, 0, 1)], "n4_1 int, n4_2 int, n4_3 int")
    partial = spark.createDataFrame([(1, 0, 0), (0, 0, 0)], "n4_1 int, n4_2 int, n4_3 int")
    assert models.full_rank_features(complete) == ["n1", "n2", "n3", "n4_1", "n4_2"]
    assert models.full_rank_features(partial) == models.FEATURES


def test_batch_score_keeps_columns_and_laws(spark, sf_small):
    out = models.batch_score(spark, sf_small)
    wide = spark.read.parquet(f"{sf_small}/customer_wide.parquet")
    assert out.dtypes == wide.dtypes + [("proba", "double"), ("prediction", "double")]
    assert out.where((F.col("proba") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    spread = out.groupBy(*models.FEATURES).agg((F.max("proba") - F.min("proba")).alias("d"))
    assert spread.where(F.col("d") > 0).count() == 0


def test_assembled_features_match_expected_sql(spark, odd_dir):
    assert_same(models.assemble_features(spark, odd_dir), odd_dir, models.ASSEMBLE_FEATURES_SQL)


def test_forest_importance_finds_the_deciding_feature(spark, sf_small, scratch):
    rows = spark.range(600).selectExpr("id AS customer_id", "id % 7 / 7D AS n1", "id % 100 / 100D AS n2", "0D AS n3",
                                       "1 AS n4_1", "0 AS n4_2", "0 AS n4_3", "int(id % 100 > 60) AS target")
    path = f"{scratch}/importance_forest"
    models.train_churn_forest(rows, path)
    found = models.forest_feature_importance(spark, sf_small, path).orderBy("position").collect()
    assert [r.feature for r in found] == models.FEATURES
    assert abs(sum(r.importance for r in found) - 1) < 1e-9
    assert found[1].importance > 0.5 and all(r.importance == 0 for r in found[2:])


def test_selection_saves_the_better_model_beside_the_forest(spark, sf_mid, scratch):
    models.churn_training(spark, sf_mid, f"{scratch}/forest")
    before = os.listdir(f"{scratch}/forest")
    rows = {r.model: r for r in models.churn_model_selection(spark, sf_mid, f"{scratch}/selected").collect()}
    assert set(rows) == {"forest", "logistic"} and os.listdir(f"{scratch}/forest") == before
    best = max(rows.values(), key=lambda r: (r.auc, r.model == "forest"))
    assert [r.model for r in rows.values() if r.selected] == [best.model]
    total = models.churn_feature_rows(spark, sf_mid).where("target IS NOT NULL").count()
    for r in rows.values():
        assert r.n_train + r.n_test == total and 0.18 < r.n_test / total < 0.22
        assert r.auc >= 0.7 and 0 < r.f1 <= 1 and r.accuracy > 0.5
    assembly = load_model(spark, f"{scratch}/selected").stages[0]
    assert assembly.getInputCols() == models.FEATURES[:len(assembly.getInputCols())]


def test_large_forests_train_on_dealt_rows(spark, sf_small, scratch, monkeypatch):
    """Many customers are dealt out over tasks, and the forest is the same each time."""
    monkeypatch.setattr(models, "FOREST_ROWS", 100)
    sizes, found = [], []
    fit = Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: sizes.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    rows = spark.range(1_000).selectExpr("id AS customer_id", "id % 7 / 7D AS n1", "id % 100 / 100D AS n2", "0D AS n3",
                                         "1 AS n4_1", "0 AS n4_2", "0 AS n4_3", "int(id % 100 > 60) AS target")
    for name in ("first", "second"):
        models.train_churn_forest(rows, f"{scratch}/dealt_{name}")
        found.append(models.forest_feature_importance(spark, sf_small, f"{scratch}/dealt_{name}").collect())
    assert sizes == [10, 10] and found[0] == found[1]


def test_fits_with_many_passes_get_few_tasks(spark):
    rows = spark.range(1_000).withColumnRenamed("id", models.KEY).repartition(50)
    cores = spark.sparkContext.defaultParallelism
    assert models.for_passes(rows, 1_000).rdd.getNumPartitions() == cores
    assert models.for_passes(rows, 20 * models.FIT_ROWS).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("labels", ["id % 2", "0", "1"])
def test_margin_auc_equals_that_of_spark(spark, labels):
    rows = spark.range(500).selectExpr(f"double({labels}) AS target", "(id * 37 % 101 - 50) / 4D + id % 2 AS m").select(
        "target", array_to_vector(F.array(-F.col("m"), "m")).alias("rawPrediction"))
    known = BinaryClassificationEvaluator(labelCol="target", numBins=0).evaluate(rows)
    assert abs(models.ExactAuc().evaluate(rows) - known) < 1e-12
