"""Operators checked against Spark's own evaluators and pandas, plus small relational cases."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerframe.operators import metrics, profile, relational
from ledgerframe.operators.udfs import add_square, map_rows
from ledgerframe.sources.records import from_records


@pytest.fixture(scope="module")
def scored(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/churn_scores.parquet")


def test_classification_metrics_agree_with_spark_evaluators(scored):
    for model in [r.model for r in scored.select("model").distinct().collect()]:
        rows = scored.where((F.col("model") == model) & F.col("prediction").isNotNull()).withColumn(
            "label", F.col("target").cast("double"))
        mine_acc = metrics.accuracy(rows, []).first().accuracy
        mine_f1 = metrics.weighted_f1(rows, []).first().f1
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
        assert mine_acc == pytest.approx(ev.evaluate(rows, {ev.metricName: "accuracy"}), abs=1e-12)
        assert mine_f1 == pytest.approx(ev.evaluate(rows, {ev.metricName: "f1"}), abs=1e-12)
        present = rows.where(~F.isnan("proba")).withColumn("raw", F.col("proba"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(present)
        assert metrics.roc_auc(present, []).first().auc == pytest.approx(auc, abs=1e-12)


def test_regression_metrics_agree_with_spark_evaluator(spark, sf_mid):
    vals = spark.read.parquet(f"{sf_mid}/valuations.parquet").where(F.col("prediction").isNotNull())
    for model in [r.model for r in vals.select("model").distinct().collect()]:
        rows = vals.where(F.col("model") == model)
        mine = metrics.regression_metrics(rows, []).first()
        ev = RegressionEvaluator(labelCol="median_house_value", predictionCol="prediction")
        for name in ("mse", "mae", "rmse", "r2"):
            assert mine[name] == pytest.approx(ev.evaluate(rows, {ev.metricName: name}), rel=1e-9)


def test_drop_nulls_and_value_counts_agree_with_pandas(spark, odd_dir):
    housing = spark.read.parquet(f"{odd_dir}/housing.parquet")
    pdf = housing.toPandas()
    assert relational.drop_nulls(housing).count() == len(pdf.dropna())
    counts = {r.proximity: r.n for r in profile.value_counts(housing, "proximity").collect()}
    assert counts == pdf["proximity"].value_counts().to_dict()


def test_column_means_and_deviations(spark):
    df = spark.createDataFrame([(1.0, "2"), (3.0, "x"), (None, "4")], "a double, b string")
    means = profile.column_means(df).first()
    devs = profile.column_stddevs(df).first()
    assert (means.a, means.b) == (2.0, 3.0)
    assert devs.a == pytest.approx(2 ** 0.5) and devs.b == pytest.approx(2 ** 0.5)
    single = spark.createDataFrame([(1.0,)], "a double")
    assert profile.column_stddevs(single).first().a is None


def test_records_keep_declared_schema(spark):
    schema = StructType([StructField("random", IntegerType(), nullable=False)])
    df = from_records(spark, [(i % 11,) for i in range(100)], schema, partitions=4)
    assert df.schema == schema and df.rdd.getNumPartitions() == 4
    inferred = from_records(spark, [{"a": 1, "b": "x"}, {"a": 2, "b": None}])
    assert dict(inferred.dtypes) == {"a": "bigint", "b": "string"}


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, 3, "a"), (2, 3, "b"), (3, 1, None)], "x int, y int, z string")
    assert [r.x for r in relational.sort_rows(df, ["y", "x"], descending=True).collect()] == [2, 1, 3]
    assert relational.select_columns(df, first_n=2).columns == ["x", "y"]
    assert relational.rename_columns(df, {"x": "X"}).columns == ["X", "y", "z"]
    assert relational.rename_columns(df, names=["p", "q", "r"]).columns == ["p", "q", "r"]
    cast = relational.cast_columns(spark.createDataFrame([("7",), ("x",)], "v string"), {"v": "int"})
    assert [r.v for r in cast.collect()] == [7, None]
    summed = relational.group_sum(df, ["y"])
    assert sorted(summed.collect()) == [(1, 3), (3, 3)]
    collide = spark.createDataFrame([(1, 2, 3, 4)], "a int, A int, b int, a_2 int").toDF("a", "A", "b", "a")
    assert relational.disambiguate_columns(collide).columns == ["a", "A_2", "b", "a_3"]
    parts = relational.split_table(df, {"left": ["x"], "right": ["x", "z"]})
    assert parts["left"].columns == ["x"] and parts["right"].count() == 3
    assert relational.sql_query(df, "t", "SELECT x FROM t WHERE y = :y", {"y": 3}).count() == 2


def test_user_functions(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, float("nan"))], "id long, v double")
    squared = {r.id: r.sq for r in add_square(df, "v", "sq").collect()}
    assert squared[1] == 9.0 and squared[2] is None and squared[3] != squared[3]
    doubled = map_rows(df, lambda b: pd.DataFrame({"id": b["id"] * 2}), "id long")
    assert sorted(r.id for r in doubled.collect()) == [2, 4, 6]


def test_square_is_float_even_for_integer_results(spark):
    df = spark.createDataFrame([(1, 2)], "id long, v int")
    out = add_square(df, "v", "sq")
    assert dict(out.dtypes)["sq"] == "float" and out.first().sq == 4.0
