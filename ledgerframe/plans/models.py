"""Churn model jobs: feature assembly, logistic regression, tuning, the random forest and scoring.

Models are Spark ML ``PipelineModel`` objects holding the feature assembler, so the
feature order travels with the model. Fitting is distributed by Spark ML (each
iteration aggregates gradients or split statistics across executors); only model
parameters and small metric tables reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from ledgerframe.functions.columns import class_probability, hash_uniform, incentive_tier
from ledgerframe.operators import metrics
from ledgerframe.operators.drift import compare_distributions
from ledgerframe.operators.relational import persisted, spread
from ledgerframe.operators.sampling import split_label
from ledgerframe.plans.customers import (
    CUSTOMER_FEATURES_SQL,
    build_customer_features,
    customer_features,
    demographics,
    master,
    usage,
)
from ledgerframe.session import fresh_path, shared_dir
from ledgerframe.sources.files import read_table, write_run_snapshot
from ledgerframe.sources.models import has_model, load_model, save_model

FEATURES = ["n1", "n2", "n3", "n4_1", "n4_2", "n4_3"]
LABEL = "target"
KEY = "customer_id"
SEED = 42
TEST_FRACTION = 0.2

# The churn forest: 100 trees of depth 2 (Gini impurity, bootstrap, 32 bins).
FOREST = {"numTrees": 100, "maxDepth": 2, "seed": SEED, "impurity": "gini", "bootstrap": True, "maxBins": 32}
# A task keeps a row's weight in every tree while the forest grows, half a kilobyte for a row.
FOREST_ROWS = 500_000

# The tuning grid: regParam x elasticNetParam, smaller values first (ties go to the first).
REG_PARAMS = (0.01, 0.1)
ELASTIC_NETS = (0.0, 0.5, 1.0)
FOLDS = 2
# A fit with many passes starts a task for each partition in every pass; these hold up to so many rows.
FIT_ROWS = 1_000_000


def for_passes(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` (at most ``n_rows``) in one partition for each core, or in more that keep to ``FIT_ROWS`` rows."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // FIT_ROWS)), KEY)


def features_present(cols=FEATURES) -> Column:
    """True when none of ``cols`` is null or NaN."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return ok


def assembler(features=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def logistic_pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    """Feature assembly plus penalized logistic regression with intercept (the tuning grid's model)."""
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param,
                            elasticNetParam=elastic_net, maxIter=100, threshold=0.5)
    return Pipeline(stages=[assembler(), lr])


def forest_pipeline() -> Pipeline:
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, **FOREST)
    return Pipeline(stages=[assembler(), rf])


def with_proba(scored: DataFrame) -> DataFrame:
    """Class-1 probability and predicted class out of a classifier's output columns."""
    return scored.withColumn("proba", class_probability("probability")).withColumn(
        "prediction", F.col("prediction").cast("double"))


def wide_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct wide-table customers with all six features and the label present."""
    wide = read_table(spark, source_dir, "customer_wide").dropDuplicates([KEY])
    return wide.where(features_present(FEATURES + [LABEL])).withColumn(LABEL, F.col(LABEL).cast("double"))


def wide_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide rows with an 80/20 ``split`` decided by seed 42 and the customer id."""
    return wide_rows(spark, source_dir).withColumn("split", split_label(KEY, SEED, TEST_FRACTION))


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six churn features packed in order into one vector (returned as an array)."""
    wide = read_table(spark, source_dir, "customer_wide").where(features_present())
    packed = assembler().transform(wide)
    return packed.select(KEY, vector_to_array("features").alias("features"), LABEL)


REGION_INDICATORS = ["n4_1", "n4_2", "n4_3"]


def logistic_mle_pipeline(features=FEATURES) -> Pipeline:
    """Unpenalized logistic regression with intercept solved by iteratively reweighted least squares.

    Newton steps reach the maximum-likelihood fit in a handful of passes over the
    data (each pass one distributed normal-equation aggregate), against tens to
    hundreds of passes for a first-order optimizer; the fitted probability is the
    model's ``proba`` column. The design must have full rank (see
    :func:`full_rank_features`).
    """
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol=LABEL,
                                      predictionCol="proba", regParam=0.0, maxIter=50, tol=1e-12)
    return Pipeline(stages=[assembler(features), glm])


def full_rank_features(rows: DataFrame, features=FEATURES, one_hot=REGION_INDICATORS) -> list[str]:
    """The features with the last one-hot indicator dropped when the indicators sum to 1 on every row.

    Such indicators add up to the intercept, so the design is singular; without the
    last one the column space, and so every fitted probability, is the same. One
    aggregation decides it.
    """
    total = sum((F.col(c) for c in one_hot), F.lit(0))
    lo, hi = rows.agg(F.min(total), F.max(total)).first()
    if lo == hi == 1:
        return [f for f in features if f != one_hot[-1]]
    return list(features)


def logistic_classifier_pipeline(features=FEATURES, threshold: float = 0.5) -> Pipeline:
    """Assembly, the IRLS logistic fit and a class threshold as one reusable object.

    Applied to raw rows it adds ``proba`` (class-1 probability) and ``prediction``
    (1.0 when ``proba`` is above ``threshold``); the feature order travels with it.
    """
    stages = logistic_mle_pipeline(features).getStages()
    label = SQLTransformer(statement=f"SELECT *, CAST(CASE WHEN proba > {float(threshold)!r} THEN 1 ELSE 0 END "
                                     "AS DOUBLE) AS prediction FROM __THIS__")
    return Pipeline(stages=[*stages, label])


def logistic_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum-likelihood logistic fit on all rows; each row's fitted probability."""
    rows = wide_rows(spark, source_dir)
    with persisted(rows) as kept:
        model = logistic_mle_pipeline(full_rank_features(kept)).fit(kept)
        fitted = model.transform(kept).select(KEY, "proba")
        scored = fitted.withColumn("prediction", F.when(F.col("proba") > 0.5, 1.0).otherwise(0.0))
        path = fresh_path(spark, "logistic_regression_fit")
        scored.write.parquet(path)
    return spark.read.parquet(path)


def churn_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each usage measure and the region move every customer's log-odds of churn from the average.

    An effect is the coefficient of the fit of :func:`logistic_regression_fit` times the distance from
    the mean. The region's indicators count together, since only their sum is determined.
    ``main_reason`` is the greatest effect above 0, the first of equal ones.
    """
    rows = wide_rows(spark, source_dir)
    with persisted(rows) as kept:
        features = full_rank_features(kept)
        fitted = logistic_mle_pipeline(features).fit(kept).stages[-1]
        means = kept.agg(*(F.avg(c).alias(c) for c in features)).first()
    moved = {c: (F.col(c) - means[c]) * float(w) for c, w in zip(features, fitted.coefficients)}
    region = sum((moved.pop(c) for c in REGION_INDICATORS if c in moved), F.lit(0.0))
    effects = {**moved, "region": region}
    out = rows.select(KEY, *(effect.alias(f"{name}_effect") for name, effect in effects.items()))
    greatest = F.greatest(*(F.col(f"{name}_effect") for name in effects))
    reason = F.when(greatest <= 0, F.lit(None))
    for name in effects:
        reason = reason.when(F.col(f"{name}_effect") == greatest, name)
    return out.withColumn("main_reason", reason)


CLASSIFICATION_SCHEMA = StructType([StructField("n_train", LongType()), StructField("n_test", LongType()),
                                    StructField("accuracy", DoubleType()), StructField("f1", DoubleType()),
                                    StructField("auc", DoubleType())])


def _scalar(df: DataFrame, col: str):
    row = df.first()
    return None if row is None else row[col]


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """80/20 split, logistic fit on train, holdout accuracy, weighted F1 and exact AUC.

    Each metric is one distributed aggregation over the holdout; only its scalar
    result comes back to build the one-row report.
    """
    rows = wide_split(spark, source_dir)
    with persisted(rows) as kept:
        train = kept.where(F.col("split") == "train")
        model = logistic_classifier_pipeline(full_rank_features(train)).fit(train)
        test = model.transform(kept.where(F.col("split") == "test"))
        counts = kept.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                          F.count_if(F.col("split") == "test").alias("n_test")).first()
        report = (counts.n_train, counts.n_test, _scalar(metrics.accuracy(test, [], LABEL), "accuracy"),
                  _scalar(metrics.weighted_f1(test, [], LABEL), "f1"),
                  _scalar(metrics.roc_auc(test, [], "proba", LABEL), "auc"))
    return spark.createDataFrame([report], CLASSIFICATION_SCHEMA)


def batch_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wide row with features present, plus the classifier's ``proba`` and ``prediction``.

    The model is the logistic regression of the classification report (fitted on its
    train rows); input columns are kept unchanged.
    """
    with persisted(wide_split(spark, source_dir).where(F.col("split") == "train")) as train:
        model = logistic_classifier_pipeline(full_rank_features(train)).fit(train)
    wide = read_table(spark, source_dir, "customer_wide")
    rows = wide.where(features_present())
    return model.transform(rows).select(*wide.columns, "proba", "prediction")


def assembled_logistic_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Assembly and logistic regression fitted as one object, saved, reloaded and applied to test rows."""
    rows = wide_split(spark, source_dir)
    with persisted(rows.where(F.col("split") == "train")) as train:
        model = logistic_classifier_pipeline(full_rank_features(train)).fit(train)
    path = model_path or fresh_path(spark, "assembled_logistic_model")
    save_model(spark, model, path)
    reloaded = load_model(spark, path)
    test = rows.where(F.col("split") == "test")
    return reloaded.transform(test).select(KEY, "proba", "prediction")


class ExactAuc(Evaluator):
    """Exact ROC AUC of a classifier's margins by grouped counts, without a global sort of all rows."""

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(LABEL, vector_to_array("rawPrediction")[1].alias("margin"))
        auc = _scalar(metrics.roc_auc(scored, [], "margin", LABEL, lo=-8.0, hi=8.0), "auc")
        # Only one label: Spark's own curve has an area there too.
        return BinaryClassificationEvaluator(labelCol=LABEL, numBins=0).evaluate(dataset) if auc is None else auc


def _cross_validation(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Mean two-fold AUC of every grid point on the train part, as ``(reg, net, auc)`` rows."""
    rows = wide_split(spark, source_dir)
    train = rows.where(F.col("split") == "train").withColumn(
        "fold", F.floor(hash_uniform(SEED, F.lit("fold"), F.col(KEY)) * FOLDS).cast("int"))
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).addGrid(
        lr.elasticNetParam, list(ELASTIC_NETS)).build()
    dealt = for_passes(train, read_table(spark, source_dir, "customer_wide").count())
    assembled = assembler().transform(dealt).select("features", LABEL, "fold")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ExactAuc(), foldCol="fold", numFolds=FOLDS,
                        parallelism=len(grid), seed=SEED)
    with persisted(assembled) as kept:
        cv_model = cv.fit(kept)
    return [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m))
            for pm, m in zip(grid, cv_model.avgMetrics)]


def tuning_run(spark: SparkSession, source_dir: str) -> list[tuple]:
    """The grid results ``(reg_param, elastic_net, mean_auc, is_best)`` of the churn tuning run.

    The best point has the greatest mean AUC; ties go to the smaller regParam, then
    the smaller elasticNetParam.
    """
    points = _cross_validation(spark, source_dir)
    best = max(points, key=lambda p: (p[2], -p[0], -p[1]))
    return [(r, e, m, (r, e) == best[:2]) for r, e, m in points]


TUNING_SCHEMA = StructType([StructField("reg_param", DoubleType()), StructField("elastic_net", DoubleType()),
                            StructField("mean_auc", DoubleType()), StructField("is_best", BooleanType())])


def tuning_report(spark: SparkSession, source_dir: str, run: list[tuple] | None = None) -> DataFrame:
    """Mean two-fold ROC AUC of each of the six grid points, with the winner marked.

    ``run`` may be the result of a :func:`tuning_run` that the caller shares between reports.
    """
    return spark.createDataFrame(run or tuning_run(spark, source_dir), TUNING_SCHEMA)


def cross_validate(spark: SparkSession, source_dir: str, run: list[tuple] | None = None) -> DataFrame:
    """Winning grid point by two-fold AUC, refitted on all train rows and scored on the holdout.

    ``run`` as in :func:`tuning_report`.
    """
    reg, net, cv_auc, _ = next(t for t in run or tuning_run(spark, source_dir) if t[3])
    rows = wide_split(spark, source_dir)
    n_rows = read_table(spark, source_dir, "customer_wide").count()
    with persisted(for_passes(rows.where(F.col("split") == "train"), n_rows)) as train:
        model = logistic_pipeline(reg, net).fit(train)
    test = with_proba(model.transform(rows.where(F.col("split") == "test")))
    test_auc = _scalar(metrics.roc_auc(test, [], "proba", LABEL), "auc")
    return spark.createDataFrame([(float(reg), float(net), float(cv_auc), test_auc)], CROSS_VALIDATION_SCHEMA)


CROSS_VALIDATION_SCHEMA = StructType([StructField("reg_param", DoubleType()), StructField("elastic_net", DoubleType()),
                                      StructField("cv_auc", DoubleType()), StructField("test_auc", DoubleType())])


def default_model_path(spark: SparkSession) -> str:
    """Where the churn forest is saved by training and loaded by scoring."""
    return f"{shared_dir(spark)}/models/churn_forest"


def churn_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joinable customers with all six features present (labelled or not)."""
    features = build_customer_features(master(spark, source_dir), usage(spark, source_dir),
                                       demographics(spark, source_dir))
    return features.where(features_present())


def train_churn_forest(rows: DataFrame, model_path: str) -> PipelineModel:
    """Fits the forest pipeline on labelled rows and saves it as the current model at the path.

    Saving publishes a new version that replaces any earlier one as current.
    """
    labelled = rows.where(F.col(LABEL).isNotNull()).withColumn(LABEL, F.col(LABEL).cast("double"))
    dealt = spread(labelled, labelled.count(), [KEY], FOREST_ROWS)
    if dealt is labelled:
        model = forest_pipeline().fit(labelled)
    else:
        # Sorted, since the rows that a tree draws depend on their order.
        with persisted(dealt.select(KEY, *FEATURES, LABEL).sortWithinPartitions(KEY)) as kept:
            model = forest_pipeline().fit(kept)
    save_model(rows.sparkSession, model, model_path)
    return model


def churn_training(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains the churn forest on all labelled customers, saves it, and reports training AUC.

    The AUC is computed with the reloaded model, so the saved copy is what is checked.
    """
    path = model_path or default_model_path(spark)
    rows = churn_feature_rows(spark, source_dir).where(F.col(LABEL).isNotNull())
    with persisted(rows) as kept:
        train_churn_forest(kept, path)
        reloaded = load_model(spark, path)
        scored = with_proba(reloaded.transform(kept))
        train_auc = _scalar(metrics.roc_auc(scored, [], "proba", LABEL), "auc")
        n_rows = kept.count()
    report = (n_rows, FOREST["numTrees"], FOREST["maxDepth"], train_auc)
    return spark.createDataFrame([report], TRAINING_SCHEMA)


TRAINING_SCHEMA = StructType([StructField("n_rows", LongType()), StructField("n_trees", IntegerType()),
                              StructField("max_depth", IntegerType()), StructField("train_auc", DoubleType())])


SELECTION_SCHEMA = ("model string, n_train long, n_test long, accuracy double, f1 double, auc double, "
                    "selected boolean")


def selected_model_path(spark: SparkSession) -> str:
    """Where :func:`churn_model_selection` saves the better model by default."""
    return f"{shared_dir(spark)}/models/churn_selected"


def churn_model_selection(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Fits the churn forest and a logistic regression on the same customers and saves the better one.

    A fifth of the labelled customers, chosen by seed and id, is held out. Both candidates are
    measured there, and the one with the greater AUC is saved with its feature order (the forest
    if they are equal). The model of :func:`churn_training` lies elsewhere and stays. A metric
    is null where the held-out rows do not define it.
    """
    rows = churn_feature_rows(spark, source_dir).where(F.col(LABEL).isNotNull()).withColumns(
        {LABEL: F.col(LABEL).cast("double"), "split": split_label(KEY, SEED, TEST_FRACTION)})
    candidates = []
    with persisted(rows) as kept:
        train, test = (kept.where(F.col("split") == part) for part in ("train", "test"))
        sizes = (train.count(), test.count())
        for name, pipeline in (("forest", forest_pipeline()),
                               ("logistic", logistic_mle_pipeline(full_rank_features(train)))):
            model = pipeline.fit(train)
            scored = model.transform(test)
            if name == "forest":
                scored = scored.withColumn("proba", class_probability("probability")).drop("prediction")
            scored = scored.select(LABEL, "proba", F.when(F.col("proba") > 0.5, 1.0).otherwise(0.0).alias("prediction"))
            candidates.append((name, model, _scalar(metrics.accuracy(scored, [], LABEL), "accuracy"),
                               _scalar(metrics.weighted_f1(scored, [], LABEL), "f1"),
                               _scalar(metrics.roc_auc(scored, [], "proba", LABEL), "auc")))
    best = max(candidates, key=lambda c: -1.0 if c[4] is None else c[4])
    save_model(spark, best[1], model_path or selected_model_path(spark))
    return spark.createDataFrame([(name, *sizes, accuracy, f1, auc, name == best[0])
                                  for name, _, accuracy, f1, auc in candidates], SELECTION_SCHEMA)


def feature_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the customers due for scoring differ from those of the wide training table, for each feature."""
    training = read_table(spark, source_dir, "customer_wide").dropDuplicates([KEY])
    return compare_distributions(training, customer_features(spark, source_dir), FEATURES).select(
        "feature", F.col("n_first").alias("n_training"), F.col("n_second").alias("n_scoring"),
        F.col("mean_first").alias("mean_training"), F.col("mean_second").alias("mean_scoring"), "ks")


def load_or_train(spark: SparkSession, source_dir: str, model_path: str) -> PipelineModel:
    """Loads the saved churn model; trains and saves it first if none exists yet."""
    if not has_model(spark, model_path):
        train_churn_forest(churn_feature_rows(spark, source_dir), model_path)
    return load_model(spark, model_path)


def churn_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> PipelineModel:
    """The churn model saved at ``model_path``, which must exist; by default one is trained if needed."""
    if model_path is None:
        return load_or_train(spark, source_dir, default_model_path(spark))
    if not has_model(spark, model_path):
        raise FileNotFoundError(f"no saved model at {model_path}")
    return load_model(spark, model_path)


def forest_feature_importance(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved churn forest's feature importances (impurity drop, summing to 1) in feature order."""
    assembly, forest = churn_model(spark, source_dir, model_path).stages
    rows = [(i, name, float(forest.featureImportances[i - 1])) for i, name in enumerate(assembly.getInputCols(), 1)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def score_incentives(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``customer_id, proba, incentive`` for feature rows scored by the churn model."""
    scored = with_proba(model.transform(rows))
    return scored.select(KEY, "proba", incentive_tier("proba").alias("incentive"))


def churn_incentives(spark: SparkSession, source_dir: str, model_path: str | None = None,
                     output_base: str | None = None) -> DataFrame:
    """Scores every joinable customer with the saved forest and writes incentive tiers.

    Writes to a new ``run_<timestamp>`` folder under ``output_base`` (never over an
    earlier run) and returns the written rows.
    """
    model = churn_model(spark, source_dir, model_path)
    result = score_incentives(model, churn_feature_rows(spark, source_dir))
    base = output_base or f"{shared_dir(spark)}/churn_incentives"
    path = write_run_snapshot(result, base)
    return spark.read.parquet(path)

ASSEMBLE_FEATURES_SQL = """
SELECT customer_id, [CAST(n1 AS DOUBLE), n2, n3, n4_1, n4_2, n4_3]::DOUBLE[] AS features, target
FROM customer_wide
WHERE n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL AND n4_1 IS NOT NULL AND n4_2 IS NOT NULL
  AND n4_3 IS NOT NULL AND NOT isnan(n1) AND NOT isnan(n2) AND NOT isnan(n3)
"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), w AS (SELECT DISTINCT * FROM customer_wide), v AS (
  SELECT 'n1' AS feature, CAST(n1 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n1', n1, 0, 1 FROM f
  UNION ALL
  SELECT 'n2' AS feature, CAST(n2 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n2', n2, 0, 1 FROM f
  UNION ALL
  SELECT 'n3' AS feature, CAST(n3 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n3', n3, 0, 1 FROM f
  UNION ALL
  SELECT 'n4_1' AS feature, CAST(n4_1 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n4_1', n4_1, 0, 1 FROM f
  UNION ALL
  SELECT 'n4_2' AS feature, CAST(n4_2 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n4_2', n4_2, 0, 1 FROM f
  UNION ALL
  SELECT 'n4_3' AS feature, CAST(n4_3 AS DOUBLE) AS v, 1 AS t, 0 AS s FROM w UNION ALL SELECT 'n4_3', n4_3, 0, 1 FROM f
), present AS (SELECT * FROM v WHERE v IS NOT NULL AND NOT isnan(v)),
running AS (
  SELECT DISTINCT feature, v, sum(t) OVER upto AS ct, sum(s) OVER upto AS cs, sum(t) OVER whole AS nt,
         sum(s) OVER whole AS ns
  FROM present WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
), distance AS (SELECT feature, max(abs(ct / nullif(nt, 0) - cs / nullif(ns, 0))) AS ks FROM running GROUP BY feature)
SELECT feature, CAST(sum(t) AS BIGINT) AS n_training, CAST(sum(s) AS BIGINT) AS n_scoring,
       avg(v) FILTER (WHERE t = 1) AS mean_training, avg(v) FILTER (WHERE s = 1) AS mean_scoring, any_value(ks) AS ks
FROM present JOIN distance USING (feature) GROUP BY feature
"""
