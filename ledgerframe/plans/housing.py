"""House-value jobs: cleaning, imputation, scaling, category encoding and least-squares models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerframe.operators import metrics
from ledgerframe.operators.relational import drop_nulls, persisted
from ledgerframe.operators.sampling import exact_split, split_label
from ledgerframe.session import fresh_path
from ledgerframe.sources.files import read_csv, read_table, write_csv
from ledgerframe.sources.models import load_model, save_model

KEY = "house_id"
LABEL = "median_house_value"
COORDINATES = ["longitude", "latitude"]
IMPUTED = ["bedrooms", "median_income"]
SEED = 42


def housing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "housing")


def complete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct housing rows with no null or NaN in any column."""
    return drop_nulls(housing(spark, source_dir).dropDuplicates([KEY]))


def least_squares_pipeline(features=COORDINATES) -> Pipeline:
    """Ordinary least squares with intercept, solved exactly (normal equations).

    Features are centered first (a fitted mean-shift stage kept in the pipeline), which
    keeps the normal equations well conditioned for coordinates far from zero; the
    slopes are unchanged and the intercept is recovered for the raw features.
    """
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal",
                          standardization=False)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="raw_features"),
                            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                                           withStd=False),
                            lr])


def raw_coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    """Intercept and slopes of a fitted least-squares pipeline, for the uncentered features."""
    center, lr = model.stages[1], model.stages[2]
    slopes = [float(c) for c in lr.coefficients]
    intercept = float(lr.intercept) - sum(c * float(m) for c, m in zip(slopes, center.mean.toArray()))
    return intercept, slopes


COEFFICIENT_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()),
                                 StructField("n_rows", LongType())])


def linear_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of house value on longitude and latitude, with row count."""
    rows = complete_rows(spark, source_dir)
    with persisted(rows) as kept:
        model = least_squares_pipeline().fit(kept)
        n = kept.count()
    intercept, slopes = raw_coefficients(model)
    terms = [("intercept", intercept, n)] + [(name, c, n) for name, c in zip(COORDINATES, slopes)]
    return spark.createDataFrame(terms, COEFFICIENT_SCHEMA)


def model_roundtrip(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Fits the least-squares model, saves it as the current model at the path, reloads it and scores all blocks.

    Saving publishes a new model version that replaces any earlier one as current;
    earlier versions stay on disk for their readers.
    """
    model = least_squares_pipeline().fit(complete_rows(spark, source_dir))
    path = model_path or fresh_path(spark, "house_value_model")
    save_model(spark, model, path)
    reloaded = load_model(spark, path)
    present = F.lit(True)
    for c in COORDINATES:
        present = present & F.col(c).isNotNull() & ~F.isnan(c)
    rows = housing(spark, source_dir).where(present)
    return reloaded.transform(rows).select(KEY, "prediction")


def regression_report(spark: SparkSession, source_dir: str, test_fraction: float = 0.3) -> DataFrame:
    """Drop incomplete rows, split 70/30 by seed and id, fit on train, report holdout errors."""
    rows = complete_rows(spark, source_dir).withColumn("split", split_label(KEY, SEED, test_fraction))
    with persisted(rows) as kept:
        model = least_squares_pipeline().fit(kept.where(F.col("split") == "train"))
        test = model.transform(kept.where(F.col("split") == "test"))
        errors = metrics.regression_metrics(test, [], LABEL).first()
        counts = kept.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                          F.count_if(F.col("split") == "test").alias("n_test")).first()
    report = (counts.n_train, counts.n_test) + ((errors.mse, errors.mae, errors.rmse, errors.r2) if errors
                                                else (None, None, None, None))
    return spark.createDataFrame([report], REGRESSION_REPORT_SCHEMA)


REGRESSION_REPORT_SCHEMA = StructType([StructField("n_train", LongType()), StructField("n_test", LongType()),
                                       StructField("mse", DoubleType()), StructField("mae", DoubleType()),
                                       StructField("rmse", DoubleType()), StructField("r2", DoubleType())])


ESTIMATE_FEATURES = [*COORDINATES, "median_age", "rooms", "bedrooms", "population", "households", "median_income"]
ESTIMATE_FOLDS = 5


def house_value_pipeline(rows: DataFrame) -> Pipeline:
    """Least squares on all features, ready to be fitted on ``rows`` and applied to raw housing rows.

    Its first stage holds what ``rows`` teach about preparing features: the mean of the finite values,
    which replaces missing and infinite ones, and the categories of ``proximity``. The first category
    has no indicator, and one not met in ``rows`` has 0 in all.
    """
    finite = {c: f"CASE WHEN abs({c}) < double('infinity') THEN {c} END" for c in ESTIMATE_FEATURES}
    known = rows.agg(*(F.avg(F.expr(value)).alias(c) for c, value in finite.items()),
                     F.array_sort(F.collect_set("proximity")).alias("categories")).first()
    prepared = [f"coalesce({value}, double('{known[c] or 0.0!r}')) AS known_{c}" for c, value in finite.items()]
    # Categories are written as hexadecimal UTF-8, so that any text is safe in the statement.
    prepared += [f"CASE WHEN encode(proximity, 'UTF-8') = X'{name.encode().hex()}' THEN 1.0D ELSE 0.0D END AS is_{i}"
                 for i, name in enumerate(known["categories"][1:], 1)]
    names = [p.rsplit(" ", 1)[1] for p in prepared]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(prepared)} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="estimate", regParam=0.0,
                         solver="normal", standardization=False, tol=1e-12, maxIter=1000)])


def house_value_estimates(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Every block's value as estimated by a model that has not learned from its fold.

    The fold is the id modulo 5. A model of all rows is saved at ``model_path`` for valuing other blocks.
    An estimate is null if all blocks are in one fold.
    """
    rows = housing(spark, source_dir).dropDuplicates([KEY]).where(F.abs(LABEL) < float("inf"))
    rows = rows.withColumn("fold", F.pmod(F.col(KEY), F.lit(ESTIMATE_FOLDS)).cast("int"))
    wanted = [KEY, "fold", LABEL, "estimate"]
    path = fresh_path(spark, "house_value_estimates")
    with persisted(rows) as kept:
        sizes = {r["fold"]: r["count"] for r in kept.groupBy("fold").count().collect()}
        estimates = kept.limit(0).withColumn("estimate", F.lit(None).cast("double")).select(*wanted)
        for fold in sizes:
            own, others = kept.where(F.col("fold") == fold), kept.where(F.col("fold") != fold)
            valued = (house_value_pipeline(others).fit(others).transform(own) if len(sizes) > 1
                      else own.withColumn("estimate", F.lit(None).cast("double")))
            estimates = estimates.unionByName(valued.select(*wanted))
        if sizes:
            save_model(spark, house_value_pipeline(kept).fit(kept), model_path or fresh_path(spark, "house_value_all"))
        estimates.write.parquet(path)
    return spark.read.parquet(path)


def exact_split_housing(spark: SparkSession, source_dir: str, test_fraction: float = 0.3) -> DataFrame:
    """Distinct blocks split with exactly ceil(0.3 n) test rows, decided by seed 42 and id."""
    rows = housing(spark, source_dir).select(KEY).distinct()
    return exact_split(rows, KEY, SEED, test_fraction).select(KEY, "split")


def _impute(spark: SparkSession, source_dir: str, strategy: str, relative_error: float = 0.001) -> DataFrame:
    rows = housing(spark, source_dir)
    imputer = Imputer(strategy=strategy, inputCols=IMPUTED, outputCols=IMPUTED, relativeError=relative_error)
    return imputer.fit(rows).transform(rows).select(KEY, *IMPUTED)


def impute_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or NaN bedrooms and income replaced by the column mean over present values."""
    return _impute(spark, source_dir, "mean")


def median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or NaN bedrooms and income replaced by an approximate column median (rank error 1e-4)."""
    return _impute(spark, source_dir, "median", relative_error=0.0001)


def encode_categories(spark: SparkSession, source_dir: str, col: str = "proximity") -> DataFrame:
    """Learns the categories of a text column (sorted) and one-hot encodes them; none dropped."""
    rows = housing(spark, source_dir)
    indexer = StringIndexer(inputCol=col, outputCol="_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
    model = indexer.fit(rows)
    k = len(model.labels)
    indexed = model.transform(rows)
    index = F.when(F.col(col).isNotNull() & (F.col("_idx") < k), F.col("_idx").cast("int"))
    out = indexed.withColumn("category_index", index)
    onehot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.when(i == F.col("category_index"), 1.0).otherwise(0.0)) if k else F.array()
    return out.select(KEY, col, "category_index", onehot.cast("array<double>").alias("onehot"))


def standardize(spark: SparkSession, source_dir: str, cols=("n1", "n2", "n3")) -> DataFrame:
    """Usage measures of the wide table scaled to zero mean and unit sample deviation.

    Mean and deviation come from one aggregation over present values; a zero or
    undefined deviation gives 0.0 for present values; null and NaN stay null.
    """
    wide = read_table(spark, source_dir, "customer_wide")
    present = {c: F.when(~F.isnan(c), F.col(c)) for c in cols}
    stats = wide.agg(*[F.avg(present[c]).alias(f"m_{c}") for c in cols],
                     *[F.stddev_samp(present[c]).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None or s == 0 or m is None:
            z = F.when(present[c].isNotNull(), F.lit(0.0))
        else:
            z = (present[c] - F.lit(m)) / F.lit(s)
        out.append(z.alias(f"z_{c}"))
    return wide.select("customer_id", *out)


def housing_drop_nulls(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Housing rows without null or NaN, written as CSV with a header and read back typed."""
    rows = housing(spark, source_dir)
    clean = drop_nulls(rows)
    path = output_path or fresh_path(spark, "housing_clean_csv")
    write_csv(clean, path)
    return read_csv(spark, path, rows.schema)


def housing_value_by_proximity(spark: SparkSession, source_dir: str) -> DataFrame:
    """House value and income summary per proximity category (repeated rows count once)."""
    rows = housing(spark, source_dir).dropDuplicates([KEY])
    income = F.when(~F.isnan("median_income"), F.col("median_income"))
    return rows.groupBy("proximity").agg(
        F.count("*").alias("blocks"), F.avg(LABEL).alias("mean_value"), F.min(LABEL).alias("min_value"),
        F.max(LABEL).alias("max_value"), F.avg(income).alias("mean_income"))


# Expected-result SQL (DuckDB dialect) for the housing jobs with exactly stated results.
_COMPLETE_SQL = """SELECT DISTINCT * FROM housing WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT isnan(median_age) AND NOT isnan(rooms)
  AND NOT isnan(bedrooms) AND NOT isnan(population) AND NOT isnan(households) AND NOT isnan(median_income)
  AND NOT isnan(median_house_value)"""

_OLS_SQL = """SELECT count(*) AS n, avg(longitude) AS mx1, avg(latitude) AS mx2, avg(median_house_value) AS my,
       covar_pop(longitude, longitude) AS c11, covar_pop(latitude, latitude) AS c22,
       covar_pop(longitude, latitude) AS c12, covar_pop(longitude, median_house_value) AS c1y,
       covar_pop(latitude, median_house_value) AS c2y"""

_COEF_SQL = """(c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
       (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2"""

LINEAR_REGRESSION_FIT_SQL = f"""
WITH s AS ({_OLS_SQL} FROM ({_COMPLETE_SQL})), b AS (SELECT *, {_COEF_SQL} FROM s)
SELECT 'intercept' AS term, my - b1 * mx1 - b2 * mx2 AS coefficient, CAST(n AS BIGINT) AS n_rows FROM b
UNION ALL SELECT 'longitude', b1, CAST(n AS BIGINT) FROM b
UNION ALL SELECT 'latitude', b2, CAST(n AS BIGINT) FROM b
"""

MODEL_ROUNDTRIP_SQL = f"""
WITH s AS ({_OLS_SQL} FROM ({_COMPLETE_SQL})), b AS (SELECT *, {_COEF_SQL} FROM s)
SELECT house_id, (my - b1 * mx1 - b2 * mx2) + b1 * longitude + b2 * latitude AS prediction
FROM housing, b WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
"""

_SPLIT_SQL = ("CASE WHEN (CAST(('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 15)) AS BIGINT) + 0.5)"
              " / 1152921504606846976e0 < 3e-1 THEN 'test' ELSE 'train' END")

REGRESSION_REPORT_SQL = f"""
WITH c AS (SELECT *, {_SPLIT_SQL} AS split FROM ({_COMPLETE_SQL})),
s AS ({_OLS_SQL} FROM c WHERE split = 'train'), b AS (SELECT *, {_COEF_SQL} FROM s),
p AS (SELECT c.median_house_value AS y, (my - b1 * mx1 - b2 * mx2) + b1 * longitude + b2 * latitude AS yhat
      FROM c, b WHERE split = 'test')
SELECT (SELECT CAST(count(*) AS BIGINT) FROM c WHERE split = 'train') AS n_train,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE split = 'test') AS n_test,
       avg(pow(yhat - y, 2)) AS mse, avg(abs(yhat - y)) AS mae, sqrt(avg(pow(yhat - y, 2))) AS rmse,
       1 - sum(pow(yhat - y, 2)) / (var_pop(y) * count(*)) AS r2
FROM p
"""

IMPUTE_MISSING_SQL = """
WITH m AS (SELECT avg(bedrooms) FILTER (WHERE NOT isnan(bedrooms)) AS mb,
                  avg(median_income) FILTER (WHERE NOT isnan(median_income)) AS mi FROM housing)
SELECT house_id, CASE WHEN bedrooms IS NULL OR isnan(bedrooms) THEN mb ELSE bedrooms END AS bedrooms,
       CASE WHEN median_income IS NULL OR isnan(median_income) THEN mi ELSE median_income END AS median_income
FROM housing, m
"""

STANDARDIZE_SQL = """
WITH s AS (SELECT avg(n1) FILTER (WHERE NOT isnan(n1)) AS m1, stddev_samp(n1) FILTER (WHERE NOT isnan(n1)) AS s1,
                  avg(n2) FILTER (WHERE NOT isnan(n2)) AS m2, stddev_samp(n2) FILTER (WHERE NOT isnan(n2)) AS s2,
                  avg(n3) FILTER (WHERE NOT isnan(n3)) AS m3, stddev_samp(n3) FILTER (WHERE NOT isnan(n3)) AS s3
           FROM customer_wide)
SELECT customer_id,
       CASE WHEN n1 IS NULL OR isnan(n1) THEN NULL WHEN coalesce(s1, 0) = 0 THEN 0e0 ELSE (n1 - m1) / s1 END AS z_n1,
       CASE WHEN n2 IS NULL OR isnan(n2) THEN NULL WHEN coalesce(s2, 0) = 0 THEN 0e0 ELSE (n2 - m2) / s2 END AS z_n2,
       CASE WHEN n3 IS NULL OR isnan(n3) THEN NULL WHEN coalesce(s3, 0) = 0 THEN 0e0 ELSE (n3 - m3) / s3 END AS z_n3
FROM customer_wide, s
"""

ENCODE_CATEGORIES_SQL = """
WITH c AS (SELECT proximity AS cat, CAST(row_number() OVER (ORDER BY proximity) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT proximity FROM housing WHERE proximity IS NOT NULL)),
k AS (SELECT count(*) AS k FROM c)
SELECT h.house_id, h.proximity, c.idx AS category_index,
       list_transform(range(k.k), lambda i: CASE WHEN i = c.idx THEN 1e0 ELSE 0e0 END) AS onehot
FROM housing h LEFT JOIN c ON h.proximity = c.cat, k
"""

HOUSING_DROP_NULLS_SQL = """
SELECT * FROM housing WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT isnan(median_age) AND NOT isnan(rooms)
  AND NOT isnan(bedrooms) AND NOT isnan(population) AND NOT isnan(households) AND NOT isnan(median_income)
  AND NOT isnan(median_house_value)
"""

HOUSING_VALUE_BY_PROXIMITY_SQL = """
SELECT proximity, CAST(count(*) AS BIGINT) AS blocks, avg(median_house_value) AS mean_value,
       min(median_house_value) AS min_value, max(median_house_value) AS max_value,
       avg(median_income) FILTER (WHERE NOT isnan(median_income)) AS mean_income
FROM (SELECT DISTINCT * FROM housing) GROUP BY proximity
"""

EXACT_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT house_id FROM housing),
u AS (SELECT house_id, (CAST(('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 15)) AS BIGINT) + 0.5)
                      / 1152921504606846976e0 AS u FROM ids),
r AS (SELECT house_id, row_number() OVER (ORDER BY u, house_id) AS rk, count(*) OVER () AS n FROM u)
SELECT house_id, CASE WHEN rk <= ceil(n * 3 / 10) THEN 'test' ELSE 'train' END AS split FROM r
"""
