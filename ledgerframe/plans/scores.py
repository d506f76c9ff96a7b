"""Evaluation and incentive reports over stored model predictions.

``churn_scores`` holds holdout predictions of several churn models (one row per model
and customer); ``valuations`` holds predictions of house-value models. The reports
here are grouped by model and built from the metric operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import incentive_tier
from ledgerframe.operators import metrics
from ledgerframe.operators.relational import rank_within, top_n_per_group
from ledgerframe.sources.files import read_table

MODEL = ["model"]


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "churn_scores")


def accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of scored customers whose predicted class equals the label, per model."""
    return metrics.accuracy(_scores(spark, source_dir), MODEL)


def weighted_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-size weighted F1 of predicted against true churn labels, per model."""
    return metrics.weighted_f1(_scores(spark, source_dir), MODEL)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of the churn probability, per model."""
    return metrics.roc_auc(_scores(spark, source_dir), MODEL)


def roc_auc_binned(spark: SparkSession, source_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC per model from at most ``bins`` quantile thresholds."""
    return metrics.roc_auc_binned(_scores(spark, source_dir), MODEL, bins=bins)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each (true label, predicted class) per model."""
    return metrics.confusion_matrix(_scores(spark, source_dir), MODEL)


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean probability against observed churn rate in ten probability bins, per model."""
    return metrics.calibration_table(_scores(spark, source_dir), MODEL)


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MSE, MAE, RMSE and R² of predicted against true house values, per model."""
    return metrics.regression_metrics(read_table(spark, source_dir, "valuations"), MODEL)


def with_tiers(scores: DataFrame, proba: str = "proba") -> DataFrame:
    """Adds the incentive tier of each row's churn probability."""
    return scores.withColumn("incentive", incentive_tier(proba))


def incentive_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each churn probability mapped to its incentive tier."""
    return with_tiers(_scores(spark, source_dir)).select("score_id", "model", "proba", "incentive")


def incentive_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per incentive tier and model, most frequent first."""
    counts = with_tiers(_scores(spark, source_dir)).groupBy("model", "incentive").agg(F.count("*").alias("n"))
    ranked = rank_within(counts, MODEL, [F.col("n").desc(), F.col("incentive").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def incentive_budget_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored customers per model, region and incentive tier, for budgeting the campaign.

    The region comes from the deduplicated wide table; scores without a match keep a
    null region (left join), so counts add up to the scores' row count.
    """
    regions = read_table(spark, source_dir, "customer_wide").select("customer_id", F.col("n4").alias("region"))
    regions = regions.dropDuplicates(["customer_id"])
    tiered = with_tiers(_scores(spark, source_dir)).select("customer_id", "model", "incentive")
    joined = tiered.join(regions, "customer_id", "left")
    return joined.groupBy("model", "region", "incentive").agg(F.count("*").alias("customers"))


def top_churn_risk(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest churn probability under each model."""
    scores = _scores(spark, source_dir).where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    top = top_n_per_group(scores, MODEL, [F.col("proba").desc(), F.col("customer_id").asc()], n, "position")
    return top.select("model", "position", "customer_id", "proba", "target")


def churn_lift_by_decile(spark: SparkSession, source_dir: str, groups: int = 10) -> DataFrame:
    """Churn rate and lift per model in ten equal-size deciles of predicted probability.

    Rows with a present probability are ranked per model by probability descending,
    then customer id; decile ``d`` (1 = highest risk) holds ranks with
    ``floor(groups * (rank - 1) / n) = d - 1``. Lift is the decile's churn rate over the
    model's overall rate. Ranks are a distributed running count (score buckets, then
    rows within a bucket), so a model holding most rows is still spread over many tasks.
    """
    scores = _scores(spark, source_dir).where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    rows = scores.select("model", "customer_id", "target", (1.0 - F.col("proba")).alias("_risk"),
                         F.lit(1).alias("_one"))
    ranked = metrics.sum_before(rows, MODEL, "_risk", ["_one"], tiebreak=["customer_id"], totals=True)
    decile = (F.floor(F.col("_one_before") * groups / F.col("_one_total")) + 1).cast("int")
    per_decile = ranked.groupBy("model", decile.alias("decile")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("target") == 1).alias("churned"))
    overall = per_decile.groupBy("model").agg((F.sum("churned") / F.sum("customers")).alias("_base"))
    out = per_decile.join(overall, "model").withColumn("churn_rate", F.col("churned") / F.col("customers"))
    lift = F.when(F.col("_base") > 0, F.col("churn_rate") / F.col("_base"))
    return out.select("model", "decile", "customers", "churned", "churn_rate", lift.alias("lift"))


# Expected-result SQL (DuckDB dialect) for the reports above, over ``churn_scores`` and ``valuations``.
_TIER_SQL = """CASE WHEN proba IS NULL OR isnan(proba) THEN 'fallback'
     WHEN proba >= 5e-1 THEN 'v05' WHEN proba >= 4e-1 THEN 'v04' WHEN proba >= 3e-1 THEN 'v03'
     WHEN proba >= 2e-1 THEN 'v02' WHEN proba >= 1e-1 THEN 'v01' ELSE 'fallback' END"""

ACCURACY_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN prediction = target THEN 1e0 ELSE 0e0 END) AS accuracy
FROM churn_scores WHERE prediction IS NOT NULL GROUP BY model
"""

CONFUSION_MATRIX_SQL = """
SELECT model, target, prediction, CAST(count(*) AS BIGINT) AS n
FROM churn_scores WHERE prediction IS NOT NULL GROUP BY ALL
"""

WEIGHTED_F1_SQL = """
WITH r AS (SELECT * FROM churn_scores WHERE prediction IS NOT NULL),
c AS (
  SELECT l.model, l.cls, l.label_n, l.tp, coalesce(p.pred_n, 0) AS pred_n
  FROM (SELECT model, CAST(target AS DOUBLE) AS cls, count(*) AS label_n,
               count(*) FILTER (WHERE prediction = target) AS tp FROM r GROUP BY ALL) l
  LEFT JOIN (SELECT model, prediction AS cls, count(*) AS pred_n FROM r GROUP BY ALL) p
  ON l.model = p.model AND l.cls = p.cls
), f AS (
  SELECT *, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0e0 END AS pr, tp / label_n AS rc FROM c
)
SELECT model, sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0e0 END * label_n) / sum(label_n) AS f1
FROM f GROUP BY model
"""

ROC_AUC_SQL = """
WITH s AS (SELECT model, proba, target FROM churn_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
r AS (SELECT model, target, rank() OVER (PARTITION BY model ORDER BY proba) AS lo_rank,
             count(*) OVER (PARTITION BY model, proba) AS ties FROM s),
a AS (SELECT model, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target = 0) AS n,
             sum(CASE WHEN target = 1 THEN lo_rank + (ties - 1) / 2e0 ELSE 0 END) AS rank_sum FROM r GROUP BY model)
SELECT model, CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2e0) / (p * n) END AS auc FROM a
"""

CALIBRATION_TABLE_SQL = """
SELECT model, CAST(CASE WHEN proba >= 1 THEN 9 ELSE floor(proba * 10) END AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(proba) AS mean_proba,
       avg(CASE WHEN target = 1 THEN 1e0 ELSE 0e0 END) AS churn_rate
FROM churn_scores WHERE proba IS NOT NULL AND NOT isnan(proba) GROUP BY ALL
"""

REGRESSION_METRICS_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(pow(prediction - median_house_value, 2)) AS mse,
       avg(abs(prediction - median_house_value)) AS mae, sqrt(avg(pow(prediction - median_house_value, 2))) AS rmse,
       CASE WHEN var_pop(median_house_value) > 0 THEN 1 - sum(pow(prediction - median_house_value, 2))
            / (var_pop(median_house_value) * count(*)) END AS r2
FROM valuations WHERE prediction IS NOT NULL GROUP BY model
"""

INCENTIVE_TIERS_SQL = f"SELECT score_id, model, proba, {_TIER_SQL} AS incentive FROM churn_scores"

INCENTIVE_VALUE_COUNTS_SQL = f"""
SELECT model, incentive, n, CAST(row_number() OVER (PARTITION BY model ORDER BY n DESC, incentive) AS INTEGER) AS rank
FROM (SELECT model, {_TIER_SQL} AS incentive, CAST(count(*) AS BIGINT) AS n FROM churn_scores GROUP BY ALL)
"""

INCENTIVE_BUDGET_BY_REGION_SQL = f"""
SELECT s.model, w.region, {_TIER_SQL.replace('proba', 's.proba')} AS incentive, CAST(count(*) AS BIGINT) AS customers
FROM churn_scores s LEFT JOIN (SELECT DISTINCT customer_id, n4 AS region FROM customer_wide) w
  ON s.customer_id = w.customer_id
GROUP BY ALL
"""

TOP_CHURN_RISK_SQL = """
SELECT model, position, customer_id, proba, target FROM (
  SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY proba DESC, customer_id) AS INTEGER) AS position,
         customer_id, proba, target
  FROM churn_scores WHERE proba IS NOT NULL AND NOT isnan(proba)
) WHERE position <= 100
"""

CHURN_LIFT_BY_DECILE_SQL = """
WITH r AS (
  SELECT model, target, row_number() OVER (PARTITION BY model ORDER BY proba DESC, customer_id) - 1 AS rk,
         count(*) OVER (PARTITION BY model) AS n
  FROM churn_scores WHERE proba IS NOT NULL AND NOT isnan(proba)
), d AS (
  SELECT model, CAST(floor(rk * 10 / n) + 1 AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS customers,
         CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS churned
  FROM r GROUP BY ALL
), b AS (SELECT model, sum(churned) / sum(customers) AS base FROM d GROUP BY model)
SELECT d.model, decile, customers, churned, churned / customers AS churn_rate,
       CASE WHEN base > 0 THEN (churned / customers) / base END AS lift
FROM d JOIN b ON d.model = b.model
"""
