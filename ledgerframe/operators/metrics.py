"""Model evaluation metrics computed as DataFrame aggregations, grouped by any key (e.g. model).

Scale notes: every metric first reduces the scored rows to small per-group tables
(confusion counts, per-score label counts) with partial (map-side) aggregation, so a
group holding a large share of all rows never lands in one task. ROC AUC needs, for
each score, the number of negatives scored lower: that running total is computed in
two levels (fixed-width score buckets, then within each bucket), so no window ever
sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets of the score range used for running totals; each bucket's rows are sorted
# by one task, and the bucket totals (this many rows per group) by another.
PREFIX_BUCKETS = 1 << 16


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def accuracy(df: DataFrame, groups: Sequence[str], label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label; rows without a prediction are left out."""
    rows = df.where(F.col(prediction).isNotNull())
    return rows.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.avg(F.when(F.col(prediction) == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"))


def confusion_matrix(df: DataFrame, groups: Sequence[str], label: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """Row count of each (label, prediction) combination; rows without a prediction are left out."""
    rows = df.where(F.col(prediction).isNotNull())
    return rows.groupBy(*groups, label, prediction).agg(F.count("*").alias("n"))


def weighted_f1(df: DataFrame, groups: Sequence[str], label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by class size, over the classes present among the labels.

    Precision is 0 for a class never predicted; F1 is 0 when precision and recall are 0.
    Computed from the confusion counts, a table of a few rows per group.
    """
    conf = confusion_matrix(df, groups, label, prediction)
    by_label = conf.groupBy(*groups, F.col(label).cast("double").alias("cls")).agg(
        F.sum("n").alias("label_n"),
        F.sum(F.when(F.col(prediction) == F.col(label), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = conf.groupBy(*groups, F.col(prediction).cast("double").alias("cls")).agg(F.sum("n").alias("pred_n"))
    per_class = by_label.join(by_pred, [*groups, "cls"], "left")
    precision = F.when(F.coalesce(F.col("pred_n"), F.lit(0)) > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    recall = F.col("tp") / F.col("label_n")
    per_class = per_class.withColumns({"p": precision, "r": recall})
    per_class = per_class.withColumn(
        "f1c", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    return per_class.groupBy(*groups).agg(
        (F.sum(F.col("f1c") * F.col("label_n")) / F.sum("label_n")).alias("f1"))


def _bucket(score: str, buckets: int, lo: float, hi: float) -> Column:
    scaled = F.floor((F.col(score) - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)).cast("int")
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1))


def sum_before(counts: DataFrame, groups: Sequence[str], order: str, values: Sequence[str],
               buckets: int = PREFIX_BUCKETS, lo: float = 0.0, hi: float = 1.0,
               tiebreak: Sequence[str] = (), totals: bool = False) -> DataFrame:
    """Adds ``<v>_before``: the sum of ``v`` over rows of the same group that come earlier.

    Rows are ordered by ``order`` then ``tiebreak``; ``counts`` must hold one row per
    (group, order, tiebreak) value. Rows are placed in
    fixed-width buckets of ``[lo, hi]`` (values outside go to the end buckets); bucket
    totals are accumulated per group, then rows within each bucket, so no task sorts
    more than one bucket. With ``totals``, also adds ``<v>_total``, the group's sum,
    taken from the same bucket table.
    """
    tagged = counts.withColumn("_b", _bucket(order, buckets, lo, hi))
    per_bucket = tagged.groupBy(*groups, "_b").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    prefix = [F.coalesce(F.sum(f"_bt_{v}").over(earlier), F.lit(0)).alias(f"_bp_{v}") for v in values]
    if totals:
        prefix += [F.sum(f"_bt_{v}").over(whole).alias(f"{v}_total") for v in values]
    per_bucket = per_bucket.select(*groups, "_b", *prefix)
    inner = Window.partitionBy(*groups, "_b").orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    joined = tagged.join(per_bucket, [*groups, "_b"])
    return joined.select(
        *counts.columns,
        *[(F.col(f"_bp_{v}") + F.coalesce(F.sum(v).over(inner), F.lit(0))).alias(f"{v}_before") for v in values],
        *([F.col(f"{v}_total") for v in values] if totals else []))


def score_label_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct present score (null and NaN scores left out)."""
    rows = df.where(_present(score))
    return rows.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"))


def _auc_from_counts(counts: DataFrame, groups: Sequence[str], order: str, **bucket_args) -> DataFrame:
    # Group totals come from the bucket table, so both uses of ``counts`` read the same
    # columns and Spark computes (and shuffles) the per-score counts only once.
    with_before = sum_before(counts, groups, order, ["neg", "pos"], totals=True, **bucket_args)
    contrib = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg").cast("double"))
    agg = with_before.groupBy(*groups).agg(
        F.sum(contrib).alias("_wins"), F.first("pos_total").alias("_p"), F.first("neg_total").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return agg.select(*groups, auc.alias("auc"))


def roc_auc(df: DataFrame, groups: Sequence[str], score: str = "proba", label: str = "target",
            lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Exact area under the ROC curve: P(positive scored above negative), ties counting half.

    Null for a group without positives or without negatives. ``lo``/``hi`` give the
    expected score range (only used to spread the work; any score is counted).
    """
    counts = score_label_counts(df, groups, score, label)
    return _auc_from_counts(counts, groups, score, lo=lo, hi=hi)


def roc_auc_binned(df: DataFrame, groups: Sequence[str], score: str = "proba", label: str = "target",
                   bins: int = 1000, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """ROC AUC from at most ``bins`` thresholds placed at quantiles of the score distribution.

    Each distinct score goes to bin ``floor(rows scored lower / rows * bins)``; scores in
    one bin are treated as tied. A heavily repeated score stays whole in one bin, so
    the error comes only from pairs of different scores sharing a bin.
    """
    counts = score_label_counts(df, groups, score, label).withColumn("_rows", F.col("pos") + F.col("neg"))
    with_before = sum_before(counts, groups, score, ["_rows"], lo=lo, hi=hi, totals=True)
    binned = with_before.withColumn("_bin", F.floor(F.col("_rows_before") * bins / F.col("_rows_total")).cast("int"))
    per_bin = binned.groupBy(*groups, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_counts(per_bin, groups, "_bin", buckets=1, lo=0.0, hi=float(bins))


def calibration_table(df: DataFrame, groups: Sequence[str], score: str = "proba", label: str = "target",
                      bins: int = 10) -> DataFrame:
    """Mean score and observed positive rate in ``bins`` equal-width score bins ([b/10, (b+1)/10))."""
    rows = df.where(_present(score))
    b = F.when(F.col(score) >= 1.0, bins - 1).otherwise(F.floor(F.col(score) * bins)).cast("int")
    return rows.groupBy(*groups, b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg(score).alias("mean_proba"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("churn_rate"))


def regression_metrics(df: DataFrame, groups: Sequence[str], label: str = "median_house_value",
                       prediction: str = "prediction") -> DataFrame:
    """MSE, MAE, RMSE and R² (1 - SSE/SST around the label mean of the same rows) per group."""
    rows = df.where(F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    agg = rows.groupBy(*groups).agg(
        F.count("*").alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), (F.var_pop(label) * F.count("*")).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return agg.select(*groups, "n", "mse", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
