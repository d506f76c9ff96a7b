"""Distributed generation of labelled synthetic customer tables.

Each table is a ``spark.range`` job; every random draw is a hash of (seed, column,
row id), so the rows are the same for a seed whatever the partitioning, and the
work spreads over the cluster like any scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import REGION_INDICATORS, hash_normal, hash_uniform, one_hot_fixed
from ledgerframe.session import broadcast_if_small

# The planted churn rule: weights of n1, n2, n3 and the City indicator, noise scale and cutoff.
LABEL_WEIGHTS = {"n1": -0.2, "n2": -0.2, "n3": 0.3, "n4_1": 0.3}
NOISE_SCALE = 0.5
CUTOFF = 0.6

# Postal codes are drawn uniformly from this inclusive range and written as four digits.
POSTAL_RANGE = (1, 9998)
REGIONS = [name for _, name in REGION_INDICATORS]


def generate_integers(spark: SparkSession, n: int, seed: int = 42, low: int = 0, high: int = 10) -> DataFrame:
    """``n`` uniform integers from ``low`` to ``high`` inclusive, in column ``random``."""
    span = high - low + 1
    return spark.range(n).select(
        (F.floor(hash_uniform(seed, F.col("id")) * span) + low).cast("int").alias("random"))


def generate_demographics(spark: SparkSession, seed: int = 42) -> DataFrame:
    """Every postal code of the range, each given one of the three regions uniformly."""
    lo, hi = POSTAL_RANGE
    pick = F.floor(hash_uniform(seed, F.lit("region"), F.col("id")) * len(REGIONS)).cast("int")
    return spark.range(lo, hi + 1).select(
        F.lpad(F.col("id").cast("string"), 4, "0").alias("postal_code"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), pick + 1).alias("region"))


def churn_score(weights=LABEL_WEIGHTS) -> Column:
    """The weighted feature score of the planted churn rule."""
    total = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return total


def threshold_label(df: DataFrame, key: str = "customer_id", seed: int = 42, noise_scale: float = NOISE_SCALE,
                    cutoff: float = CUTOFF) -> DataFrame:
    """Adds ``score`` and ``new_target`` = 1 when score + noise_scale * e > cutoff.

    ``e`` is a standard normal drawn from the seed and the row key, so relabelling is
    reproducible and exact when ``noise_scale`` is 0.
    """
    noise = hash_normal(seed, F.lit("e"), F.col(key))
    labelled = df.withColumn("score", churn_score())
    return labelled.withColumn(
        "new_target", F.when(F.col("score") + F.lit(float(noise_scale)) * noise > F.lit(float(cutoff)), 1).otherwise(0))


def synthetic_customers(spark: SparkSession, n: int, demographics: DataFrame, seed: int = 42) -> DataFrame:
    """``n`` labelled synthetic customers with a planted churn signal.

    Postal codes are uniform over the code range and looked up in ``demographics``
    (null region when absent); features are independent standard normals; the label
    follows :func:`threshold_label` with noise scale 0.5 and cutoff 0.6. The row id is
    the customer id, so ids are distinct.
    """
    lo, hi = POSTAL_RANGE
    code = (F.floor(hash_uniform(seed, F.lit("postal"), F.col("id")) * (hi - lo + 1)) + lo).cast("long")
    base = spark.range(n).select(
        F.col("id").alias("customer_id"),
        F.lpad(code.cast("string"), 4, "0").alias("postal_code"),
        hash_normal(seed, F.lit("n1"), F.col("id")).alias("n1"),
        hash_normal(seed, F.lit("n2"), F.col("id")).alias("n2"),
        hash_normal(seed, F.lit("n3"), F.col("id")).alias("n3"))
    areas = broadcast_if_small(demographics.dropDuplicates(["postal_code"]).select(
        "postal_code", F.col("region").alias("n4")))
    rows = base.join(areas, "postal_code", "left").withColumns(one_hot_fixed("n4"))
    labelled = threshold_label(rows, seed=seed)
    return labelled.select("customer_id", "postal_code", "n1", "n2", "n3", "n4", "n4_1", "n4_2", "n4_3",
                           F.col("new_target").alias("target"))
