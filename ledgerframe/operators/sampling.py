"""Reproducible splits and samples decided by a seed and a row key.

Spark's ``randomSplit`` and ``sample`` depend on partitioning and row order, so the
same seed can give different rows on another cluster. Here every decision is a hash
of the seed and the row's key, so a row's fate never depends on where it is
processed, and no shuffle is needed for approximate splits.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.columns import hash_uniform
from ledgerframe.operators.metrics import sum_before

# Hash buckets for exact ranking; each bucket is sorted by one task.
RANK_BUCKETS = 1 << 16


def split_label(key: str, seed: int, test_fraction: float) -> Column:
    """``'test'`` with probability ``test_fraction`` (decided by seed and key), else ``'train'``."""
    return F.when(hash_uniform(seed, F.col(key)) < test_fraction, "test").otherwise("train")


def random_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split`` with approximate shares; independent of partitioning and reruns."""
    return df.withColumn("split", split_label(key, seed, test_fraction))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keeps each row with probability ``fraction``, decided by seed and key alone."""
    return df.where(hash_uniform(seed, F.col(key)) < fraction)


def exact_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    """Adds ``split`` with exactly ``ceil(test_fraction * n)`` test rows; ``key`` must be unique.

    Rows are ranked by a hash of (seed, key), with the key breaking hash ties, and the
    lowest ranks are test. The rank is a distributed running count: hash buckets are
    uniform, so each is an equal share of the rows, and only bucket totals (a small
    table) are accumulated across buckets.
    """
    u = hash_uniform(seed, F.col(key))
    rows = df.withColumns({"_u": u, "_one": F.lit(1)})
    ranked = sum_before(rows, [], "_u", ["_one"], buckets=RANK_BUCKETS, tiebreak=[key], totals=True)
    joined = ranked.withColumnRenamed("_one_total", "_n")
    # ceil(n * fraction) in exact integer arithmetic (0.3 * 10 is 3.0000000000000004 in floating point).
    frac = Fraction(str(test_fraction))
    k = F.expr(f"(_n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
    out = joined.withColumn("split", F.when(F.col("_one_before") < k, "test").otherwise("train"))
    return out.drop("_u", "_one", "_one_before", "_n")


def expected_test_rows(n: int, test_fraction: float) -> int:
    """The exact test size of :func:`exact_split` for ``n`` rows."""
    frac = Fraction(str(test_fraction))
    return -((-n * frac.numerator) // frac.denominator)
