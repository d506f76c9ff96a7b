"""Compares stored scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import FALLBACK_TIER, INCENTIVE_TIERS

TIERS_UPWARDS = [FALLBACK_TIER, *(name for _, name in sorted(INCENTIVE_TIERS))]


def stored_runs(spark: SparkSession, base_path: str) -> list[str]:
    """Folders of the complete ``run_<timestamp>`` snapshots below ``base_path``, oldest first.

    A run that is still being written, or was stopped, has no success marker and does not count.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base_path.rstrip('/')}/run_*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(str(status.getPath().getParent().toString()) for status in found or [])


def compare_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Customers whose ``incentive`` differs between two runs, or that only one of them holds."""
    level = lambda c: F.array_position(F.array(*map(F.lit, TIERS_UPWARDS)), F.col(c))
    both = (older.select("customer_id", F.col("incentive").alias("old_incentive"))
            .join(newer.select("customer_id", F.col("incentive").alias("new_incentive")), "customer_id", "full"))
    return both.where(~F.col("old_incentive").eqNullSafe(F.col("new_incentive"))).withColumn(
        "change", F.when(F.col("old_incentive").isNull(), "new").when(F.col("new_incentive").isNull(), "gone")
        .when(level("new_incentive") > level("old_incentive"), "raised").otherwise("lowered"))


def incentive_run_changes(spark: SparkSession, base_path: str) -> DataFrame:
    """Whose incentive changed between the two newest runs stored at ``base_path``.

    Each run has one row per customer. With a single run there is nothing to compare, which is an error.
    """
    runs = stored_runs(spark, base_path)
    if len(runs) < 2:
        raise ValueError(f"{base_path} holds {len(runs)} complete runs; a comparison needs two")
    older, newer = map(spark.read.parquet, runs[-2:])
    return compare_runs(older, newer)
