"""Usage-table jobs: quantile summaries, Parquet file layout, multi-path reads and Python hooks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerframe.operators.udfs import add_square, map_rows
from ledgerframe.session import fresh_path
from ledgerframe.sources.files import read_parquet_multi as read_parquet_paths
from ledgerframe.sources.files import table_path
from ledgerframe.sources.files import publish_parquet

MEASURES = ("n1", "n2", "n3")
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
USAGE_SCHEMA = StructType([StructField("customer_id", LongType()), StructField("n1", DoubleType()),
                           StructField("n2", DoubleType()), StructField("n3", DoubleType())])


def usage_path(source_dir: str) -> str:
    return table_path(source_dir, "customer_usage")


def approx_usage_quantiles(spark: SparkSession, source_dir: str, probabilities=QUANTILES,
                           accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of each usage measure over its present values.

    The measures are unpivoted into (measure, value) rows and summarized with one
    ``percentile_approx`` per measure; its sketches merge map-side, and the rank error
    is at most 1/accuracy of the row count.
    """
    usage = spark.read.parquet(usage_path(source_dir))
    long = usage.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                           for m in MEASURES])))
    present = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = present.groupBy("measure").agg(F.percentile_approx("value", probs, accuracy).alias("values"))
    all_measures = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    full = all_measures.join(summary, "measure", "left")
    rows = full.select("measure", F.inline(F.transform(
        F.sequence(F.lit(0), F.lit(len(probabilities) - 1)),
        lambda i: F.struct(F.element_at(probs, i + 1).alias("p"),
                           F.try_element_at(F.col("values"), i + 1).alias("value")))))
    return rows


def write_parquet_compact(spark: SparkSession, source_dir: str, files: int = 1, output_path: str | None = None,
                          replace: bool = False) -> DataFrame:
    """Publishes the usage table as at most ``files`` Parquet files and returns it read back.

    Fails if the target already holds a table unless ``replace`` is set; a replacement
    is a new current version next to the earlier ones.
    """
    usage = spark.read.parquet(usage_path(source_dir))
    path = output_path or fresh_path(spark, "usage_compact")
    return spark.read.parquet(publish_parquet(spark, usage, path, replace=replace, files=files))


def read_parquet_multi(spark: SparkSession, source_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Reads a list of usage Parquet paths (default: the usage table) as one table."""
    return read_parquet_paths(spark, paths or [usage_path(source_dir)], schema=USAGE_SCHEMA)


def square_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage rows with ``n1_squared``: n1 * n1 from a typed Python function, as FLOAT."""
    usage = spark.read.parquet(usage_path(source_dir)).select("customer_id", "n1")
    return add_square(usage, "n1", "n1_squared")


def usage_total(batch: pd.DataFrame) -> pd.DataFrame:
    """Example row function: the sum of the three usage measures per customer row."""
    return pd.DataFrame({"customer_id": batch["customer_id"],
                         "usage_total": batch["n1"] + batch["n2"] + batch["n3"]})


def map_rows_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies a user's Python row function (here: total usage) lazily to every usage row."""
    usage = spark.read.parquet(usage_path(source_dir))
    return map_rows(usage, usage_total, "customer_id long, usage_total double")


# Expected-result SQL (DuckDB dialect).
WRITE_PARQUET_COMPACT_SQL = "SELECT * FROM customer_usage"
READ_PARQUET_MULTI_SQL = "SELECT * FROM customer_usage"
SQUARE_UDF_SQL = "SELECT customer_id, n1, CAST(n1 * n1 AS FLOAT) AS n1_squared FROM customer_usage"
