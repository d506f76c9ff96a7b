"""Data preparation jobs: synthetic tables, relabelling, splits, batch uploads and a generic transform job."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerframe.operators import generate
from ledgerframe.operators.relational import split_table
from ledgerframe.operators.sampling import random_split as split_by_key
from ledgerframe.session import broadcast_if_small, ensure_checkpoint_dir, fresh_path
from ledgerframe.sources.files import (
    publish_parquet,
    read_csv,
    read_current,
    read_parquet_multi,
    read_table,
    table_path,
    write_parquet_partitioned,
)
from ledgerframe.sources.versions import (
    append_attempt,
    chosen_attempts_or_empty,
    commit_counts,
    current_version,
    new_id,
    publish_version,
    read_committed,
    version_of,
)

SEED = 42


def synthetic_customers(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """``n`` labelled synthetic customers (default: as many as the master table has rows).

    Postal codes are looked up in the given demographics table.
    """
    if n is None:
        n = read_table(spark, source_dir, "customer_master").count()
    return generate.synthetic_customers(spark, n, read_table(spark, source_dir, "demographics"), seed)


# The customer tables' CSV exports: columns in file order and the types they are given.
CUSTOMER_EXPORTS = {
    "customer_master": {"customer_id": "bigint", "postal_code": "string", "target": "int"},
    "customer_master_wo_target": {"customer_id": "bigint", "postal_code": "string"},
    "customer_usage": {"customer_id": "bigint", "n1": "double", "n2": "double", "n3": "double"},
    "demographics": {"postal_code": "string", "region": "string"},
}


def customer_csv_to_parquet(spark: SparkSession, csv_dir: str, output_dir: str, replace: bool = False) -> DataFrame:
    """Converts the CSV exports of the customer tables in ``csv_dir`` to typed Parquet tables of the same names.

    Fails if a target exists, unless ``replace`` publishes a new version of it. Returns the
    tables' rows stacked, with ``table_name``; columns a table lacks are null.
    """
    tables = []
    for name, types in CUSTOMER_EXPORTS.items():
        text = read_csv(spark, f"{csv_dir}/{name}", StructType([StructField(c, StringType()) for c in types]))
        typed = text.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])
        publish_parquet(spark, typed, f"{output_dir}/{name}", replace=replace)
        tables.append(read_current(spark, f"{output_dir}/{name}").withColumn("table_name", F.lit(name)))
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    return stacked.select("table_name", "customer_id", "postal_code", "target", "n1", "n2", "n3", "region")


def threshold_label(spark: SparkSession, source_dir: str, noise_scale: float = generate.NOISE_SCALE,
                    cutoff: float = generate.CUTOFF, seed: int = SEED) -> DataFrame:
    """Wide-table customers relabelled with the planted churn rule (rows with the inputs present)."""
    wide = read_table(spark, source_dir, "customer_wide")
    present = F.lit(True)
    for c in ("n1", "n2", "n3", "n4_1"):
        present = present & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    labelled = generate.threshold_label(wide.where(present), seed=seed, noise_scale=noise_scale, cutoff=cutoff)
    return labelled.select("customer_id", "score", "new_target")


def random_split(spark: SparkSession, source_dir: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Distinct wide-table customers split 80/20 by seed and id, independent of partitioning."""
    ids = read_table(spark, source_dir, "customer_wide").select("customer_id").distinct()
    return split_by_key(ids, "customer_id", seed, test_fraction)


def identity(df: DataFrame, **_params) -> DataFrame:
    return df


def transform_job(spark: SparkSession, job_name: str, parameter: str | None, inputs: str | Sequence[str],
                  output: str, partition_by: Sequence[str] = (),
                  transform: Callable[..., DataFrame] = identity) -> str:
    """Reads Parquet path(s) as one table, applies ``transform(df, parameter=...)``, writes Parquet.

    The output is partitioned by ``partition_by`` (one folder per value). The write
    commits atomically through Spark's output committer; a ``_JOB`` marker naming the
    job and its parameter is written only after the data write has succeeded.
    """
    df = read_parquet_multi(spark, inputs)
    result = df.transform(transform, parameter=parameter)
    write_parquet_partitioned(result, output, list(partition_by))
    marker = json.dumps({"job": job_name, "parameter": parameter})
    spark.createDataFrame([(marker,)], "job string").coalesce(1).write.mode("errorifexists").text(f"{output}/_JOB")
    return output


def parquet_transform_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """The transform job over the match feed with the identity transform, partitioned by Season."""
    out = output_path or fresh_path(spark, "parquet_transform_job")
    inputs = [table_path(source_dir, "match_results")]
    transform_job(spark, "parquet_transform_job", None, inputs, out, partition_by=["Season"])
    written = spark.read.option("basePath", out).parquet(f"{out}/Season=*")
    return written.select("match_id", "Div", "Season", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG",
                          "reported_at")


UPLOAD_TABLES = {
    "master": ["customer_id", "postal_code", "target"],
    "master_unlabelled": ["customer_id", "postal_code"],
    "usage": ["customer_id", "n1", "n2", "n3"],
}


def number_rows(rows: DataFrame) -> DataFrame:
    """Adds ``_row``: 0..n-1 in the input's partition order, without a shuffle or sort.

    The rows are stored first, since another evaluation could place them in other partitions. Each partition's row count is aggregated into a small table (one row per input
    partition), turned into running offsets, and added to each row's position
    inside its partition.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tagged = rows.checkpoint().withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per input partition: broadcast after the size check like any lookup table.
    numbered = tagged.join(broadcast_if_small(offsets), "_pid")
    return numbered.withColumn("_row", F.col("_offset") + F.col("_mono") - F.col("_first")).drop(
        "_pid", "_mono", "_first", "_offset")


def upload_in_batches(spark: SparkSession, rows: DataFrame, target: str, batch_rows: int = 10_000,
                      max_batches: int | None = None, delivery: str | None = None) -> None:
    """Appends a delivery to the three customer tables in batches of at most ``batch_rows`` rows.

    The rows are numbered and staged once, with batch numbers that follow those of earlier
    deliveries. One job per table writes all pending batches as a new attempt, then the
    attempt is committed. Readers see committed attempts only, so a run that stops and is
    started again doubles nothing. ``delivery`` names the rows: a call with a name already
    used goes on with that delivery; without a name every call is a delivery of its own.
    ``max_batches`` caps the batches written by one call.
    """
    staging = f"{target}/_staged"
    staged_path = version_of(spark, staging, delivery) if delivery else None
    if staged_path is None:
        last = None if current_version(spark, staging) is None else (
            spark.read.parquet(staging).agg(F.max("_batch")).first()[0])
        first = 0 if last is None else last + 1
        staged = number_rows(rows).withColumn("_batch", first + F.floor(F.col("_row") / batch_rows).cast("long"))

        def stage(folder: str) -> None:
            # One folder per batch, so a later run reads only what is pending.
            staged.drop("_row").write.partitionBy("_batch").parquet(folder)

        staged_path = publish_version(spark, staging, stage, delivery=delivery)
    commits = f"{target}/_commits"
    done = chosen_attempts_or_empty(spark, commits).select("batch")
    part = (spark.read.parquet(staged_path).withColumn("batch", F.col("_batch").cast("long")).drop("_batch")
            .join(broadcast_if_small(done), "batch", "left_anti"))
    first = part.agg(F.min("batch")).first()[0]
    if first is None:
        return
    if max_batches is not None:
        part = part.where(F.col("batch") < first + max_batches)
    attempt = new_id()
    for name, frame in split_table(part, {name: [*cols, "batch"] for name, cols in UPLOAD_TABLES.items()}).items():
        append_attempt(frame, f"{target}/{name}", "batch", attempt, max_records_per_file=batch_rows)
    commit_counts(part.groupBy("batch").count(), commits, attempt)


def read_uploaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """One uploaded table over all committed batches."""
    return read_committed(spark, f"{target}/{table}", f"{target}/_commits", "batch")


def customer_batch_upload(spark: SparkSession, source_dir: str, target_path: str | None = None,
                          batch_rows: int = 10_000) -> DataFrame:
    """Uploads the wide table as master, unlabelled master and usage tables in batches; returns the master."""
    target = target_path or fresh_path(spark, "customer_batch_upload")
    upload_in_batches(spark, read_table(spark, source_dir, "customer_wide"), target, batch_rows)
    return read_uploaded(spark, target, "master").select("customer_id", "postal_code", "target")


# Expected-result SQL (DuckDB dialect).
PARQUET_TRANSFORM_JOB_SQL = "SELECT * FROM match_results"
CUSTOMER_BATCH_UPLOAD_SQL = "SELECT customer_id, postal_code, target FROM customer_wide"
RANDOM_SPLIT_SQL = """
SELECT DISTINCT customer_id,
       CASE WHEN (CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT) + 0.5)
                 / 1152921504606846976e0 < 2e-1 THEN 'test' ELSE 'train' END AS split
FROM customer_wide
"""
