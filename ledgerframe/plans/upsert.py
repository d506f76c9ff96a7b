"""Merges deliveries into a table that grows, rewriting only the part that each one touches.

The table holds one row per key, and rows lie in buckets by a hash of the key::

    target/rows/<attempt>/_bucket=<b>/   a bucket as one delivery left it
    target/log/                          append-only JSON log, one row per delivery

A delivery reads and rewrites the buckets its keys fall in; all others keep their files. Its
log row names the buckets, so readers take each bucket from the last delivery that wrote it.
A run that stops before its log row is written leaves files that readers ignore, and
delivering again does the work anew. One writer at a time may merge into a table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerframe.session import ensure_checkpoint_dir
from ledgerframe.sources.versions import new_id

# How finely a table's rewrites are cut. Fixed by a table's first delivery; a large table takes more.
BUCKETS = 32
# A task merges about so many rows of one bucket at most; a larger bucket is merged in several parts.
ROWS_PER_PART = 200_000

DELIVERY_LOG = ("sequence long, delivery string, attempt string, buckets array<int>, n_buckets int, schema string, "
                "delivered long, added long, updated long, table_rows long, committed_at timestamp")
# Kept with each row: the deliveries that first and last brought its key.
ADDED, TOUCHED = "_added", "_touched"


def delivery_log(spark: SparkSession, target: str) -> DataFrame:
    """One row per delivery: rows ``delivered``, keys ``added`` and ``updated``, ``table_rows`` afterwards."""
    try:
        return spark.read.schema(DELIVERY_LOG).json(f"{target}/log")
    except AnalysisException:
        return spark.createDataFrame([], DELIVERY_LOG)


def _bucket_folders(log: DataFrame, target: str, buckets: list[int] | None = None) -> list[str]:
    """The current folder of each bucket, at most one per bucket."""
    written = log.select("sequence", "attempt", F.explode("buckets").alias("bucket"))
    if buckets is not None:
        written = written.where(F.col("bucket").isin(buckets))
    latest = written.groupBy("bucket").agg(F.max_by("attempt", "sequence").alias("attempt")).collect()
    return [f"{target}/rows/{r.attempt}/_bucket={r.bucket}" for r in latest]


def _read_folders(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    stored = StructType(schema.fields[:]).add(ADDED, "long").add(TOUCHED, "long")
    return spark.read.schema(stored).parquet(*folders) if folders else spark.createDataFrame([], stored)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The table as its deliveries so far have left it."""
    log = delivery_log(spark, target)
    last = log.orderBy(F.col("sequence").desc()).first()
    if last is None:
        raise FileNotFoundError(f"nothing was delivered to {target}")
    return _read_folders(spark, StructType.fromJson(json.loads(last.schema)), _bucket_folders(log, target)).drop(
        ADDED, TOUCHED)


def _one_per_key(rows: DataFrame, columns: list[str], key: str, order: str | None,
                 within: Sequence[str] = ()) -> DataFrame:
    """The row of each key with the greatest ``order``; of equals, the last delivered.

    ``within`` names columns that follow from the key. Rows already dealt out by them are not shuffled again.
    """
    rank = F.struct(*([order] if order else []), TOUCHED)
    return rows.groupBy(*within, F.col(key).alias("_key")).agg(
        F.max_by(F.struct(*columns), rank).alias("_row"), F.min(ADDED).alias(ADDED), F.max(TOUCHED).alias(TOUCHED),
        F.sum("_delivered").alias("_delivered")).select("_row.*", ADDED, TOUCHED, "_delivered", *within)


def _merged(rows: DataFrame, columns: list[str], key: str, order: str | None, bucket: Column, parts: int) -> DataFrame:
    """One row per key with its ``_bucket``, for a write by bucket.

    One shuffle serves both the merge and the write. ``parts`` cuts every bucket by a second hash of the key.
    """
    dealt = rows.withColumns({"_bucket": bucket, "_part": F.pmod(F.hash(key), F.lit(parts))}).repartition(
        "_bucket", "_part")
    return _one_per_key(dealt, columns, key, order, ("_bucket", "_part")).drop("_delivered", "_part")


def merge_delivery(spark: SparkSession, rows: DataFrame, target: str, key: str, order: str | None = None,
                   delivery: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merges ``rows`` into the table at ``target`` and returns the table as it is then.

    A row replaces the stored one of its key unless that has a greater ``order``. ``delivery``
    names what is delivered, so that a replay under the same name changes nothing; without a
    name every call is a delivery of its own. Rows of one delivery that agree in key and ``order``
    must be copies.
    """
    deliver(spark, rows, target, key, order, delivery, buckets)
    return read_merged(spark, target)


def deliver(spark: SparkSession, rows: DataFrame, target: str, key: str, order: str | None = None,
            delivery: str | None = None, buckets: int = BUCKETS) -> None:
    """:func:`merge_delivery` without reading the table afterwards."""
    log = delivery_log(spark, target)
    last, known = log.agg(F.max(F.struct("sequence", "table_rows", "n_buckets")),
                          F.bool_or(F.col("delivery") == delivery)).first()
    if known:
        return
    sequence, before = (last.sequence + 1, last.table_rows) if last else (0, 0)
    n_buckets = last.n_buckets if last else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    # Stored first: the buckets to rewrite and the rows to merge must come from the same evaluation.
    ensure_checkpoint_dir(spark)
    number = F.lit(sequence).cast("long")
    incoming = _one_per_key(rows.withColumns({ADDED: number, TOUCHED: number, "_delivered": F.lit(1)}),
                            rows.columns, key, order).checkpoint()
    counts = incoming.groupBy(bucket.alias("bucket")).agg(F.sum("_delivered").alias("n"),
                                                          F.count("*").alias("keys")).collect()
    touched = sorted(r.bucket for r in counts)
    current = _read_folders(spark, rows.schema, _bucket_folders(log, target, touched)).withColumn(
        "_delivered", F.lit(0).cast("long"))

    attempt = new_id()
    folder = f"{target}/rows/{attempt}"
    largest = before // n_buckets + max((r["keys"] for r in counts), default=0)
    merged = _merged(current.unionByName(incoming), rows.columns, key, order, bucket, 1 + largest // ROWS_PER_PART)
    merged.write.partitionBy("_bucket").parquet(folder)
    added = updated = 0
    if touched:
        written = _read_folders(spark, rows.schema, [f"{folder}/_bucket={b}" for b in touched])
        added, updated = written.agg(F.count_if(F.col(ADDED) == sequence),
                                     F.count_if((F.col(TOUCHED) == sequence) & (F.col(ADDED) < sequence))).first()
    _log(spark, target, (sequence, delivery, attempt, touched, n_buckets, rows.schema.json(),
                         sum(r.n for r in counts), added, updated, before + added, dt.datetime.now(dt.timezone.utc)))


def _log(spark: SparkSession, target: str, entry: tuple) -> None:
    """Makes a delivery count, by one small file."""
    spark.createDataFrame([entry], DELIVERY_LOG).coalesce(1).write.mode("append").json(f"{target}/log")
