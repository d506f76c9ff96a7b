"""Append-only publishing: table versions and batch attempts, never overwritten or deleted.

Two layouts keep every write additive, so a job never removes data it did not create
in the same run, and readers of an earlier result keep working:

* **Versions** (a replaceable table or model at ``path``)::

      path/version=<id>/      one complete copy per publish
      path/_versions/         append-only JSON log: which version is current

  Replacing the table publishes a new version; the log's latest entry is current.

* **Attempts** (batches written by restartable jobs)::

      data/<batch col>=<k>/attempt=<id>/   rows of batch k written by one attempt
      log/                                  append-only JSON log of committed attempts

  A batch counts once it has a committed attempt; when a batch was committed by
  several attempts (a replay after a stop that came between the commit and the
  caller's own bookkeeping) readers take the earliest, so nothing is doubled.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerframe.session import broadcast_if_small

_VERSION_LOG = StructType([StructField("version", StringType()), StructField("published_at", TimestampType()),
                           StructField("delivery", StringType())])
_ATTEMPT_LOG = StructType([StructField("batch", LongType()), StructField("attempt", StringType()),
                           StructField("rows", LongType()), StructField("committed_at", TimestampType())])


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def new_id() -> str:
    """A fresh identifier that never parses as a number (so partition values stay text)."""
    return "a" + uuid.uuid4().hex


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of a versioned table or model, or None if none was published."""
    try:
        log = spark.read.schema(_VERSION_LOG).json(f"{path}/_versions")
        latest = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return f"{path}/version={latest[0].version}" if latest else None


def version_of(spark: SparkSession, path: str, delivery: str) -> str | None:
    """Folder of the version that took in the named delivery, or None if none did."""
    try:
        found = spark.read.schema(_VERSION_LOG).json(f"{path}/_versions").where(F.col("delivery") == delivery).first()
    except AnalysisException:
        return None
    return f"{path}/version={found.version}" if found else None


def version_before(spark: SparkSession, path: str, folder: str) -> str:
    """Folder of the version that the one in ``folder`` replaced."""
    log = spark.read.schema(_VERSION_LOG).json(f"{path}/_versions")
    order = F.struct("published_at", "version")
    own = log.where(F.col("version") == folder.rsplit("=", 1)[1]).select(order.alias("own"))
    earlier = log.join(F.broadcast(own), order < F.col("own")).agg(F.max_by("version", order)).first()[0]
    return f"{path}/version={earlier}"


def publish_version(spark: SparkSession, path: str, write: Callable[[str], None], replace: bool = True,
                    delivery: str | None = None) -> str:
    """Writes a new version with ``write(folder)`` and makes it current; returns its folder.

    With ``replace=False`` publishing fails when the table already has a version.
    ``delivery`` names what the version takes in, for :func:`version_of`.
    """
    if not replace and current_version(spark, path) is not None:
        raise FileExistsError(f"{path} already holds a table; pass replace=True to publish a new version")
    version = f"{_now().strftime('%Y%m%dT%H%M%S%f')}_{uuid.uuid4().hex[:12]}"
    folder = f"{path}/version={version}"
    write(folder)
    log_row = spark.createDataFrame([(version, _now(), delivery)], _VERSION_LOG)
    log_row.coalesce(1).write.mode("append").json(f"{path}/_versions")
    return folder


def commit_attempt(spark: SparkSession, log_path: str, attempt: str, rows_by_batch: Mapping[int, int]) -> None:
    """Records that ``attempt`` finished writing the given batches (appends one small file)."""
    now = _now()
    rows = [(int(k), attempt, int(n), now) for k, n in rows_by_batch.items()]
    if rows:
        spark.createDataFrame(rows, _ATTEMPT_LOG).coalesce(1).write.mode("append").json(log_path)


def commit_counts(counts: DataFrame, log_path: str, attempt: str) -> None:
    """Records that ``attempt`` finished writing the batches in ``counts`` (batch, count)."""
    (counts.select(F.col("batch").cast("long"), F.lit(attempt).alias("attempt"), F.col("count").alias("rows"),
                   F.lit(_now()).alias("committed_at"))
     .coalesce(1).write.mode("append").json(log_path))


def committed_batches(spark: SparkSession, log_path: str) -> set[int]:
    """Batches with at least one committed attempt."""
    try:
        rows = spark.read.schema(_ATTEMPT_LOG).json(log_path).select("batch").distinct().collect()
    except AnalysisException:
        return set()
    return {int(r.batch) for r in rows}


def chosen_attempts(spark: SparkSession, log_path: str) -> DataFrame:
    """One committed attempt per batch (the earliest commit): columns ``batch, attempt``."""
    log = spark.read.schema(_ATTEMPT_LOG).json(log_path)
    return log.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))


def chosen_attempts_or_empty(spark: SparkSession, log_path: str) -> DataFrame:
    """:func:`chosen_attempts`, or an empty table when nothing was committed yet."""
    if not committed_batches(spark, log_path):
        return spark.createDataFrame([], "batch long, attempt string")
    return chosen_attempts(spark, log_path)


def read_committed(spark: SparkSession, data_path: str, log_path: str, batch_col: str = "batch",
                   schema: StructType | None = None, keep_batch: bool = False) -> DataFrame:
    """Rows of committed attempts only, from data written under ``<batch_col>=k/attempt=id``.

    ``schema`` (data columns plus ``batch_col`` and ``attempt``) avoids partition type
    inference. The chosen attempts form a small table (one row per batch) joined as a
    semi-join on the partition columns.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    data = reader.parquet(data_path).withColumn(batch_col, F.col(batch_col).cast("long"))
    chosen = chosen_attempts(spark, log_path).withColumnRenamed("batch", batch_col)
    rows = data.join(broadcast_if_small(chosen), [batch_col, "attempt"], "left_semi").drop("attempt")
    return rows if keep_batch else rows.drop(batch_col)


def append_attempt(df: DataFrame, data_path: str, batch_col: str, attempt: str,
                   max_records_per_file: int | None = None, one_batch: bool = False) -> None:
    """Appends ``df`` (which has ``batch_col``) as attempt ``attempt`` of each of its batches.

    Rows are clustered by batch, and adaptive execution splits batches too large for one
    task. Rows of ``one_batch`` need no clustering and are written where they lie.
    """
    tagged = df.withColumn("attempt", F.lit(attempt))
    if not one_batch:
        tagged = tagged.hint("rebalance", batch_col)
    writer = tagged.write.mode("append").partitionBy(batch_col, "attempt")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(data_path)
