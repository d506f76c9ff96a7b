"""Session-level helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task; larger
# ones take a shuffle join so executor memory never has to hold them whole.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when the cluster names no
    such folder does it fall back to a folder inside the SQL warehouse and registers it as
    the checkpoint folder. That suits a single machine; a cluster must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_ledgerframe_work"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared folder and read back from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable by registering the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after counting it; larger inputs join by shuffle.

    The count reads Parquet footers for plain scans and is cheap for dimension
    tables; the check keeps a dimension that grows with the data from being copied
    to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
