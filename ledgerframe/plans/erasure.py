"""Erases customers from published tables.

Each table gets a new version without the requested customers. The version is logged with the
name of the request, so a run that was stopped goes on with the tables still to do. Earlier
versions stay on disk for their readers until the storage's retention removes them; only then
is the erasure final.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.sources.files import write_parquet
from ledgerframe.sources.versions import current_version, publish_version, version_before, version_of

COUNTS = "table_name string, rows_before long, rows_after long, customers_erased long"


def erase_customers(spark: SparkSession, tables: Mapping[str, str], request: DataFrame, name: str,
                    key: str = "customer_id") -> DataFrame:
    """Removes all rows of the requested customers from all ``tables`` (name to path) and counts them.

    ``name`` identifies the request: running it again after a stop skips the tables that are done and
    returns the same counts. A table that holds no requested customer gets no new version. Rows
    without a key stay. Raises if a requested customer is left in a current version.
    """
    wanted = request.select(key).where(F.col(key).isNotNull()).distinct()
    report = []
    for table, path in tables.items():
        done = version_of(spark, path, name)
        before = spark.read.parquet(version_before(spark, path, done) if done else current_version(spark, path))
        erased = before.join(wanted, key, "left_semi").agg(F.count_distinct(key)).first()[0]
        if erased and not done:
            kept = before.join(wanted, key, "left_anti").select(*before.columns)
            done = publish_version(spark, path, lambda folder: write_parquet(kept, folder), delivery=name)
        after = spark.read.parquet(done) if done else before
        if not spark.read.parquet(current_version(spark, path)).join(wanted, key, "left_semi").isEmpty():
            raise RuntimeError(f"{table} still holds requested customers; erase them by a new request")
        report.append((table, before.count(), after.count(), erased))
    return spark.createDataFrame(report, COUNTS)
