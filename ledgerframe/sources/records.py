"""In-memory records as a distributed table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_records(spark: SparkSession, records: Iterable[Mapping | tuple], schema: StructType | str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Distributes records (dicts or tuples) as a table.

    With ``schema`` (a ``StructType`` or DDL string) types and nullability are exactly
    as declared and records are checked against them; without it Spark infers them.
    ``partitions`` spreads the rows over that many partitions.
    """
    df = spark.createDataFrame(list(records), schema) if schema is not None else spark.createDataFrame(list(records))
    return df.repartition(partitions) if partitions else df
