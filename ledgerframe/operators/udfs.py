"""User-function hooks: run a user's Python over every row, Arrow-batched.

Python runs only here. Both hooks move data in Arrow batches (``mapInPandas`` and
Arrow-backed UDFs), never one pickled row at a time, and stay lazy until an action.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, StructType


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Lazily applies ``fn`` to every batch of rows (a pandas frame in, a frame out).

    Nothing runs until an action; each task streams its partition through ``fn``
    in Arrow batches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def typed_udf(fn: Callable, return_type: DataType) -> Callable[..., Column]:
    """A Python scalar function as a column function with a declared result type.

    Arrow conversion coerces the Python result to the declared type (an ``int``
    returned for a float column becomes a float instead of a silent null).
    """
    return F.udf(fn, return_type, useArrow=True)


def add_square(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds ``name``: the square of ``col`` as FLOAT, by a typed Python function over whole Arrow batches.

    Null stays null and NaN stays NaN.
    """
    @F.arrow_udf(FloatType())
    def square(values: pa.Array) -> pa.Array:
        wide = values.cast(pa.float64(), safe=False)
        return pc.multiply(wide, wide).cast(pa.float32(), safe=False)

    return df.withColumn(name, square(F.col(col)))
