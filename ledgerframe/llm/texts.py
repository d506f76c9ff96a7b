"""Shared text helpers of the corpus operators.

Texts are compared as UTF-8. White space is the six ASCII characters space, tab, line
feed, vertical tab, form feed and carriage return; only A-Z are folded to lower case.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import ensure_checkpoint_dir

WHITESPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column) -> Column:
    """The text's bytes, which reach Python tasks without being decoded."""
    return whole_text(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """From now on, tasks of this session hand at most ``rows`` rows to Python at a time.

    Spark's default of 10,000 whole texts takes hundreds of megabytes on either side. A
    lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """All runs of ``size`` words joined by spaces; the whole sequence if it is shorter."""
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [joined]
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - size] + 1).tolist()]
    ends = [*gaps[size - 1:].tolist(), len(joined)]
    return [joined[a:b] for a, b in zip(starts, ends)]
