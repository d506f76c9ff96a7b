"""Relational building blocks: projection, renaming, casting, dedup, ranking, unions, SQL."""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str] | None = None, first_n: int | None = None) -> DataFrame:
    """Keeps and orders columns by name, or keeps the first ``first_n`` by position."""
    if cols is None:
        cols = df.columns[:first_n]
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Renames by name (``mapping``) or gives every column a new name by position (``names``)."""
    if names is not None:
        return df.toDF(*names)
    return df.withColumnsRenamed(dict(mapping or {}))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Converts columns to new types; a value that does not convert becomes null, never an error."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def derive_difference(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """Adds ``name = a - b``."""
    return df.withColumn(name, F.col(a) - F.col(b))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null, or a NaN in a floating column, in any of ``subset`` (default all)."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Uses a ranking window whose rank-1 filter Spark turns into a group limit, so each
    map task keeps at most one row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_latest_rank", F.row_number().over(w))
              .where(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "Place") -> DataFrame:
    """Numbers rows 1..n within each group in a total order; ties never share a number."""
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in a total order, numbered 1..n.

    The filter on ``row_number`` lets Spark cut each group to ``n`` rows before and
    after the shuffle, so no group is ever held whole. Without groups it is a global
    top-n: each task keeps its best ``n`` rows and only those are merged.
    """
    if not groups:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = rank_within(df, groups, order, name)
    return ranked.where(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool | Sequence[bool] = False) -> DataFrame:
    """Sorts globally on several keys (range-partitioned sort); nulls go last."""
    flags = [descending] * len(keys) if isinstance(descending, bool) else list(descending)
    order = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last() for k, d in zip(keys, flags)]
    return df.orderBy(*order)


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """Sums every numeric column (or ``measures``) per key, keeping the column names."""
    if measures is None:
        numeric = {"int", "bigint", "smallint", "tinyint", "double", "float"}
        measures = [c for c, t in df.dtypes if c not in keys and (t in numeric or t.startswith("decimal"))]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])


def union_aligned(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Unions tables by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=allow_missing)
    return out


def disambiguate_columns(df: DataFrame) -> DataFrame:
    """Gives colliding column names (equal, or equal ignoring case) unique suffixes.

    Left to right, the first column of a name keeps it; each later collision gets
    ``_2``, ``_3``... by occurrence. Renaming is positional, so it works even when the
    names cannot be referenced.
    """
    seen: dict[str, int] = {}
    taken = {c.lower() for c in df.columns}
    names = []
    for c in df.columns:
        key = c.lower()
        seen[key] = seen.get(key, 0) + 1
        if seen[key] == 1:
            names.append(c)
            continue
        k = seen[key]
        candidate = f"{c}_{k}"
        while candidate.lower() in taken:
            k += 1
            candidate = f"{c}_{k}"
        taken.add(candidate.lower())
        names.append(candidate)
    return df.toDF(*names)


def split_table(df: DataFrame, outputs: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Projects one input into several tables that share a key, one ``select`` per output."""
    return {name: df.select(*cols) for name, cols in outputs.items()}


def sql_query(df: DataFrame, view: str, query: str, args: Mapping | None = None) -> DataFrame:
    """Exposes ``df`` to SQL as a temporary view and runs a parameterized query over it.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=dict(args or {}))


def spread(df: DataFrame, n_rows: int, cols: Sequence[str], rows_per_task: int) -> DataFrame:
    """Deals out ``n_rows`` rows by ``cols`` so that a task gets about ``rows_per_task``; few rows stay where they are.

    For steps that hold much more memory for a row than its size in a shuffle, by which Spark sizes tasks.
    """
    return df.repartition(-(-n_rows // rows_per_task), *cols) if n_rows > rows_per_task else df


@contextlib.contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keeps ``df`` computed for several consumers and releases it afterwards."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
