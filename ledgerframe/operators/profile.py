"""Table profiling: per-column counts, means, deviations, correlations and quality counts.

Each profile is one aggregation pass producing one wide row, unpivoted into one row
per column (or column pair) with ``stack``/``inline``; nothing is collected to the
driver and no per-column job is launched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from ledgerframe.functions.columns import clean_text
from ledgerframe.operators.relational import spread

# Rows whose distinct values one task collects: every column has an entry for each.
QUALITY_ROWS = 500_000

# Plain and scientific notation; casts alone would also take 12d, 1f and Infinity.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_value(df: DataFrame, name: str) -> Column:
    """A column as a double: text counts only if its trimmed text is a number; NaN is missing."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        value = F.when(clean_text(name).rlike(NUMBER), clean_text(name).try_cast("double"))
    elif isinstance(dtype, NumericType):
        value = F.col(name).cast("double")
    else:
        value = F.col(name).try_cast("double")
    return F.when(~F.isnan(value), value)


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count of numeric values, mean and sample standard deviation of every column."""
    cols = list(cols or df.columns)
    values = df.select(*[numeric_value(df, c).alias(f"c{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        aggs += [F.count(f"c{i}").alias(f"n{i}"), F.avg(f"c{i}").alias(f"m{i}"),
                 F.stddev_samp(f"c{i}").alias(f"s{i}")]
    wide = values.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
                     for i, c in enumerate(cols)])
    out = wide.select(F.inline(rows))
    return out.withColumn("stddev", F.when(F.col("n_values") >= 2, F.col("stddev")))


def column_statistics(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Two rows, ``mean`` and ``stddev`` (sample), with a value for every column.

    Text that is not a number is missing, as are null and NaN; a deviation needs two values.
    """
    cols = list(cols or df.columns)
    values = df.select(*[numeric_value(df, c).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(name).alias("statistic"), *[fn(f"c{i}").alias(c) for i, c in enumerate(cols)])
            for name, fn in (("mean", F.avg), ("stddev", F.stddev_samp))]
    return values.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over pairwise-complete rows.

    Null when fewer than two complete rows or a column is constant over them; the
    diagonal is exactly 1 otherwise.

    Rows are grouped by which columns are missing. Within such a group every pair is complete or
    absent as a whole, so one sum of products for each pair is enough, and pairs add up the groups
    that have both. There are as many groups as combinations of missing columns that occur. Values
    are centred by the columns' means first, which keeps the sums exact to rounding.
    """
    cols = list(cols)
    n = range(len(cols))
    values = df.select(*[numeric_value(df, c).alias(f"c{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(f"c{i}") for i in n]).first()
    # Many small expressions are quicker to state as SQL text than as one Column object each.
    centred = [f"c{i} - {means[i] or 0.0!r}D AS d{i}" for i in n]
    sums = values.selectExpr("*", f"concat({', '.join(f'int(isnull(c{i}))' for i in n)}) AS missing", *centred).groupBy(
        "missing").agg(F.expr(f"""struct(count(*) AS n, {', '.join(
            [f'sum(d{i}) AS s{i}, min(c{i}) AS lo{i}, max(c{i}) AS hi{i}' for i in n]
            + [f'sum(d{i} * d{j}) AS p{i}_{j}' for i in n for j in n if i <= j])})""").alias("t"))
    # Totals of a pair count only where both columns are present.
    pairs = [f"struct({i} AS i, {j} AS j, if(t.p{i}_{j} IS NOT NULL, struct(t.n, t.s{i} AS sx, t.s{j} AS sy, "
             f"t.p{i}_{i} AS xx, t.p{j}_{j} AS yy, t.p{i}_{j} AS xy, t.lo{i} AS lx, t.hi{i} AS hx, t.lo{j} AS ly, "
             f"t.hi{j} AS hy), NULL) AS t)" for i in n for j in n if i <= j]
    spread = lambda p, x, y: f"(sum(t.{p}) - sum(t.{x}) * sum(t.{y}) / sum(t.n))"
    found = sums.select(F.expr(f"inline(array({', '.join(pairs)}))")).groupBy("i", "j").agg(F.expr(
        f"""CASE WHEN min(t.lx) < max(t.hx) AND min(t.ly) < max(t.hy) THEN if(i = j, 1D, greatest(-1D, least(1D,
            {spread('xy', 'sx', 'sy')} / sqrt({spread('xx', 'sx', 'sx')} * {spread('yy', 'sy', 'sy')})))) END"""
    ).alias("corr"))
    names = df.sparkSession.createDataFrame(
        [(a, b, min(i, j), max(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "col_a string, col_b string, i int, j int")
    return names.join(F.broadcast(found), ["i", "j"], "left").select("col_a", "col_b", "corr")


def value_counts(df: DataFrame, col: str, groups: Sequence[str] = ()) -> DataFrame:
    """Count of each non-null value (per group), most frequent first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*groups, col).agg(F.count("*").alias("n"))
    return counts.orderBy(*groups, F.col("n").desc(), F.col(col).asc())


def column_means(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of every column over its numeric values (text that is not a number is skipped)."""
    cols = list(cols or df.columns)
    return df.agg(*[F.avg(numeric_value(df, c)).alias(c) for c in cols])


def column_stddevs(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Sample standard deviation of every column (null with fewer than two values)."""
    cols = list(cols or df.columns)
    return df.agg(*[F.stddev_samp(numeric_value(df, c)).alias(c) for c in cols])


def table_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Null, NaN and distinct-value counts per column plus the table's repeated rows.

    The table is first grouped by all its columns (one shuffle); every count is then
    taken over those distinct rows weighted by their copies, so the distinct counts
    never rescan the raw table. They are dealt out to tasks of bounded size.
    """
    cols = df.columns
    grouped = spread(df.groupBy(*cols).agg(F.count("*").alias("_copies")), df.count(), cols, QUALITY_ROWS)
    aggs = [F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct_rows")]
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        floating = isinstance(dtype, (DoubleType, FloatType))
        aggs += [
            F.sum(F.when(F.col(c).isNull(), F.col("_copies")).otherwise(0)).alias(f"null{i}"),
            (F.sum(F.when(F.isnan(c), F.col("_copies")).otherwise(0)) if floating else F.lit(0)).alias(f"nan{i}"),
            F.count_distinct(F.col(c)).alias(f"dist{i}"),
        ]
    wide = grouped.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col("_rows").cast("long").alias("n_rows"),
                              F.col(f"null{i}").cast("long").alias("n_null"),
                              F.col(f"nan{i}").cast("long").alias("n_nan"),
                              F.col(f"dist{i}").cast("long").alias("n_distinct"),
                              (F.col("_rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))
