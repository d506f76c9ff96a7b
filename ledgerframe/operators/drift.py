"""How far two groups of rows differ in the distribution of their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.metrics import sum_before
from ledgerframe.session import ensure_checkpoint_dir

# Distinct values are dealt over so many ranges, each about as full as the others. A power of two.
RANGES = 256


def value_counts_by_group(groups: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """(feature, value, n0, n1, ...): how often each present value of a column occurs in each group."""
    sides = []
    for i, rows in enumerate(groups):
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        sides.append(rows.select(F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)").select(
            "feature", "value", *[F.lit(int(i == j)).alias(f"n{j}") for j in range(len(groups))]))
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side)
    return rows.groupBy("feature", "value").agg(*[F.sum(f"n{j}").alias(f"n{j}") for j in range(len(groups))])


def _range_of(value: Column, borders: Column) -> Column:
    """How many of the ascending ``borders`` lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(RANGES >> i) for i in range(1, RANGES.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.element_at(borders, at + step) < value, at + step).otherwise(at))


def compare_distributions(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts, means and the Kolmogorov-Smirnov distance of each column between two tables.

    One row per column: ``n_first``, ``n_second`` (values neither null nor NaN), ``mean_first``,
    ``mean_second`` and ``ks``, the greatest difference between the shares of values up to a bound,
    null if a table has no value.

    Values are counted first, so repeated ones cost nothing more. Quantiles of the distinct
    values cut each column into ranges; totals are accumulated across ranges and then within each,
    so no task sorts a whole column however its values lie.
    """
    counts = value_counts_by_group([first, second], cols)
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    shares = [i / RANGES for i in range(1, RANGES)]
    borders = counts.groupBy("feature").agg(F.percentile_approx("value", shares, 20_000).alias("borders"))
    placed = counts.join(F.broadcast(borders), "feature").withColumn(  # one row per column
        "place", _range_of(F.col("value"), F.col("borders")) + F.lit(0.5)).drop("borders")
    running = sum_before(placed, ["feature"], "place", ["n0", "n1"], buckets=RANGES, hi=RANGES,
                         tiebreak=["value"], totals=True)
    share = lambda n: (F.col(f"{n}_before") + F.col(n)) / F.when(F.col(f"{n}_total") > 0, F.col(f"{n}_total"))
    mean = lambda n: F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))) / F.when(F.sum(n) > 0, F.sum(n))
    found = running.groupBy("feature").agg(
        F.sum("n0").alias("n_first"), F.sum("n1").alias("n_second"), mean("n0").alias("mean_first"),
        mean("n1").alias("mean_second"), F.max(F.abs(share("n0") - share("n1"))).alias("ks"))
    names = counts.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(found, "feature", "left").withColumns(
        {n: F.coalesce(n, F.lit(0)) for n in ("n_first", "n_second")})
