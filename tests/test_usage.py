"""Approximate percentiles of the usage measures against exact ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from ledgerframe.plans import usage


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_quantiles_are_within_the_rank_error(spark, tmp_path, accuracy):
    rng = np.random.default_rng(3)
    n = 20_000
    # Ties, a long tail with missing values, and a measure without any value.
    ties = rng.integers(0, 7, n).astype(float).tolist()
    tail = [None if i % 11 == 0 else float("nan") if i % 13 == 0 else float(v) for i, v in enumerate(rng.standard_cauchy(n))]
    rows = spark.createDataFrame(list(zip(range(n), ties, tail, [None] * n)), usage.USAGE_SCHEMA)
    rows.repartition(6).write.parquet(f"{tmp_path}/customer_usage.parquet")
    got = {(r.measure, r.p): r.value for r in usage.approx_usage_quantiles(spark, str(tmp_path), accuracy=accuracy).collect()}
    assert len(got) == 15 and all(got["n3", p] is None for p in usage.QUANTILES)
    for name, values in (("n1", ties), ("n2", tail)):
        present = sorted(v for v in values if v is not None and v == v)
        slack = len(present) / accuracy + 1
        for p in usage.QUANTILES:
            low, high = bisect_left(present, got[name, p]), bisect_right(present, got[name, p])
            assert low < high, "not a value of the column"
            assert low - slack <= p * len(present) <= high + slack, (name, p)
