"""Comparable house values against a search through all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same
from ledgerframe.plans import neighbours


def brute(blocks, nearest):
    out = {}
    for i, x, y, _ in blocks:
        others = sorted(((x - a) ** 2 + (y - b) ** 2, v) for j, a, b, v in blocks if j != i)
        reach = others[min(nearest, len(others)) - 1][0] if others else 0
        values = [v for d, v in others if d <= reach]
        out[i] = (len(values), sum(values) / len(values) if values else None)
    return out


@pytest.mark.parametrize("size", [1, 2, 11, 300])
def test_comparables_match_brute_force(spark, size):
    rng = np.random.default_rng(size)
    # A dense town with shared points, a sparse country and blocks far from everything.
    town, country = rng.integers(0, 6, (size, 2)), rng.integers(-400, 400, (size, 2))
    places = np.where(rng.random((size, 1)) < 0.6, town, country)
    blocks = [(i, int(x), int(y), float(rng.integers(1, 500))) for i, (x, y) in enumerate(places)]
    if size == 300:
        blocks += [(1000, 9000, -7000, 5.0), (1001, 9003, -7000, 6.0)]
    df = spark.createDataFrame(blocks, "house_id long, x long, y long, value double")
    got = {r.house_id: (r.comparables, r.comparable_value) for r in neighbours.compare_nearby(df).collect()}
    want = brute(blocks, neighbours.NEAREST)
    assert got.keys() == want.keys()
    for i, (n, mean) in want.items():
        assert got[i] == (n, None if mean is None else pytest.approx(mean)), i


def test_no_blocks(spark):
    df = spark.createDataFrame([], "house_id long, x long, y long, value double")
    assert neighbours.compare_nearby(df).count() == 0


def test_comparable_values_match_sql(spark, odd_dir):
    assert_same(neighbours.comparable_house_values(spark, odd_dir), odd_dir,
                neighbours.COMPARABLE_HOUSE_VALUES_SQL, approx=1e-9)
