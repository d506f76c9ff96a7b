"""Whitened vectors against a dense eigendecomposition, and vectors that can't be used."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerframe.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x")
                                  for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")


def whole(vectors):
    return np.floor(1024 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64) + 100_000


@pytest.mark.parametrize("d,flat", [(5, False), (40, True), (70, False)])
def test_whitening_matches_dense_eigenvectors(spark, d, flat):
    rng = np.random.default_rng(d)
    spread = np.linspace(1.0, 1.05, d) if flat else np.linspace(0.1, 3, d) ** 2
    vectors = rng.standard_normal((600, d)) * spread + 5
    x = whole(vectors)
    got = whitening.whiten(table(spark, vectors).repartition(3)).toPandas().sort_values(["vec_id", "component"])
    k = min(8, d)
    assert len(got) == 600 * k and set(got["n"]) == {600}
    values, q = np.linalg.eigh(np.cov(x.T, bias=True))
    values, q = values[::-1][:k], q[:, ::-1][:, :k]
    want = (x - x.mean(0)) @ q / np.sqrt(values)
    have = got["whitened"].to_numpy().reshape(600, k)
    signs = np.sign((want * have).sum(0))
    assert np.abs(want * signs - have).max() < 1e-8
    assert np.allclose(got["explained"][:k], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(600, k)[:, 0] == ((600 * x - x.sum(0)) ** 2).sum(1)).all()


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(1)
    good = rng.standard_normal((30, 3)).tolist()
    bad = [None, [], [1, None, 2], [1, float("nan"), 2], [float("inf"), 0, 0], [1, 2]]
    got = whitening.whiten(table(spark, [*good, *bad, good[0]])).toPandas()
    assert set(got["vec_id"]) == {*range(30), 36} and set(got["n"]) == {31}


def test_vectors_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2, 3]] * 4)).count() == 0
    # All vectors on one line: a single direction.
    line = whitening.whiten(table(spark, [[i, 2 * i, 0] for i in range(9)])).toPandas()
    assert set(line["component"]) == {1} and line["explained"].iloc[0] == pytest.approx(1)


def test_large_entries_keep_exact_distances(spark):
    vectors = [[1e12, 1], [-1e12, 2], [1, 3]]
    got = whitening.whiten(table(spark, vectors), components=1).toPandas().sort_values("vec_id")
    x = [[int(c) for c in row] for row in whole(vectors)]
    want = [sum((3 * c - sum(column)) ** 2 for c, column in zip(row, zip(*x))) for row in x]
    # Two of the distances don't fit 64 bits.
    assert want[0] >= 1 << 63 and got["deviation"].isna().tolist() == [True, True, False]
    assert got["deviation"].iloc[2] == want[2] and got["whitened"].abs().max() < 2
