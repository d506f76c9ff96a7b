"""Whitening of embedding vectors by Chebyshev-filtered subspace iteration.

The covariance matrix V of the vectors is never formed. A block of directions Q is improved by
passes that compute VQ over all vectors:

1. A polynomial of V, applied by the Chebyshev recurrence, damps the part of the spectrum that
   isn't wanted and lets the rest grow.
2. QR makes the block orthonormal, and the small matrix QᵀVQ gives the best eigenvectors
   within it (Rayleigh-Ritz).
3. The length of VQ - Qe certifies each of them. The passes go on until rounding is all that is left.

Only matrices of one vector's length leave the tasks. Vectors are held as whole numbers, so sums
and distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.texts import stored

SCALE, SHIFT = 1024, 100_000  # an entry c becomes the whole number floor(SCALE * c) + SHIFT
DEGREE = 10  # of the filter: passes between two looks at the block
GUARD = 4  # directions in the block for each that is wanted
PROBES = 12  # passes that estimate the least eigenvalue
PRECISION = 1e-13  # of the eigenvectors' residuals, relative to the largest eigenvalue


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """(id, x) with each usable vector as 64-bit whole numbers, and the vectors' length.

    Vectors are unusable if they are null or empty or hold null, NaN or infinite entries. If lengths
    differ, the most frequent one counts (the greatest of several).
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "size(v) > 0 AND NOT exists(v, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))")
    size = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if size is None:
        return rows.select("id", F.lit(b"").alias("x")).limit(0), 0

    @F.pandas_udf("binary")
    def whole(v: pd.Series) -> pd.Series:
        x = np.floor(SCALE * np.stack(v.to_numpy())).astype(np.int64) + SHIFT if len(v) else v
        return pd.Series([r.tobytes() for r in x], dtype=object)

    return stored(rows.where(F.size("v") == size.d).select("id", whole("v").alias("x"))), size.d


def _matrix(x: pd.Series, d: int) -> np.ndarray:
    return np.frombuffer(b"".join(x), np.int64).reshape(-1, d)


def summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], d: int, kind: str = "double") -> np.ndarray:
    """The sum of ``of(x)`` over all blocks x of vectors, an array of fixed size."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((of(_matrix(b["x"], d)).ravel() for b in batches if len(b)), 0)
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "value": total})

    found = (rows.select("x").mapInPandas(parts, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
             .orderBy("i").toPandas())
    return found["value"].to_numpy()


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Vectors minus their mean; its whole part goes first, so that nothing is lost to large entries."""
    return (x - sums // n) - (sums % n) / n


class Covariance:
    """The covariance matrix of stored vectors, known by what it does to others."""

    def __init__(self, rows: DataFrame, d: int) -> None:
        self.rows, self.d = rows, d
        sums = summed(rows, lambda x: np.append(x.sum(0), len(x)), d, "long")
        self.n, self.sums = n, s = int(sums[-1]), sums[:-1]
        self.trace = float(summed(rows, lambda x: np.square(centred(x, s, n)).sum(keepdims=True), d)[0]) / n

    def __matmul__(self, q: np.ndarray) -> np.ndarray:
        sums, n = self.sums, self.n

        def times(x: np.ndarray) -> np.ndarray:
            c = centred(x, sums, n)
            return c.T @ (c @ q)
        return summed(self.rows, times, self.d).reshape(q.shape) / n

    def least_eigenvalue(self, rng: np.random.Generator) -> float:
        """A bound below most of the spectrum, by Lanczos steps from a random direction."""
        basis = np.zeros((self.d, 0))
        q, diagonal, beside = rng.standard_normal((self.d, 1)), [], []
        q /= np.linalg.norm(q)
        for _ in range(min(PROBES, self.d)):
            basis = np.hstack([basis, q])
            r = self @ q
            diagonal.append((q.T @ r).item())
            for _ in range(2):
                r -= basis @ (basis.T @ r)
            beside.append(np.linalg.norm(r))
            if beside[-1] <= 1e-12 * self.trace:
                break
            q = r / beside[-1]
        values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
        return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def chebyshev_filter(v: Covariance, q: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A polynomial of V times Q that is small on [low, cut] and 1 at ``top``."""
    half, middle = (cut - low) / 2, (cut + low) / 2
    scale = first = half / (top - middle)
    before, now = q, (v @ q - middle * q) * scale / half
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (v @ now - middle * now) - scale * after * before
        scale = after
    return now


def leading_eigenvectors(v: Covariance, count: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of V, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out. The block doubles when a filter gains
    little, as for many nearly equal eigenvalues; a block of full size is exact at once.
    """
    rng = np.random.default_rng(seed)
    width, low, error = min(v.d, count * GUARD), v.least_eigenvalue(rng), np.inf
    block = rng.standard_normal((v.d, width))
    while True:
        q = np.linalg.qr(block)[0]
        image = v @ q
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        last, error = error, np.linalg.norm(image - q * values, axis=0)[:count].max()
        done = error <= PRECISION * values[0] and error > last / 2
        if done or width == v.d or values[0] <= 0:
            keep = values[:count] > v.d * np.finfo(float).eps * max(values[0], 0)
            return values[:count][keep], q[:, :count][:, keep]
        if error > last / 4 and error > PRECISION * values[0]:
            width = min(v.d, width * 2)
            q = np.hstack([q, rng.standard_normal((v.d, width - q.shape[1]))])
            block = q
            continue
        cut = max(values[-1], low + 1e-3 * (values[0] - low))
        block = chebyshev_filter(v, q, low, cut, values[0]) if values[0] > cut else q


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 8) -> DataFrame:
    """The vectors projected on their leading principal directions, each scaled to unit variance.

    One row per usable vector and component: the id, ``component`` (from 1, by falling variance),
    ``n`` (vectors), ``deviation`` (the squared distance from the mean times n squared, exact; null if
    that exceeds 64 bits), ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the result's covariance is from the identity at most).

    Repeated rows count each time, rows with a null id like others. Unusable vectors (see
    :func:`whole_vectors`) are left out, and directions without variance give no row: a table of
    equal vectors gives none at all. Other columns are not carried.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows, d = whole_vectors(vectors, id_col, vector_col)
    if not d:
        return vectors.sparkSession.createDataFrame([], schema)
    v = Covariance(rows, d)
    values, q = leading_eigenvectors(v, min(components, d))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = q / np.sqrt(values)
    identity_error = float(np.abs(axes.T @ (v @ axes) - np.eye(len(values))).max())
    explained, n, sums = values / v.trace, v.n, v.sums

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["x"], d)
            # Python's own whole numbers take over where 64 bits may not do.
            wide = len(x) and d * (float(n) * np.abs(x - sums // n).max() + n) ** 2 >= 2.0 ** 62
            off = x.astype(object) * n - sums.astype(object) if wide else x * n - sums
            deviation = [int(s) if s < 1 << 63 else None for s in (off * off).sum(1)]
            rows, k = len(x), len(values)
            yield pd.DataFrame({
                id_col: batch["id"].repeat(k).reset_index(drop=True), "component": np.tile(np.arange(1, k + 1), rows),
                "n": n, "deviation": pd.Series(deviation, dtype="Int64").repeat(k).reset_index(drop=True),
                "whitened": (centred(x, sums, n) @ axes).ravel(), "explained": np.tile(explained, rows),
                "identity_error": identity_error})

    return rows.mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place on the eight leading principal directions, at unit variance."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
