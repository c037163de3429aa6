"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors, one row each, the method builds orthonormal
columns V and U and an upper bidiagonal B with X V = U B, one column per pass
over the data: each pass multiplies X with the newest v and the transpose of X
with the u that this gives. The singular values and right singular vectors of
the small B then give the deviations and components of X.

Only sums cross the network. A u is as long as the data, so it is never
stored: it equals X w for a short w, and every task rebuilds its share of all
earlier u from their w, which also makes full reorthogonalisation part of the
same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: A component is done when its residual is this small beside the largest deviation.
TOLERANCE = 1e-13
#: Directions with less than this share of the largest deviation count as constant.
CONSTANT = 1e-10


@dataclass(frozen=True)
class Whitening:
    """Sums of the ``n`` fitted vectors, and their leading components (one column each) with deviation and share of variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The array that ``per_batch`` returns, summed over all batches of vectors; tasks send one array each."""
    dtype = np.int64 if kind == "long" else np.float64

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + per_batch(_rows(batch, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total.astype(dtype)})

    sums = (vectors.select("vector").mapInArrow(partial_sums, f"at int, value {kind}")
            .groupBy("at").agg(F.sum("value").alias("value")).collect())
    return np.array([row["value"] for row in sorted(sums, key=lambda row: row["at"])], dtype)


def _products(vectors: DataFrame, n: int, sums: np.ndarray, earlier: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, float]:
    """For p = X w and U = X ``earlier``: Uᵀp, pᵀp, Xᵀp and the sum of all squares of X."""
    k = earlier.shape[1]

    def multiply(rows: np.ndarray) -> np.ndarray:
        x = (n * rows - sums) / n
        p = x @ w
        return np.concatenate([(x @ earlier).T @ p, [p @ p], x.T @ p, [np.einsum("ij,ij->", x, x)]])

    total = _summed(vectors, multiply, len(sums), "double")
    return total[:k], total[k], total[k + 1:-1], total[-1]


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _leading_components(products: Callable, size: int, wanted: int, known: np.ndarray, known_deviations: np.ndarray,
                        rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, bool]:
    """Up to ``wanted`` right singular vectors of X orthogonal to the ``known`` ones, their singular values,
    and whether the steps went through the whole space."""
    held = known.shape[1]
    v = _orthogonal(rng.standard_normal(size), known)
    v /= np.linalg.norm(v)
    basis = np.column_stack([known, v])
    lefts, images = known / known_deviations, known * known_deviations
    diagonal, above = [], []
    w = v
    while True:
        overlap, squares, image, _ = products(lefts, w)
        w, image = w - lefts @ overlap, image - images @ overlap
        alpha = np.sqrt(max(squares - overlap @ overlap, 0.0))
        scale = max([alpha, *diagonal, *known_deviations])
        if alpha <= CONSTANT * scale:  # X v lies in what U spans already
            diagonal.append(0.0)
            rest = 0.0
        else:
            diagonal.append(alpha)
            lefts, images = np.column_stack([lefts, w / alpha]), np.column_stack([images, image / alpha])
            following = _orthogonal(image / alpha - alpha * v, basis)
            rest = np.linalg.norm(following)
        left, deviations, right = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        open_ends = rest * np.abs(left[-1, :wanted])
        whole = basis.shape[1] == size
        if whole or rest <= CONSTANT * scale or (len(diagonal) >= wanted and open_ends.max() <= TOLERANCE * scale):
            return basis[:, held:] @ right.T[:, :wanted], deviations[:wanted], whole
        above.append(rest)
        v = following / rest
        basis = np.column_stack([basis, v])
        w = v - rest * lefts[:, -1]


def fit_whitening(vectors: DataFrame, components: int, seed: int = 0) -> Whitening | None:
    """Leading principal components of ``vectors`` (vector array<long>, all of one length, no nulls); None without vectors.

    The table is read once per step, so it should be a stored one. Steps grow
    with the vector length at most, not with the number of vectors. Equal
    deviations give any orthonormal set of their directions. Directions
    without variance are left out, so there may be fewer components than asked.
    """
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    totals = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)), size, "long")
    n, sums = int(totals[-1]), totals[:-1]
    products = lambda earlier, w: _products(vectors, n, sums, earlier, w)
    squares = products(np.zeros((size, 0)), np.zeros(size))[3]
    if not squares:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    rng = np.random.default_rng(seed)
    wanted = min(components, size)
    found, deviations, whole = _leading_components(products, size, wanted, np.zeros((size, 0)), np.zeros(0), rng)
    while not whole:
        # One start finds one direction per deviation. Others of equal deviation, and what an early end
        # left out, show up from a new start beside the directions found so far.
        varying = deviations > CONSTANT * deviations[0]
        found, deviations = found[:, varying], deviations[varying]
        if found.shape[1] == size:
            break
        more, more_deviations, _ = _leading_components(products, size, 1, found, deviations, rng)
        if more_deviations[0] <= (deviations[-1] if len(deviations) >= wanted else CONSTANT * deviations[0]):
            break
        order = np.argsort(-np.append(deviations, more_deviations), kind="stable")[:wanted]
        found = np.column_stack([found, more])[:, order]
        deviations = np.append(deviations, more_deviations)[order]
    varying = deviations > CONSTANT * deviations[0]
    found, deviations = found[:, varying], deviations[varying]
    return Whitening(n, sums, found, deviations / np.sqrt(n), deviations ** 2 / squares)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (vector_id long, vector array<long>) as vector_id, deviation decimal(38,0) and whitened array<double>.

    ``whitened`` has one entry per component of the model: the centred vector
    along it, in units of its deviation. ``deviation`` is the exact squared
    length of n times the centred vector.
    """
    n, sums = model.n, model.sums
    projection = model.components / model.deviations if len(model.deviations) else model.components

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = n * _rows(batch, len(sums)) - sums
            if scaled.size and int(np.abs(scaled).max()) ** 2 * len(sums) >= 2 ** 63:
                exact = pa.array([Decimal(sum(int(e) ** 2 for e in row)) for row in scaled], pa.decimal128(38, 0))
            else:
                exact = pa.array((scaled ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            whitened = (scaled / n) @ projection
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vector_id"), exact, pa.ListArray.from_arrays(ends, whitened.ravel())],
                ["vector_id", "deviation", "whitened"])

    return (vectors.select("vector_id", "vector")
            .mapInArrow(project, "vector_id long, deviation decimal(38,0), whitened array<double>"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened ``vectors`` minus the identity; 0 without components.

    Whitened vectors are centred by the exact mean before they are multiplied.
    """
    k = len(model.deviations)
    if not k:
        return 0.0
    projection = model.components / model.deviations

    def squares(rows: np.ndarray) -> np.ndarray:
        z = ((model.n * rows - model.sums) / model.n) @ projection
        return (z.T @ z).ravel()

    covariance = _summed(vectors, squares, len(model.sums), "double").reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())
