"""Whitening embeddings: uncorrelated components of unit variance, the strongest directions first.

Spark adds up the covariance matrix, whose size depends on the dimensions only.
Its leading eigenvectors come from contour integration (FEAST): a quadrature
over shifted solves along a circle around an interval of eigenvalues projects
onto their eigenvectors, and the Rayleigh-Ritz method separates these.  The
signs of a factorisation's pivots count the eigenvalues above any number; they
tell where to put the circle and that none within it was missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servq.llm.vectors import covariance, totals

COMPONENTS = 8
QUADRATURE_POINTS = 8
MOST_ROUNDS = 60
#: Directions with a smaller share of the largest variance hold rounding errors only.
_LEAST_SHARE = 1e-12


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of its shifted factorisation."""
    rest = matrix - bound * np.eye(len(matrix))
    least = np.finfo(float).eps * (np.abs(rest).max() or 1.0)
    positive = 0
    while len(rest):
        k = int(np.abs(np.diag(rest)).argmax())
        pivot, column = rest[k, k], np.delete(rest[:, k], k)
        if abs(pivot) < least:
            pivot = -least
        positive += pivot > 0
        rest = np.delete(np.delete(rest, k, 0), k, 1) - np.outer(column, column) / pivot
    return int(positive)


def leading_interval(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval with the ``count`` largest eigenvalues, and how many it holds; more only where they can't be told apart."""
    top = float(np.abs(matrix).sum(1).max())
    low, high = -top, top * (1 + 1e-9)
    inside = len(matrix)
    above = high
    while inside != count and above - low > 1e-13 * top:
        middle = (low + above) / 2
        found = eigenvalues_above(matrix, middle)
        if found >= count:
            low, inside = middle, found
        else:
            above = middle
    return low, high, inside


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in (low, high], largest first, and their unit eigenvectors as columns."""
    d = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turn = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(d) - matrix) for t in turn]
    basis = np.random.default_rng(0).standard_normal((d, min(d, 2 * count + 8)))
    best, before = None, np.inf
    for _ in range(MOST_ROUNDS):
        projected = sum(w / 2 * (radius * t * (inverse @ basis)).real for t, w, inverse in zip(turn, weights, inverses))
        frame, _ = np.linalg.qr(projected)
        values, within = np.linalg.eigh(frame.T @ matrix @ frame)
        basis, values = (frame @ within)[:, ::-1], values[::-1]
        inside = int(((values > low) & (values <= high)).sum())
        error = np.abs(matrix @ basis[:, :count] - basis[:, :count] * values[:count]).max()
        if inside == count and error < before:
            best = values[:count], basis[:, :count]
        if best is not None and (error <= 1e-15 * high or error >= before / 2):
            return best  # as exact as rounding allows
        before = error if inside == count else np.inf
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside} were found")


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten vectors: ``whitened = (vector - mean) @ directions / sqrt(variances)``."""

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / max(self.n, 1) for s in self.sums])


def fit(vectors: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Learns the whitening of ``vectors`` (vector, arrays of ``dimensions`` numbers) from all rows.

    There are fewer than ``components`` where fewer directions have any
    variance, and none for no vectors, a single one or equal ones.  Integers
    are added up exactly.
    """
    n, sums = totals(vectors, dimensions)
    none = Whitening(n, sums if n else [0] * dimensions, np.zeros(0), np.zeros((dimensions, 0)), np.zeros(0))
    if not n:
        return none
    matrix = covariance(vectors, none.mean, n)
    scale = float(np.trace(matrix))
    count = min(components, eigenvalues_above(matrix, _LEAST_SHARE * scale)) if scale > 0 else 0
    if not count:
        return none
    values, directions = eigenpairs_between(matrix, *leading_interval(matrix, count))
    return Whitening(n, sums, values[:count], directions[:, :count], values[:count] / scale)


def apply(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Adds ``whitened``, the components of ``vector``; a column of that name is replaced."""
    mean, scaled = whitening.mean, whitening.directions / np.sqrt(whitening.variances)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def whiten(batch: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(batch.to_list()).astype(float) - mean) @ scaled), batch.index)

    return vectors.withColumn("whitened", whiten("vector"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity matrix."""
    n, sums = totals(whitened, components, "whitened")
    if not n or not components:
        return 0.0
    return float(np.abs(covariance(whitened, np.array(sums) / n, n, "whitened") - np.eye(components)).max())
