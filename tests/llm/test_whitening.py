"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from servq.llm import vectors, whitening


def _matrix(values, seed=1):
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(100, 1, 40), np.r_[5.0, 4.999999, np.linspace(4.9, 0.1, 30)], np.r_[[3.0] * 12, [1.0] * 20], np.r_[1e9, np.ones(9)], [2.0],
])
def test_leading_eigenpairs_equal_full_decomposition(values):
    matrix = _matrix(np.array(values))
    count = min(8, len(values))
    found, directions = whitening.eigenpairs_between(matrix, *whitening.leading_interval(matrix, count))
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found) >= count and np.allclose(found, expected[: len(found)], rtol=1e-12, atol=1e-15 * expected[0])
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12 * expected[0]


def test_eigenvalues_are_counted():
    matrix = _matrix(np.arange(1.0, 21))
    assert [whitening.eigenvalues_above(matrix, b) for b in (0.5, 7.5, 19.5, 21)] == [20, 13, 1, 0]
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0.0) == 1


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 100 + 1e6).astype(int)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, vector array<long>")
    found = whitening.fit(rows, 12, components=5)
    assert found.sums == data.sum(0).tolist()
    white = whitening.apply(rows, found)
    assert whitening.identity_error(white, 5) < 1e-10
    values, directions = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    mine = np.array([r.whitened for r in white.orderBy("id").collect()])
    assert np.allclose(np.abs(mine), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained, values[::-1][:5] / values.sum())


@pytest.mark.parametrize("rows, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [2.0, 0.0]], 1)])
def test_few_or_equal_vectors(spark, rows, components):
    df = spark.createDataFrame([(v,) for v in rows], "vector array<double>")
    found = whitening.fit(df, 2)
    assert len(found.variances) == components
    assert [len(r.whitened) for r in whitening.apply(df, found).collect()] == [components] * len(rows)


def test_odd_vectors_are_left_out(spark):
    rows = [[1.0, 2.0], [3.0, 4.0], None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    df = spark.createDataFrame([(v,) for v in rows], "vector array<double>").where(vectors.finite(F.col("vector")))
    kept, size = vectors.of_common_length(df)
    assert size == 2 and [r.vector for r in kept.collect()] == rows[:2]
