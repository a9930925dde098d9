"""Whitening against numpy, on vectors that the tests make."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsentry.llm import whitening


def whitened(spark, vectors, number=8):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    return whitening.whiten(rows, "vec_id", "v", number).orderBy("vec_id", "component").collect()


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * 50).astype(int) + 10**6
    rows = whitened(spark, [*x.tolist(), None, [1, 2], [None] * 5], 3)
    assert len(rows) == 600 and {r.n for r in rows} == {200}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    z = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([r.whitened for r in rows]).reshape(200, 3)
    assert np.allclose(np.abs(got), np.abs(z), atol=1e-6)
    assert np.allclose(got * np.sign(got[0]) * np.sign(z[0]), z, atol=1e-6)
    assert np.allclose([r.explained for r in rows[:3]], values[::-1][:3] / values.sum())
    assert rows[0].identity_error < 1e-9
    deviation = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in rows[::3]] == deviation.tolist()


def test_equal_variances_and_missing_ones(spark):
    # Two equal variances, and a third dimension without any; repeated rows count.
    rows = whitened(spark, [[1, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5]] * 2)
    assert [r.component for r in rows[:2]] == [1, 2] and len(rows) == 16
    assert rows[0].identity_error < 1e-12 and rows[0].explained == 0.5


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 5, [[], []]])
def test_nothing_to_whiten(spark, vectors):
    assert whitened(spark, vectors) == []


def test_large_entries_are_summed_exactly():
    y = np.random.default_rng(1).integers(-(1 << 45), 1 << 45, (50, 3))
    assert (whitening.gram(y) == y.astype(object).T @ y.astype(object)).all()


def test_quantised(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0])],
                                 "id int, v array<float>")
    assert [tuple(r) for r in whitening.quantised(rows, "v", 64).collect()] == [(1, [32, -1])]


def test_polynomial_and_roots(spark):
    roots = [9, 4, 4, 1, 0]
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(5, 5)))[0]
    assert np.allclose(np.poly(q @ np.diag(roots) @ q.T)[::-1], whitening.characteristic_polynomial(spark, np.diag(roots).astype(object)))
    found = whitening.largest_roots(whitening.characteristic_polynomial(spark, np.diag(roots).astype(object)), 5)
    assert [(r >> whitening.FRACTION, m) for r, m in found] == [(9, 1), (4, 2), (1, 1)]
