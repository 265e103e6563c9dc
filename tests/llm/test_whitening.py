"""Whitening against NumPy's dense solvers, on made-up vectors."""

import numpy as np
import pytest

from paylens.llm.whitening import directions, squared_singular_values, triangle, whiten


def matrices():
    rng = np.random.default_rng(1)
    yield rng.standard_normal((200, 30))
    yield rng.standard_normal((5, 30))  # fewer rows than dimensions
    yield rng.standard_normal((500, 64)) * np.logspace(0, -7, 64)
    yield np.vstack([np.eye(8)] * 4)  # all values equal
    yield np.diag([1.0, 1, 1, 2, 2, 3])
    yield np.outer(rng.standard_normal(40), np.arange(6))  # one direction only
    q = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    yield q * np.repeat([5.0, 5 + 1e-13, 2, 1e-3], 5) @ q.T  # clusters of close values
    yield np.zeros((3, 4))


@pytest.mark.parametrize("rows", list(matrices()))
def test_directions_are_singular_vectors(rows):
    axes, values, total = directions(triangle([rows]), 16)
    exact = np.linalg.svd(rows, compute_uv=False) ** 2
    assert len(values) == min(16, np.linalg.matrix_rank(rows))
    np.testing.assert_allclose(values, exact[:len(values)], rtol=1e-10)
    np.testing.assert_allclose(total, exact.sum(), rtol=1e-12)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-9)
    np.testing.assert_allclose(rows.T @ (rows @ axes), axes * values, atol=1e-9 * max(exact[0], 1e-300))


def test_small_values_keep_their_relative_accuracy():
    diagonal, above = np.array([1.0, 1e-3, 1e-6, 1e-9]), np.array([1e-1, 1e-4, 1e-7])
    product = np.prod(squared_singular_values(diagonal, above))
    assert product == pytest.approx(np.prod(diagonal ** 2), rel=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    points = np.floor(rng.standard_normal((300, 6)) * [1, 2, 3, 4, 5, 0] * 20).astype(int) + 1_000_000
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(900, rows[0][1], 1), (None, rows[1][1], 1), (901, None, 1), (902, [], 1), (903, [1, 2], 1),
           (904, [None] * 6, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, n int").repartition(3)
    found = whiten(frame, components=16).collect()
    fit = np.unique(points, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    variances, axes = variances[:0:-1], axes[:, :0:-1]  # the last dimension never varies
    assert len(found) == 302 * 5 and {r.component for r in found} == {1, 2, 3, 4, 5}
    sums = fit.sum(axis=0)
    for r in found:
        at = {900: 0, None: 1}.get(r.vec_id, r.vec_id)
        white = (points[at] - fit.mean(axis=0)) @ axes[:, r.component - 1] / variances[r.component - 1] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(white), abs=1e-8)
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
        assert r.n == len(fit) and r.deviation == ((len(fit) * points[at] - sums) ** 2).sum()
        assert r.identity_error < 1e-10
    for few in (frame.limit(0), frame.where("vec_id IN (0, 900)"), frame.where("vec_id = 901")):
        assert whiten(few).count() == 0
