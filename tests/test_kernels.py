"""NumPy kernels of the series models on cases with known answers and laws."""

from __future__ import annotations

import numpy as np
from civicseries.operators.trend import hp_trend, not_a_knot_spline


def test_hp_known_answer():
    got = hp_trend(np.array([1, 3, 2, 5, 4, 7.0]), 1600)
    assert np.allclose(got, [1.095629, 2.123842, 3.151995, 4.180576, 5.209353, 6.238606], atol=1e-6)


def test_hp_matches_dense_solve_and_laws():
    rng = np.random.default_rng(1)
    for n in (3, 4, 7, 40):
        y = rng.normal(size=n)
        d = np.diff(np.eye(n), 2, axis=0)
        assert np.allclose(hp_trend(y), np.linalg.solve(np.eye(n) + 1600 * d.T @ d, y), atol=1e-9)
    line = 2.0 * np.arange(20) + 1
    assert np.allclose(hp_trend(line), line, atol=1e-8)


def test_spline_known_answer_and_cubic():
    x = np.array([2, 6, 10, 14.0])
    got = not_a_knot_spline(x, np.array([100, 110, 130, 120.0]), np.array([3, 4, 5, 7, 8, 9, 11, 12, 13.0]))
    assert np.allclose(got, [99.375, 101.25, 105, 115.625, 121.25, 126.25, 131.875, 131.25, 127.5])
    xs = np.arange(9.0)
    at = xs[:-1] + 0.25
    assert np.allclose(not_a_knot_spline(xs, xs ** 3 - 2 * xs, at), at ** 3 - 2 * at)
