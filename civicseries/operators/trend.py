"""Trend-cycle filtering and spline interpolation, one Python call per series.

Each series is short (bounded by its time span) and is handed to a NumPy
kernel by ``groupBy(...).applyInPandas``; Spark hash-partitions the series, so
work spreads over executors and no series leaves its task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from civicseries.session import spread


def hp_trend(y: np.ndarray, lamb: float = 1600.0) -> np.ndarray:
    """Hodrick-Prescott trend: solve (I + lamb D'D) trend = y, D the second difference.

    The system is symmetric positive definite and pentadiagonal; it is solved
    by banded Cholesky in O(n).
    """
    n = len(y)
    # Bands of A = I + lamb D'D: main, first and second off-diagonals.
    d0 = np.full(n, 6.0)
    d0[[0, -1]] = 1.0
    if n > 2:
        d0[[1, -2]] = 5.0
    d1 = np.full(n - 1, -4.0)
    d1[[0, -1]] = -2.0
    d2 = np.ones(n - 2)
    if n == 3:
        d0[:] = [1.0, 4.0, 1.0]
        d1[:] = [-2.0, -2.0]
    a0 = 1.0 + lamb * d0
    a1 = lamb * d1
    a2 = lamb * d2
    # Banded LDL' factorisation.
    dd = np.zeros(n)
    l1 = np.zeros(n)
    l2 = np.zeros(n)
    for i in range(n):
        s = a0[i]
        if i >= 1:
            s -= l1[i - 1] ** 2 * dd[i - 1]
        if i >= 2:
            s -= l2[i - 2] ** 2 * dd[i - 2]
        dd[i] = s
        if i + 1 < n:
            t = a1[i]
            if i >= 1:
                t -= l1[i - 1] * l2[i - 1] * dd[i - 1]
            l1[i] = t / dd[i]
        if i + 2 < n:
            l2[i] = a2[i] / dd[i]
    z = np.array(y, dtype=float)
    for i in range(n):
        if i >= 1:
            z[i] -= l1[i - 1] * z[i - 1]
        if i >= 2:
            z[i] -= l2[i - 2] * z[i - 2]
    z /= dd
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            z[i] -= l1[i] * z[i + 1]
        if i + 2 < n:
            z[i] -= l2[i] * z[i + 2]
    return z


def hp_filter(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "value",
              lamb: float = 1600.0) -> DataFrame:
    """Add ``trend`` and ``cycle`` to each series ordered by ``order``.

    A series with a null value or fewer than three points gets null trend and cycle.
    """
    keys, order = list(keys), list(order)
    schema = T.StructType(list(df.schema.fields) + [T.StructField("trend", T.DoubleType()),
                                                    T.StructField("cycle", T.DoubleType())])

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order).reset_index(drop=True)
        y = pdf[value].to_numpy(dtype=float)
        if len(y) < 3 or np.isnan(y).any():
            pdf["trend"] = np.nan
            pdf["cycle"] = np.nan
        else:
            t = hp_trend(y, lamb)
            pdf["trend"] = t
            pdf["cycle"] = y - t
        return pdf

    return spread(df, keys).groupBy(*keys).applyInPandas(kernel, schema)


def not_a_knot_spline(x: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Evaluate the not-a-knot cubic spline through (x, y) at ``at`` (within [x0, xn]).

    Solves for the second derivatives M with interior continuity equations and
    third-derivative continuity at the second and second-to-last knots.
    """
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    r = np.zeros(n)
    a[0, 0], a[0, 1], a[0, 2] = -h[1], h[0] + h[1], -h[0]
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        r[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    a[n - 1, n - 3], a[n - 1, n - 2], a[n - 1, n - 1] = -h[n - 2], h[n - 3] + h[n - 2], -h[n - 3]
    m = np.linalg.solve(a, r)
    idx = np.clip(np.searchsorted(x, at, side="right") - 1, 0, n - 2)
    x0, x1, hh = x[idx], x[idx + 1], h[idx]
    return (m[idx] * (x1 - at) ** 3 / (6 * hh) + m[idx + 1] * (at - x0) ** 3 / (6 * hh)
            + (y[idx] / hh - m[idx] * hh / 6) * (x1 - at) + (y[idx + 1] / hh - m[idx + 1] * hh / 6) * (at - x0))


def spline_fill(df: DataFrame, keys: Sequence[str], x: str, value: str = "value", min_knots: int = 4) -> DataFrame:
    """Fill null ``value`` between the first and last non-null knot by a not-a-knot spline.

    Knots keep their values; points outside the knots stay null, as do all
    gaps of a series with fewer than ``min_knots`` knots.
    """
    keys = list(keys)
    schema = df.schema

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x).reset_index(drop=True)
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[value].to_numpy(dtype=float)
        known = ~np.isnan(ys)
        if known.sum() >= min_knots:
            kx, ky = xs[known], ys[known]
            inside = (~known) & (xs > kx[0]) & (xs < kx[-1])
            ys = ys.copy()
            ys[inside] = not_a_knot_spline(kx, ky, xs[inside])
            pdf[value] = ys
        return pdf

    return spread(df, keys).groupBy(*keys).applyInPandas(kernel, schema)
