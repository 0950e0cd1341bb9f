"""Seasonal decomposition by local regression (STL; Cleveland, Cleveland, McRae and Terpenning 1990) and breaks in level or slope.

Without robustness weights every smoother is a fixed matrix for a given length, so it is
built once for all series of that length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

YEAR = 12
#: Values in the windows of the seasonal, trend and low-pass smoothers.
SEASONAL, TREND, LOW_PASS = 7, 23, 13


@lru_cache(maxsize=256)
def local_lines(n: int, window: int, beyond: int = 0) -> np.ndarray:
    """The matrix that fits local straight lines to ``n`` values in a row, evaluated at each and ``beyond`` past both ends.

    A point is fitted by the ``window`` values around it, weighted by the tricube of their distance.
    """
    at = np.arange(1 - beyond, n + beyond + 1)[:, None]
    x = np.arange(1, n + 1)[None, :]
    width = min(window, n)
    left = np.clip(at - (window + 1) // 2 + 1, 1, n - width + 1)
    right = left + width - 1
    reach = np.maximum(at - left, right - at) + max(window - n, 0) // 2
    distance = np.abs(x - at)
    weight = np.where(distance <= 0.001 * reach, 1.0, (1 - np.minimum(distance / np.maximum(reach, 1), 1) ** 3) ** 3)
    weight *= (x >= left) & (x <= right) & (distance <= 0.999 * reach)
    weight /= weight.sum(axis=1, keepdims=True)
    middle = (weight * x).sum(axis=1, keepdims=True)
    spread = (weight * (x - middle) ** 2).sum(axis=1, keepdims=True)
    steep = np.sqrt(spread) > 0.001 * (n - 1)
    return weight * np.where(steep, 1 + (at - middle) * (x - middle) / np.where(steep, spread, 1), 1)


def _averages(values: np.ndarray, n: int) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return (total[n:] - total[:-n]) / n


def decompose(values: np.ndarray, passes: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal part of monthly values without gaps, two years or more; of one series, or one per column."""
    n = len(values)
    trend, seasonal = np.zeros(values.shape), np.zeros(values.shape)
    for _ in range(passes):
        rest = values - trend
        cycle = np.empty((n + 2 * YEAR, *values.shape[1:]))
        for month in range(YEAR):
            own = rest[month::YEAR]
            cycle[month::YEAR] = local_lines(len(own), SEASONAL, 1) @ own
        low = _averages(_averages(_averages(cycle, YEAR), YEAR), 3)
        seasonal = cycle[YEAR:-YEAR] - local_lines(n, LOW_PASS) @ low
        trend = local_lines(n, TREND) @ (values - seasonal)
    return trend, seasonal


def noise(month: np.ndarray, values: np.ndarray) -> float:
    """Half the variance of the differences between values twelve months apart; 0 where there are none or no noise."""
    _, early, late = np.intersect1d(month + YEAR, month, return_indices=True)
    if not len(early):
        return 0.0
    half = (values[late] - values[early]).var() / 2
    return half if half > (1e-9 * np.abs(values).max()) ** 2 else 0.0


def _line(x: np.ndarray, y: np.ndarray, at: float) -> float:
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    return float(y.mean() + slope * (at - x.mean()))


def breaks(month: np.ndarray, values: np.ndarray, shortest: int = YEAR, weight: float = 3.0) -> list[tuple[int, float, float]]:
    """(position, level before, level after) of each value at which a series leaves its straight line for another.

    The cuts have the least sum of squared distances from the lines plus a penalty of
    ``weight`` times noise times ln n each; of equal sums fewer cuts win, then earlier ones.
    Starts that can no longer be part of the best segmentation are dropped on the way.
    """
    n = len(values)
    v = noise(month, values) if n else 0.0
    if not v or n < 2 * shortest:
        return []
    x = (month - month.mean()) / YEAR
    # A line and a scale taken out change no cut, and keep the sums below small.
    y = values - values.mean()
    y = y - (x * y).sum() / (x * x).sum() * x
    scale = (y * y).mean() or 1.0
    y, penalty = y / np.sqrt(scale), weight * v * np.log(n) / scale
    sums = [np.cumsum(np.append(0.0, s)) for s in (x, y, x * x, x * y, y * y)]
    best, paths = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = -penalty
    retired = np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        starts = np.flatnonzero((np.arange(n + 1) <= end - shortest) & np.isfinite(best) & (retired > end))
        m = end - starts
        sx, sy, sxx, sxy, syy = (s[end] - s[starts] for s in sums)
        away = np.maximum(syy - sy * sy / m - (sxy - sx * sy / m) ** 2 / (sxx - sx * sx / m), 0)
        total = best[starts] + away + penalty
        least = total.min()
        equal = starts[total <= least + 1e-9 * (1 + abs(least))]
        paths[end] = min((paths[s] + ((int(s),) if s else ()) for s in equal), key=lambda p: (len(p), p))
        best[end] = least
        lost = starts[total - penalty > least + 1e-6 * (1 + abs(least))]
        retired[lost] = np.minimum(retired[lost], end + shortest)
    return _levels(month, values, paths[n])


def _levels(month: np.ndarray, values: np.ndarray, cuts: Sequence[int]) -> list[tuple[int, float, float]]:
    edges = [0, *cuts, len(values)]
    return [(b, _line(month[a:b], values[a:b], month[b]), _line(month[b:c], values[b:c], month[b]))
            for a, b, c in zip(edges, edges[1:], edges[2:])]


#: Series whose breaks are sought together; keeps the working arrays near cache size.
SERIES_BLOCK = 64


def breaks_many(series: Sequence[tuple[np.ndarray, np.ndarray]], shortest: int = YEAR,
                weight: float = 3.0) -> list[list[tuple[int, float, float]]]:
    """``breaks`` of many series, each given by its months and values; quickest with series of like length side by side.

    A series with two equally good segmentations of any beginning is left to ``breaks``, which orders them.
    """
    found = [[] for _ in series]
    noisy = [i for i, (month, values) in enumerate(series) if len(values) >= 2 * shortest and noise(month, values)]
    for start in range(0, len(noisy), SERIES_BLOCK):
        members = noisy[start:start + SERIES_BLOCK]
        before, tied = _last_cuts([series[i] for i in members], shortest, weight)
        for j, i in enumerate(members):
            month, values = series[i]
            if tied[j]:
                found[i] = breaks(month, values, shortest, weight)
                continue
            cuts, end = [], before[len(values), j]
            while end:
                cuts.insert(0, int(end))
                end = before[end, j]
            found[i] = _levels(month, values, cuts)
    return found


def _last_cuts(series: Sequence[tuple[np.ndarray, np.ndarray]], shortest: int, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The last cut in the best segmentation of the first 0, 1, ... values of each series, and which series have ties.

    Shorter series are filled up at their end, which changes nothing before it.
    """
    lengths = np.array([len(values) for _, values in series])
    n, count = lengths.max(), len(series)
    x, y = np.tile(np.arange(n, dtype=float)[:, None], count), np.zeros((n, count))
    penalty = np.empty(count)
    for j, (month, values) in enumerate(series):
        own = (month - month.mean()) / YEAR
        rest = values - values.mean()
        rest = rest - (own * rest).sum() / (own * own).sum() * own
        scale = (rest * rest).mean() or 1.0
        x[:len(own), j], y[:len(own), j] = own, rest / np.sqrt(scale)
        penalty[j] = weight * noise(month, values) * np.log(len(own)) / scale
    sx, sy, sxx, sxy, syy = (np.concatenate([np.zeros((1, count)), np.cumsum(s, axis=0)]) for s in (x, y, x * x, x * y, y * y))
    best = np.full((n + 1, count), np.inf)
    best[0] = -penalty
    before = np.zeros((n + 1, count), dtype=int)
    tied = np.zeros(count, dtype=bool)
    for end in range(shortest, n + 1):
        # A segment starts at the first value or after at least one whole segment.
        later = slice(shortest, max(end - shortest + 1, shortest))
        m = end - np.append(0, np.arange(later.start, later.stop))[:, None]
        dx, dy, dxx, dxy, dyy = (s[end] - np.concatenate([s[:1], s[later]]) for s in (sx, sy, sxx, sxy, syy))
        away = dyy - dy * dy / m - (dxy - dx * dy / m) ** 2 / (dxx - dx * dx / m)
        total = np.concatenate([best[:1], best[later]]) + np.maximum(away, 0) + penalty
        at = total.argmin(axis=0)
        best[end], before[end] = total[at, np.arange(count)], np.where(at, at + shortest - 1, 0)
        near = best[end] + 1e-9 * (1 + np.abs(best[end]))
        tied |= (np.count_nonzero(total <= near, axis=0) > 1) & (end <= lengths)
    return before, tied
