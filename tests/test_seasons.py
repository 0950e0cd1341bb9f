"""Seasonal adjustment against a point-by-point version, and breaks against all segmentations."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from civicseries.operators import seasonal as S
from civicseries.plans import seasons


def local_line(y, window, at):
    """One point of a local regression over positions 1, 2, ..., by NumPy's weighted line fit."""
    n = len(y)
    width = min(window, n)
    left = int(min(max(at - window // 2, 1), n - width + 1))
    x = np.arange(left, left + width)
    reach = max(at - left, left + width - 1 - at) + max(window - n, 0) // 2
    weight = np.clip(1 - (np.abs(x - at) / reach) ** 3, 0, None) ** 3
    used = weight > 1e-8
    return np.polyval(np.polyfit(x[used], np.asarray(y)[x[used] - 1], 1, w=np.sqrt(weight[used])), at)


def plain_decompose(y):
    n = len(y)
    trend = np.zeros(n)
    for _ in range(5):
        cycle = np.zeros(n + 24)
        for m in range(12):
            own = (y - trend)[m::12]
            cycle[m::12] = [local_line(own, 7, k) for k in range(len(own) + 2)]
        low = cycle
        for width in (12, 12, 3):
            low = np.convolve(low, np.ones(width) / width, "valid")
        seasonal = cycle[12:-12] - [local_line(low, 13, k) for k in range(1, n + 1)]
        trend = np.array([local_line(y - seasonal, 23, k) for k in range(1, n + 1)])
    return trend, seasonal


@pytest.mark.parametrize("n", [24, 31, 100])
def test_decomposition_matches_point_by_point_version(n):
    y = np.random.default_rng(n).standard_normal(n).cumsum() + 5 * np.sin(np.arange(n))
    for got, want in zip(S.decompose(y), plain_decompose(y)):
        assert np.allclose(got, want, atol=1e-8)


def test_line_with_a_fixed_season_is_taken_apart_exactly():
    month = np.arange(90)
    season = np.tile([3, -1, 0, 2, -4, 0, 1, 1, -2, 0, 5, -5], 8)[:90]
    trend, seasonal = S.decompose(10 + 0.5 * month + season)
    assert np.allclose(seasonal, season) and np.allclose(trend, 10 + 0.5 * month)


def plain_breaks(month, y, shortest):
    penalty = 3 * S.noise(month, y) * np.log(len(y))

    def away(a, b):
        return ((y[a:b] - np.polyval(np.polyfit(month[a:b], y[a:b], 1), month[a:b])) ** 2).sum()

    def ways(start):
        yield ()
        for cut in range(start + shortest, len(y) - shortest + 1):
            for rest in ways(cut):
                yield cut, *rest

    def total(cuts):
        edges = [0, *cuts, len(y)]
        return sum(away(a, b) for a, b in zip(edges, edges[1:])) + penalty * len(cuts)

    return min(ways(0), key=total)


@pytest.mark.parametrize("seed", range(8))
def test_breaks_match_all_segmentations(seed):
    rng = np.random.default_rng(seed)
    month = np.sort(rng.choice(34, 28, replace=False))
    y = 0.3 * rng.standard_normal(28) + np.where(month > 15, 8 * (seed % 3), 0) + np.where(month > 24, month - 24, 0) * (seed % 2) * 2
    got = [b for b, _, _ in S.breaks(month, y, shortest=5)]
    assert tuple(got) == plain_breaks(month, y, 5)
    assert got == [b for b, _, _ in S.breaks(month, -1e6 * (y + 7 * month), shortest=5)]


def test_many_series_are_split_like_each_alone(monkeypatch):
    rng = np.random.default_rng(5)
    series = []
    for n in rng.integers(3, 90, 80):
        month = np.sort(rng.choice(100, n, replace=False))
        series.append((month, rng.standard_normal(n) + 6 * (month > 40) + 0.5 * np.maximum(month - 70, 0)))
    # Equal halves around a value make equally good cuts.
    even = np.arange(49)
    series += [(even, np.where(even < 24, 0.0, np.where(even > 24, 2.0, 1.0)) + 0.0), (even, np.zeros(49))]
    alone = [S.breaks(month, values) for month, values in series]
    assert sum(map(len, alone)) > 40
    singly = []
    monkeypatch.setattr(S, "breaks", lambda *a, one=S.breaks: singly.append(a) or one(*a))
    assert S.breaks_many(series) == alone
    assert len(singly) <= 1


def test_many_series_are_taken_apart_like_each_alone():
    values = np.random.default_rng(6).standard_normal((75, 9)).cumsum(axis=0)
    for together, alone in zip(S.decompose(values), zip(*(S.decompose(v) for v in values.T))):
        assert np.allclose(together.T, alone, rtol=0, atol=1e-10)


def test_series_with_gaps_short_series_and_a_jump(spark):
    rng = np.random.default_rng(1)
    month = [date(2000 + k // 12, k % 12 + 1, 15) for k in range(120)]
    jump = [float(k % 12 + (50 if k >= 70 else 0) + 0.1 * rng.standard_normal()) for k in range(120)]
    rows = [("a", "s", "m", d, v) for k, (d, v) in enumerate(zip(month, jump)) if k not in (30, 31)]
    rows += [("a", "s", "short", d, 1.0) for d in month[:23]] + [("a", "s", "flat", d, 2.0) for d in month] + [rows[5]]
    out = seasons.adjusted(spark.createDataFrame(rows, "dataset string, source string, metric string, date date, value double"))
    got = out.collect()
    assert len(got) == 118 + 23 + 120 and {r.adjusted for r in got if r.metric == "short"} == {None}
    assert all(abs(r.trend + r.seasonal + r.remainder - r.value) < 1e-9 for r in got if r.metric != "short")
    found = seasons.course_changes(out).collect()
    jumps = [r for r in found if r.break_month == date(2005, 11, 1)]
    assert {r.metric for r in found} == {"m"} and len(jumps) == 1 and jumps[0].level_after - jumps[0].level_before > 40


def test_jobs_on_landed_series(spark, sf001):
    rows = seasons.seasonal_adjustment(spark, sf001)
    assert rows.where("abs(trend + seasonal + remainder - value) > 1e-6 * greatest(abs(value), 1)").count() == 0
    assert rows.where("isnan(trend)").count() == 0 and rows.select("dataset").distinct().count() == 7
