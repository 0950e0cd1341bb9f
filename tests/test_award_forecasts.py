"""Award forecasts add up, with the least change that NumPy's least squares finds."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest

from civicseries.plans import award_forecasts as A


def test_least_change(spark):
    rng = np.random.default_rng(1)
    subs = [("x", "1"), ("x", "2"), ("x", None), ("y", "1"), (None, None), (None, "3")]
    keys = [("sub_agency", *s) for s in subs] + [("agency", a, None) for a in ("x", "y", None)] + [("total", None, None)]
    base = dict(zip(keys, rng.normal(100, 50, len(keys)).tolist()))
    parts = np.array([[float(k == ("sub_agency", *s) or k[:2] == ("agency", s[0]) or k[0] == "total") for s in subs] for k in keys])
    weight = 1 / np.sqrt(parts.sum(axis=1))
    want = parts @ np.linalg.lstsq(parts * weight[:, None], np.array(list(base.values())) * weight, rcond=None)[0]
    df = spark.createDataFrame([(*k, date(2024, 1, 1), v) for k, v in base.items()], "level string, agency string, sub_agency string, month date, base double")
    got = {tuple(r[:3]): r for r in A.reconciled(df).collect()}
    assert len(got) == len(keys) and all(got[k].forecast == pytest.approx(w) and got[k].base == base[k] for k, w in zip(keys, want))


def test_ways_of_forecasting():
    season = np.tile(np.arange(12.0), 5)
    assert A.year_ahead(season) == pytest.approx(np.arange(12)) and A.year_ahead(np.full(7, 3.0)) == pytest.approx(np.full(12, 3))
    assert A.year_ahead(np.full(40, -2.5)) == pytest.approx(np.full(12, -2.5))
    shifted = np.append(np.arange(5.0), season)
    assert A.year_ahead(shifted) == pytest.approx(np.arange(12))


def test_landed_awards_add_up(spark, sf001):
    rows = A.reconciled_award_forecasts(spark, sf001).collect()
    sums = Counter()
    for r in rows:
        sums[r.level, r.month] += r.forecast
        if r.level != "total":
            sums[r.level, r.agency, r.month] += r.forecast
    months = {r.month for r in rows}
    assert len(months) == 12 and len(rows) == len({tuple(r[:4]) for r in rows})
    for m in months:
        assert sums["sub_agency", m] == pytest.approx(sums["total", m]) == pytest.approx(sums["agency", m])
    assert all(sums["sub_agency", r.agency, r.month] == pytest.approx(r.forecast) for r in rows if r.level == "agency")
