"""The table of all monthly series, its coverage report and the energy chart series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicseries.plans import energy, series


def test_coverage_counts_months_gaps_and_full_years(spark):
    days = [dt.date(2019, 11, 1), dt.date(2019, 11, 20)] + [dt.date(2020, m, 1) for m in range(1, 13)] + [dt.date(2021, 3, 1)]
    rows = [("d", "s", "m", d, 0.0) for d in days] + [("d", "s", "one", dt.date(2020, 5, 1), 1.0)]
    got = {r.metric: tuple(r)[3:] for r in series.coverage(
        spark.createDataFrame(rows, "dataset string, source string, metric string, date date, value double")).collect()}
    assert got == {"m": (dt.date(2019, 11, 1), dt.date(2021, 3, 1), 14, 3, 2020, 2020),
                   "one": (dt.date(2020, 5, 1), dt.date(2020, 5, 1), 1, 0, None, None)}


def test_refresh_renews_one_dataset_only(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    series.refresh_series(spark, sf001, store, ["population", "activity"])
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "dataset=population").iterdir()}
    both = series.refresh_series(spark, sf001, store, ["activity"])
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "dataset=population").iterdir()}
    assert {r[0] for r in both.select("dataset").distinct().collect()} == {"population", "activity"}
    assert both.where("date is null or value is null").isEmpty()
    with pytest.raises(ValueError):
        series.refresh_series(spark, sf001, store, ["weather"])


def test_energy_charts_equal_the_single_series(spark, sf001):
    rows = energy.energy_chart_series(spark, sf001).where(F.col("metric") == energy.NET_GENERATION).collect()
    for grain in ("monthly", "quarterly", "yearly", "fiscal"):
        want = {(r.path, r.time_period): r.value for r in energy.energy_series(spark, sf001, grain=grain).collect()
                if r.time_period[:4] not in ("1999", "2025")}
        got = {(r.path, r.time_period): r.value for r in rows if r.grain == grain}
        assert want.keys() == got.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
        for path in {p for p, _ in want}:
            assert sorted(r.position for r in rows if (r.grain, r.path) == (grain, path)) == list(
                range(1, 1 + sum(p == path for p, _ in want)))
