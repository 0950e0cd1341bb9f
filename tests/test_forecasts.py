"""Rate forecasts and tuning on made-up populations, one of them without any rate."""

from __future__ import annotations

import math

import numpy as np
import pytest
from civicseries.plans import demography as D

AGES, YEARS = range(5), range(1990, 2020)


def counts(region, measure, sex, rate, exposure=1000.0):
    return [(region, measure, sex, kind, y, a, value) for a in AGES for y in YEARS
            for kind, value in (("exposure", exposure), ("count", rate(a, y) * 1000.0))]


def log_line(a, y):
    """Log rates that fall in a straight line over the years."""
    return math.exp(-3 - 0.2 * a - 0.02 * (y - 1990))


def root_line(a, y):
    """Square roots of rates that fall in a straight line."""
    return (0.6 - 0.05 * a - 0.01 * (y - 1990)) ** 2


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vital"))
    rows = []
    for measure, sexes in (("mortality", ("female", "male")), ("fertility", ("female",))):
        for sex in sexes:
            rows += counts("full", measure, sex, log_line if measure == "mortality" else root_line)
            rows += counts("empty", measure, sex, log_line, exposure=0.0)
    schema = "region_code string, measure string, sex string, kind string, year int, age int, value double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/vital_counts.parquet")
    return folder


def test_mortality_forecast_goes_on_along_the_line(spark, data_dir):
    rows = D.mortality_forecast(spark, data_dir).collect()
    assert {r.region_code for r in rows} == {"full"} and {r.sex for r in rows} == {"female", "male"}
    assert len(rows) == 2 * len(AGES) * (len(YEARS) + 30)
    for r in rows:
        if r.kind == "fitted":
            assert r.rate == pytest.approx(log_line(r.age, r.year), rel=1e-6)
        elif r.year <= 2024:
            assert r.rate == pytest.approx(log_line(r.age, r.year), rel=0.02)


def test_population_without_rates_leaves_the_others(spark, data_dir, monkeypatch):
    monkeypatch.setattr(D, "LAMBDA_GRID", np.array([0.1, 0.5, 0.9]))
    for job in (D.fertility_forecast, D.tuned_fertility_forecast, D.fit_damped_trend):
        assert {r.region_code for r in job(spark, data_dir).select("region_code").distinct().collect()} == {"full"}
