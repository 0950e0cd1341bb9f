"""Macro workbooks: both vintages on a hand-made sheet, chart series, and monthly estimates."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from civicseries.operators.estimates import CORRELATIONS, monthly_estimates
from civicseries.plans import macro


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Workbook cells made up for this test."""
    folder = str(tmp_path_factory.mktemp("macro"))
    sheets = {"macro_a": (["1999", "2000"], [["$1,200.5", "-"], ["(35.0)", "7"]]),
              "macro_b": (["'01'", "'02'", "'03'", "'04'"], [["1", "10"], ["2", "20"], ["3", "30"], ["4", "40"]])}
    rows = []
    for book, (labels, values) in sheets.items():
        path = f"landing/r1/{book}.xlsx"
        rows += [(path, 1, 1, 1, "Made-up title"), (path, 1, 2, 1, "Periodo = Año Fiscal"), (path, 1, 2, 2, "Total a.b"), (path, 1, 2, 3, "Otro [x]")]
        for k, (label, cells) in enumerate(zip(labels, values), start=3):
            rows += [(path, 1, k, 1, label)] + [(path, 1, k, c, t) for c, t in enumerate(cells, start=2)]
        rows.append((path, 1, 20, 1, "A note that is far too long for a period"))
    spark.createDataFrame(rows, "path string, sheet int, row int, col int, text string").write.parquet(f"{folder}/sheet_cells.parquet")
    return folder


def test_both_vintages(spark, data_dir):
    rows = macro.macro_series(spark, data_dir).collect()
    first = min(r.metric for r in rows if "tal" in r.metric)
    got = {(r.vintage, r.fiscal_year): r.value for r in rows if r.metric == first}
    assert got == {("a", 1999): 1200.5, ("a", 2000): -35.0, ("b", 2001): 1.0, ("b", 2002): 2.0, ("b", 2003): 3.0, ("b", 2004): 4.0}
    assert {(r.fiscal_year, r.value) for r in rows if r.metric != first and r.vintage == "a"} == {(1999, None), (2000, 7.0)}


def test_chart_series(spark, data_dir):
    rows = [r for r in macro.macro_chart_series(spark, data_dir).collect() if r.vintage == "b" and r.label.startswith("Total")]
    fiscal = sorted((r for r in rows if r.grain == "fiscal"), key=lambda r: r.position)
    assert [(r.position, r.time_period, r.value) for r in fiscal] == [(k, str(2000 + k), float(k)) for k in (1, 2, 3, 4)]
    quarters = sorted((r for r in rows if r.grain == "quarterly"), key=lambda r: r.position)
    assert [r.time_period for r in quarters][:5] == ["2001-q1", "2001-q2", "2001-q3", "2001-q4", "2002-q1"] and len(quarters) == 16
    # A quarter of each year stands in its second quarter, and a line runs between; outside it is 0.
    assert [r.value for r in quarters] == pytest.approx([0, *np.linspace(0.25, 1, 13), 0, 0])
    assert not any(set(".[] ") & set(r.metric) for r in rows)


def plain_estimates(years, sums, index):
    """The same model with full matrices over all months, one correlation at a time."""
    months = (12 * years[:, None] + np.arange(12)).ravel()
    add = np.kron(np.eye(len(years)), np.ones(12))
    x = np.column_stack([np.ones(len(months)), index.ravel()])
    best = None
    for r in CORRELATIONS[::50]:
        v = float(r) ** np.abs(months[:, None] - months)
        c = add @ v @ add.T
        w = np.linalg.inv(c)
        b = np.linalg.solve((add @ x).T @ w @ (add @ x), (add @ x).T @ w @ sums)
        e = sums - add @ x @ b
        value = -len(years) * np.log(e @ w @ e) - np.linalg.slogdet(c)[1]
        if best is None or value > best[0]:
            best = value, x @ b + v @ add.T @ w @ e
    return best[1].reshape(-1, 12)


@pytest.mark.parametrize("seed", range(4))
def test_monthly_estimates(seed, monkeypatch):
    from civicseries.operators import estimates
    monkeypatch.setattr(estimates, "CORRELATIONS", CORRELATIONS[::50])
    rng = np.random.default_rng(seed)
    years = np.array([2000, 2001, 2002, 2004, 2005, 2006, 2007])
    index = 100 + rng.standard_normal((7, 12)).cumsum().reshape(7, 12)
    sums = 5 * index.sum(axis=1) + 20 * rng.standard_normal(7).cumsum()
    got = monthly_estimates(years, sums, index)
    assert got == pytest.approx(plain_estimates(years, sums, index)) and got.sum(axis=1) == pytest.approx(sums)


def test_monthly_estimates_of_exact_and_short_series():
    years, index = np.arange(2000, 2006), np.random.default_rng(1).normal(100, 5, (6, 12))
    assert monthly_estimates(years, (3 + 2 * index).sum(axis=1), index) == pytest.approx(3 + 2 * index)
    assert monthly_estimates(years[:4], np.array([12.0, 24, 0, -12]), index[:4])[:, 0].tolist() == [1, 2, 0, -1]
    assert monthly_estimates(years, np.full(6, 12.0), np.ones((6, 12))) == pytest.approx(np.ones((6, 12)))


def test_estimates_need_a_full_index_year(spark):
    annual = spark.createDataFrame([("d/r/macro_a.xlsx", "m", y, float(y)) for y in (2001, 2002, 2003)] + [("d/r/macro_a.xlsx", "m", 2004, None)],
                                   "path string, metric string, fiscal_year int, value double")
    months = [date(2000 + (k + 6) // 12, (k + 6) % 12 + 1, 1) for k in range(48) if k != 13]
    index = spark.createDataFrame([("d/r/actividad.xlsx", d, 1.0) for d in months + months[:3]], "path string, date date, index double")
    rows = macro.monthly_estimates_of(annual, index).collect()
    assert {r.fiscal_year for r in rows} == {2001, 2003} and len(rows) == 24
    assert min(r.date for r in rows) == date(2000, 7, 1) and max(r.date for r in rows) == date(2003, 6, 1)


def test_landed_months_add_up_to_their_years(spark, sf001):
    annual = {(r.path, r.metric, r.fiscal_year): r.value for r in macro.macro_series(spark, sf001).collect()}
    sums: dict = {}
    for r in macro.monthly_macro_estimates(spark, sf001).collect():
        sums.setdefault((r.path, r.metric, r.fiscal_year), []).append(r.value)
    assert len(sums) > 20 and all(len(v) == 12 and sum(v) == pytest.approx(annual[k], rel=1e-6, abs=1e-6) for k, v in sums.items())


def test_real_values_per_head(spark):
    annual = spark.createDataFrame([("d/r1/macro_b.xlsx", "b", "m", y, v) for y, v in ((2001, 50.0), (2002, 60.0), (2003, None), (2004, 5.0))]
                                   + [("d/r2/macro_a.xlsx", "a", "m", 2001, 7.0)],
                                   "path string, vintage string, metric string, fiscal_year int, value double")
    prices = [(date(2000, 7, 1), 100.0), (date(2000, 12, 1), 0.0), (date(2001, 1, 1), None), (date(2001, 6, 1), 150.0), (date(2001, 7, 1), 200.0),
              (date(2002, 7, 1), 80.0), (date(2003, 7, 1), 0.0)]
    prices = spark.createDataFrame([("d/r1/precios.xlsx", "indice_general", d, v) for d, v in prices]
                                   + [("d/r1/precios.xlsx", "otro", date(2000, 8, 1), 9.0)], "path string, metric string, date date, value double")
    people = [("r1", "fiscal", 2001, 10.0), ("r1", "fiscal", 2001, 10.0), ("r1", "fiscal", 2001, 30.0), ("r1", "yearly", 2001, 1.0), ("r1", "fiscal", 2002, 0.0)]
    people = spark.createDataFrame(people, "region_code string, grain string, fiscal_year int, population double")
    got = {(r.region_code, r.fiscal_year): tuple(r)[4:] for r in macro.real_values(annual, prices, people).collect()}
    assert got == {("r1", 2001): (50.0, 125.0, 40.0, 20.0, 2.0), ("r1", 2002): (60.0, 200.0, 30.0, 0.0, None), ("r1", 2003): (None, 80.0, None, None, None),
                   ("r1", 2004): (5.0, None, None, None, None), ("r2", 2001): (7.0, None, None, None, None)}


def test_landed_real_values_keep_every_row(spark, sf001):
    rows = macro.real_macro_per_head(spark, sf001).toPandas()
    assert len(rows) == macro.macro_series(spark, sf001).count()
    full = rows.dropna()
    assert len(full) > 50 and (full["real_per_head"] * full["population"] * full["price_index"] / 100).tolist() == pytest.approx(full["value"].tolist())
