"""Indicator, price, activity and back-test jobs on small inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicseries.plans import demography as D
from civicseries.plans import macro as M
from civicseries.plans import parsing as P
from civicseries.plans import prices as PR
from civicseries.sources import sheets as S
from civicseries.sources.store import export_csv

MONTHS = ["Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
          "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio"]
SALES, ACTIVITY = "ventas_de_carros", "indice_de_actividad_economica"


def number(month: str) -> int:
    return (MONTHS.index(month) + 6) % 12 + 1


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up workbooks: car sales of 100 * (year - 2000) + month, an index with one value, and an activity sheet."""
    book, cells = "landing/r/indicadores.xlsx", []
    for sheet, title in ((3, "Ventas de Carros"), (4, "Índice de Actividad Económica")):
        # The third year column repeats 2001 and must be ignored, like the total and the second block.
        cells += [(book, sheet, 1, 2, title), (book, sheet, 3, 2, "Meses"), (book, sheet, 3, 3, "2001"),
                  (book, sheet, 3, 4, "2002"), (book, sheet, 3, 5, "2001"), (book, sheet, 3, 6, "nota"),
                  (book, sheet, 16, 2, "Total"), (book, sheet, 18, 2, "Meses"), (book, sheet, 18, 3, "2003")]
        for k, month in enumerate(MONTHS):
            cells += [(book, sheet, 4 + k, 2, month), (book, sheet, 19 + k, 2, month), (book, sheet, 19 + k, 3, "7")]
            if sheet == 3:
                cells += [(book, sheet, 4 + k, col, f"${value + number(month)}.0") for col, value in ((3, 100), (4, 200), (5, 900))]
    cells.append((book, 4, 10, 4, "(35.0)"))
    activity = "landing/r/actividad.xlsx"
    cells += [(activity, 3, 1, 1, "Nota: datos preliminares"), (activity, 3, 2, 1, "2020M01"), (activity, 3, 2, 2, " 98.5 "),
              (activity, 3, 3, 1, "2020M02")]
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(cells, "path string, sheet int, row int, col int, text string").write.parquet(f"{folder}/sheet_cells.parquet")
    return folder


def test_alignment_fills_gaps_and_refuses_repeats(spark):
    day = dt.date(2020, 1, 1)
    rows = [("p", "a", day, 1.0), ("p", "b", dt.date(2020, 2, 1), 2.0)]
    schema = "path string, metric string, date date, value double"
    got = {(r.metric, r.date.month): r.value for r in S.align(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("a", 1): 1.0, ("a", 2): None, ("b", 1): None, ("b", 2): 2.0}
    with pytest.raises(Exception, match="repeats date"):
        S.align(spark.createDataFrame([*rows, ("p", "a", day, 1.0)], schema)).collect()


def test_price_series(spark):
    rows = [("p", "m", dt.date(year, month, 1), value) for year, values in ((2000, (100.0, 110.0, None)), (2001, (110.0, 121.0, 5.0)))
            for month, value in enumerate(values, 1)]
    prices = spark.createDataFrame(rows, "path string, metric string, date date, value double")

    def series(measure):
        return {r.time_period: r.value for r in PR.price_series(prices, "quarterly", measure).collect()}

    assert series("cambio_porcentual") == {"2000-q1": 0, "2001-q1": pytest.approx(20)}
    assert series("primera_diferencia") == {"2000-q1": 0, "2001-q1": 21}
    assert series("indices_precio") == {"2000-q1": 105, "2001-q1": pytest.approx(236 / 3)}


def test_activity_index_and_its_labels(spark, landed, sf001):
    rows = [(r.date, r["index"]) for r in M.ingest_activity_index(spark, landed).orderBy("date").collect()]
    assert rows == [(dt.date(2020, 1, 1), 98.5), (dt.date(2020, 2, 1), None)]
    periods = P.parse_periods(spark, sf001).where("style = 'activity' and date is not null").collect()
    assert periods and all(r.date == dt.date(int(r.text[:4]), int(r.text[5:]), 1) for r in periods)


def test_backtest_of_known_factors(spark, tmp_path):
    # Log rates of two components: one is not enough, two rebuild them exactly.
    rows = []
    for age in range(4):
        for year in range(2000, 2006):
            z = -3 + age / 5 + 0.2 * (year - 2002.5) * (age + 1) + 0.1 * (-1) ** year * (age - 1.5)
            rows += [("R", "mortality", "male", "count", year, age, 1000 * math.exp(z)), ("R", "mortality", "male", "exposure", year, age, 1000.0)]
    spark.createDataFrame(rows, "region_code string, measure string, sex string, kind string, year int, age int, value double").write.parquet(
        str(tmp_path / "vital_counts.parquet"))
    one, two = (D.backtest_error(spark, str(tmp_path), k).first() for k in (1, 2))
    assert one.cells == two.cells == 24 and one.mse > 1e-8 > 1e-20 > two.mse
    best = D.best_parameters(spark, str(tmp_path)).first()
    assert best.best_components >= 2 and best.mse < 1e-20
    fitted = spark.createDataFrame([("R", "m", "s", 2000, a, r) for a, r in enumerate((0.2, 0.4, None))],
                                   "region_code string, measure string, sex string, year int, age int, rate_hat double")
    observed = fitted.select(*D.CELL, F.when(F.col("age") == 0, 0.1).otherwise(0.5).alias("rate"))
    found = D.score(fitted, observed).first()
    assert found.cells == 2 and found.squared_bias == pytest.approx(0, abs=1e-30) and found.mse == pytest.approx(0.01)


def test_csv_export_keeps_rows_and_header(spark, tmp_path):
    path = str(tmp_path / "out")
    export_csv(spark.createDataFrame([("a, b", 1.5), ("é", None)], "name string, value double"), path)
    back = spark.read.option("header", True).schema("name string, value double").csv(path)
    assert sorted(map(tuple, back.collect())) == [("a, b", 1.5), ("é", None)]
