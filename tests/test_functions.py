"""Column functions on small known cases."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from civicseries.functions import amounts, display, names, periods


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sheet_profile(spark):
    assert _map(spark, names.sheet_name, ["Ropa de niños", "Transporte*", "A (b)=c"]) == \
        ["ropa_de_ninos", "transporte", "a_bc"]


def test_energy_profile(spark):
    assert _map(spark, names.energy_name, ["Costo (¢/kWh)", "Año %"]) == ["costo_cent_kwh", "año_porcentage"]


def test_ledger_profile(spark):
    assert _map(spark, names.ledger_name, ["Año %", "Ley #9, $2.50"]) == ["ano_porcentaje", "ley_number9_dollar2_50"]


def test_agency_slug(spark):
    assert _map(spark, names.agency_slug, ["  Dept  of X ", "DEPT OF\tX"]) == ["dept_of_x", "dept_of_x"]


def test_price_labels(spark):
    got = _map(spark, lambda c: periods.price_label_date(c, strict=True),
               ["ene-84", "DIC-79", "ago-80", "2001-02-01 00:00:00", "2016-05-15 00:00:00"])
    assert got == [dt.date(1984, 1, 1), dt.date(2079, 12, 1), dt.date(1980, 8, 1), dt.date(2001, 2, 1),
                   dt.date(2015, 5, 1)]


def test_strict_price_label_raises(spark):
    with pytest.raises(Exception, match="unreadable month label"):
        _map(spark, lambda c: periods.price_label_date(c, strict=True), ["Fuente: nota"])


def test_period_styles(spark):
    assert _map(spark, periods.activity_period_date, ["2020M03", "p", "2020M13"]) == [dt.date(2020, 3, 1), None, None]
    assert _map(spark, periods.ledger_period_date, ["2020-7"]) == [dt.date(2020, 7, 1)]
    assert _map(spark, periods.energy_date, ["7/1/1999", "07/01/1999", "1/32/2008"]) == \
        [dt.date(1999, 7, 1), dt.date(1999, 7, 1), None]


def test_calendar_and_fiscal(spark):
    df = spark.createDataFrame([(dt.date(2020, 6, 30),), (dt.date(2020, 7, 1),), (dt.date(2020, 10, 1),)], "d date")
    rows = df.select(F.quarter("d"), periods.fiscal_year(F.col("d"), 7), periods.fiscal_year(F.col("d"), 10)).collect()
    assert [tuple(r) for r in rows] == [(2, 2020, 2020), (3, 2021, 2020), (4, 2021, 2021)]


def test_panel_amounts(spark):
    got = _map(spark, lambda c: amounts.workbook_amount(c, "panel"), ["$1,200", "n/d", "**", "-", "(35)", "-4.5"])
    assert got == [1200.0, None, None, None, -35.0, -4.5]
    dropped = _map(spark, lambda c: amounts.workbook_amount(c, "panel", sign="drop"), ["(35)", "-4.5"])
    assert dropped == [35.0, 4.5]
    assert _map(spark, lambda c: amounts.workbook_amount(c, "macro"), ["'01'"]) == [1.0]


def test_bad_amount_raises(spark):
    with pytest.raises(Exception, match="not a panel amount"):
        _map(spark, lambda c: amounts.workbook_amount(c, "panel"), ["12abc"])


def test_award_validation(spark):
    ok = _map(spark, amounts.award_amount_ok, ["-1234.50", "", None, "1,234.50", "1.234"])
    assert ok == [True, True, True, False, False]
    assert _map(spark, amounts.iso_date, ["2019-02-30", "2019-02-28", "2019-2-28"]) == \
        [None, dt.date(2019, 2, 28), None]


def test_format_money(spark):
    got = _map(spark, display.format_money, [0.0, 2.5, 1250.0, 999960.0, -1500000.0, 2e9], "double")
    assert got == ["$0", "$2", "$1.2K", "$1000.0K", "-$1.5M", "$2.0B"]


def test_display_labels(spark):
    assert _map(spark, display.category_label, ["DEPT OF X", "  a_b "]) == ["Dept of x", "A b"]
    assert _map(spark, display.ledger_display, ["agua_e2110", "agua_r2110", "ley_number9_x"]) == \
        ["Agua (2110)", "Agua R2110", "Ley Number9 X"]


def test_metric_units(spark):
    got = _map(spark, display.metric_unit, ["generacion_mkwh", "demanda_mw", "ingresos_mdollar",
                                            "costo_cent_kwh", "precio_cent", "clientes_activos_x", "otra_cosa"])
    assert got == ["kWh", "MW", "Millones USD", "¢/kWh", "¢", "# Clientes", "Otra cosa"]
