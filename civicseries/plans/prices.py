"""Consumer price jobs over price workbooks: the long price table, resampling and changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.functions.periods import check_grain, price_label_date
from civicseries.operators.changes import apply_measure, lag_one_year as lag_op, yoy_percent, MEASURES
from civicseries.operators.resample import resample
from civicseries.session import run_dir, table
from civicseries.sources import sheets as S
from civicseries.sources.store import load_if_empty


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sheet_cells")


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.price_long(_cells(spark, data_dir))


def ingest_consumer_prices(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Store each price workbook's first sheet as long monthly price indices (filled once)."""
    store = os.path.join(run_dir(spark, "prices"), "prices")
    return load_if_empty(_prices(spark, data_dir), store, refresh=refresh)


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct month label of the price sheets and the month it names."""
    sheets = S.book(_cells(spark, data_dir), S.PRICE_BOOK, 1)
    labels = S.body_between(sheets, 4).where(F.col("col") == 1).select(F.col("text").alias("label")).distinct()
    return labels.select("label", price_label_date(F.col("label")).alias("date"))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every price metric per calendar quarter."""
    return resample(_prices(spark, data_dir), ["path", "metric"], "quarterly", "mean")


def lag_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly price value with the same metric's value twelve months earlier."""
    p = _prices(spark, data_dir).select("path", "metric", "date", "value")
    return lag_op(p, ["path", "metric"])


def yoy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus the same month a year earlier."""
    lagged = lag_one_year(spark, data_dir)
    return lagged.select("path", "metric", "date", (F.col("value") - F.col("value_lag")).alias("difference"))


def yoy_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percentage change; null on a zero or missing base."""
    lagged = lag_one_year(spark, data_dir)
    return lagged.select("path", "metric", "date", yoy_percent().alias("percent"))


def price_series(prices: DataFrame, grain: str = "quarterly", measure: str = "cambio_porcentual",
                 drop_year: int = 1984) -> DataFrame:
    """Levels averaged per period, or monthly changes summed per period.

    Changes are computed monthly first; rows of ``drop_year`` (the base year,
    which has no earlier year) are dropped, nulls count as 0 and the period
    value is the sum over its months, as the price charts show them.
    """
    check_grain(grain)
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")
    p = prices.select("path", "metric", "date", "value")
    if measure == "indices_precio":
        out = resample(p, ["path", "metric"], grain, "mean", label_style="prices")
    else:
        changed = apply_measure(p, ["path", "metric"], measure)
        changed = changed.where(F.year("date") != drop_year).fillna(0.0, ["value"])
        out = resample(changed, ["path", "metric"], grain, "sum", label_style="prices")
    return out.select("path", "metric", "time_period", "value")


def consumer_price_series(spark: SparkSession, data_dir: str, grain: str = "quarterly",
                          measure: str = "cambio_porcentual") -> DataFrame:
    """Price-index series per workbook and metric at a grain, as levels or changes."""
    return price_series(_prices(spark, data_dir), grain, measure)
