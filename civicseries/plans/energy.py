"""Electricity jobs: the decoded long table, metric series, fiscal sums and the metric menu."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.display import metric_label, metric_unit
from civicseries.functions.periods import check_grain, fiscal_year, period_label
from civicseries.operators.fill import fill_months as fill_months_op
from civicseries.operators.resample import resample
from civicseries.session import checkpointed, run_dir, table
from civicseries.sources.energy import energy_long, headers, metric_values
from civicseries.sources.store import export_csv, load_if_empty

NET_GENERATION = "generacion_neta_mkwh"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "energy_lines")


def ingest_energy(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Decode the utility CSV lines and store the long energy table (filled once)."""
    store = os.path.join(run_dir(spark, "energy"), "energy")
    return load_if_empty(energy_long(_lines(spark, data_dir)), store, refresh=refresh)


def metric_series(long: DataFrame, metric: str, grain: str) -> DataFrame:
    """One metric summed per path and period; months zero-filled within years with data."""
    check_grain(grain)
    rows = long.where((F.col("metric") == metric) & F.col("date").isNotNull())
    if grain == "monthly":
        filled = fill_months_op(rows, ["path"], "date", "value")
        d = F.make_date("year", "month", F.lit(1))
        return filled.select("path", period_label(d, "monthly", "energy").alias("time_period"),
                             F.date_format(d, "MMMM").alias("month_name"), "year", "value")
    year = fiscal_year(F.col("date"), 7) if grain == "fiscal" else F.year("date")
    return (rows.groupBy("path", period_label(F.col("date"), grain, "energy").alias("time_period"),
                         F.lit(None).cast("string").alias("month_name"), year.cast("int").alias("year"))
                .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))


def energy_series(spark: SparkSession, data_dir: str, metric: str = NET_GENERATION,
                  grain: str = "monthly") -> DataFrame:
    """One electricity metric summed per file and period."""
    lines = _lines(spark, data_dir)
    if headers(lines).where(F.col("metric") == metric).limit(1).count() == 0:
        raise ValueError(f"unknown energy metric {metric!r}")
    return metric_series(metric_values(lines, metric), metric, grain)


def resample_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every energy metric per file and July-June fiscal year."""
    long = energy_long(_lines(spark, data_dir)).where(F.col("date").isNotNull())
    return resample(long, ["path", "metric"], "fiscal", "sum")


def fill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net generation per file, every month of each year with data."""
    rows = metric_values(_lines(spark, data_dir), NET_GENERATION).where(F.col("date").isNotNull())
    return fill_months_op(rows, ["path"], "date", "value")


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each electricity metric with its menu label and unit, from the headers of files that hold data."""
    lines = _lines(spark, data_dir)
    filled = lines.where(F.col("line_no") > 1).select("path").distinct()
    metrics = headers(lines).where(F.col("pos") > 0).join(filled, "path", "left_semi").select("metric").distinct()
    return metrics.select("metric", metric_label(F.col("metric")).alias("label"),
                          metric_unit(F.col("metric")).alias("unit"))


def chart_series(long: DataFrame, cut_years: Sequence[int] = (1999, 2025)) -> DataFrame:
    """Every metric of the long table at every grain, in order of time, without the cut years' periods.

    A period is cut by its label: fiscal 2000 keeps its months of 1999.
    """
    keys = ["path", "metric"]
    months = (long.where(F.col("date").isNotNull()).groupBy(*keys, F.trunc("date", "month").alias("date"))
                  .agg(F.sum("value").alias("value")))
    first = F.make_date("year", "month", F.lit(1))
    monthly = fill_months_op(months, keys, "date", "value").select(
        *keys, F.lit("monthly").alias("grain"), period_label(first, "monthly", "energy").alias("time_period"),
        first.alias("start"), "value")
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_label(F.col("date"), g, "energy").alias("time_period"))
        for g in ("quarterly", "yearly", "fiscal")]))
    longer = (months.select(*keys, periods.alias("p"), "date", "value").groupBy(*keys, "p.grain", "p.time_period")
                    .agg(F.min("date").alias("start"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))
    rows = monthly.unionByName(longer)
    if cut_years:
        rows = rows.where(~F.substring("time_period", 1, 4).isin([str(y) for y in cut_years]))
    order = Window.partitionBy(*keys, "grain").orderBy("start")
    return rows.select(*keys, "grain", "time_period", F.row_number().over(order).alias("position"),
                       metric_unit(F.col("metric")).alias("unit"), "value")


def energy_chart_series(spark: SparkSession, data_dir: str, cut_years: Sequence[int] = (1999, 2025)) -> DataFrame:
    """Chart-ready electricity metrics at every grain, also written as CSV with a header."""
    rows = checkpointed(chart_series(energy_long(_lines(spark, data_dir)), cut_years))
    export_csv(rows, os.path.join(run_dir(spark, "energy_charts"), "csv"))
    return rows
