"""Activity and macro workbook jobs: data rows, headers, annual and quarterly macro series."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.display import metric_label
from civicseries.functions.periods import fiscal_year
from civicseries.operators.estimates import monthly_estimates
from civicseries.operators.trend import spline_fill
from civicseries.session import run_dir, spread, table
from civicseries.sources import sheets as S
from civicseries.sources.store import load_if_empty


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sheet_cells")


def keep_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of activity and macro rows whose period cell has a real label length."""
    return S.keep_data_rows(_cells(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body cells of price and macro sheets named by their header row."""
    return S.promote_header(_cells(spark, data_dir))


def ingest_activity_index(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Store the monthly economic activity index of each activity workbook (filled once)."""
    store = os.path.join(run_dir(spark, "activity"), "activity")
    return load_if_empty(S.activity_index(_cells(spark, data_dir)), store, refresh=refresh)


def macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual macro series of both workbook vintages, kept apart, by fiscal year."""
    return S.macro_long(_cells(spark, data_dir))


def quarters(annual: DataFrame, divisor: float = 4.0) -> DataFrame:
    """Four fiscal quarters per annual row: annual / divisor in quarter 2, null elsewhere."""
    q = annual.select("path", "metric", "fiscal_year", "value",
                      F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter"))
    return q.select("path", "metric", "fiscal_year", F.col("quarter").cast("int").alias("quarter"),
                    F.concat(F.col("fiscal_year").cast("string"), F.lit("-q"), F.col("quarter").cast("string"))
                    .alias("time_period"),
                    F.when(F.col("quarter") == 2, F.col("value") / divisor).alias("value"))


def expand_to_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annual macro value spread to four fiscal quarters (a quarter of it in Q2)."""
    return quarters(S.macro_long(_cells(spark, data_dir)))


def annual_to_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly macro series interpolated between annual anchors by a not-a-knot spline."""
    return interpolated(S.macro_long(_cells(spark, data_dir)))


def interpolated(annual: DataFrame) -> DataFrame:
    """Quarterly values between the annual ones' anchor quarters."""
    q = quarters(annual).select("path", "metric", "fiscal_year", "quarter",
                                (F.col("fiscal_year") * 4 + F.col("quarter")).cast("long").alias("x"), "value")
    return spline_fill(q, ["path", "metric"], "x").select("path", "metric", "fiscal_year", "quarter", "value")


def macro_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every macro metric by fiscal year and by quarter, in order of time, with gaps as zero.

    Values that share a path, metric and period are summed; the two vintages stay apart, as
    each has its own workbook.
    """
    annual = S.macro_long(_cells(spark, data_dir))
    year = F.col("fiscal_year").cast("string")
    vintages = annual.select("path", "vintage").distinct()
    rows = annual.select("path", "metric", F.lit("fiscal").alias("grain"), year.alias("time_period"), "value").union(
        interpolated(annual).select("path", "metric", F.lit("quarterly"), F.concat(year, F.lit("-q"), F.col("quarter").cast("string")), "value"))
    name = F.regexp_replace(F.replace("metric", F.lit(" "), F.lit("_")), r"[.\[\]]", "")
    sums = (rows.withColumn("metric", name).groupBy("path", "metric", "grain", "time_period")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))
    # Periods of one grain are of equal length, so their text sorts by time.
    order = Window.partitionBy("path", "metric", "grain").orderBy("time_period")
    return sums.join(vintages, "path").select("path", "vintage", "metric", metric_label(F.col("metric")).alias("label"), "grain", "time_period",
                                              F.row_number().over(order).alias("position"), "value")


def monthly_estimates_of(annual: DataFrame, index: DataFrame) -> DataFrame:
    """Annual values (path, metric, fiscal_year, value) spread over months by the activity index of the same folder.

    ``index`` has path, date and index; a month given twice takes the mean.  A fiscal year
    (July to June) takes part when it has a value and all its twelve index months.
    """
    folder = F.regexp_replace("path", "[^/]*$", "").alias("folder")
    # Missing values go after the aggregation: before it, the filter would reach cells that are no data.
    months = (index.groupBy(folder, F.trunc("date", "month").alias("date")).agg(F.avg("index").alias("index"))
              .where("index is not null and date is not null"))
    full = (months.groupBy("folder", fiscal_year(F.col("date")).alias("fiscal_year"))
            .agg(F.sort_array(F.collect_list(F.struct("date", "index"))).alias("m")).where(F.size("m") == 12))
    used = (annual.where("value is not null").select(folder, "path", "metric", "fiscal_year", "value").join(full, ["folder", "fiscal_year"])
            .select("path", "metric", "fiscal_year", "value", F.col("m")["index"].alias("index")))

    def estimated(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fiscal_year").reset_index(drop=True)
        months = monthly_estimates(rows["fiscal_year"].to_numpy(), rows["value"].to_numpy(), np.stack(rows["index"]))
        return rows[["path", "metric", "fiscal_year"]].assign(values=list(months))

    keys = ["path", "metric"]
    out = spread(used, keys).groupBy(*keys).applyInPandas(estimated, "path string, metric string, fiscal_year int, values array<double>")
    return (out.select("path", "metric", "fiscal_year", F.posexplode("values").alias("month", "value"))
            .select("path", "metric", F.add_months(F.make_date(F.col("fiscal_year") - 1, F.lit(7), F.lit(1)), F.col("month")).alias("date"),
                    "fiscal_year", "value"))


def monthly_macro_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual macro values spread over months by the movement of the monthly activity index."""
    cells = _cells(spark, data_dir)
    return monthly_estimates_of(S.macro_long(cells), S.activity_index(cells))


def real_values(annual: DataFrame, prices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Annual macro values in constant prices and per inhabitant.

    A region is the folder that holds a workbook.  ``price_index`` is the mean of its monthly
    general price index over the fiscal year (July to June), without nulls and zeros;
    real values are in prices of that index's base year.  Population is that of the fiscal
    year's account; accounts that differ are averaged.  What lacks an index, a population
    or a value is null, and its row stays.
    """
    region = F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("region_code")
    # Zeros are left out within the sums: a filter would reach cells that are no prices.
    price = F.nullif("value", F.lit(0.0))
    months = (prices.where("metric = 'indice_general'").groupBy(region, "date").agg(F.sum(price).alias("total"), F.count(price).alias("n")))
    index = (months.groupBy("region_code", fiscal_year(F.col("date")).alias("fiscal_year"))
             .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("price_index")))
    people = (accounts.where("grain = 'fiscal'").distinct().groupBy("region_code", "fiscal_year")
              .agg(F.avg("population").alias("population")))
    real = F.try_divide("value", "price_index") * 100
    return (annual.select(region, "vintage", "metric", "fiscal_year", "value")
            .join(index, ["region_code", "fiscal_year"], "left").join(people, ["region_code", "fiscal_year"], "left")
            .select("region_code", "vintage", "metric", "fiscal_year", "value", "price_index", real.alias("real_value"),
                    "population", F.try_divide(real, "population").alias("real_per_head")))


def real_macro_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual macro values of every region in constant prices and per inhabitant."""
    cells = _cells(spark, data_dir)
    return real_values(S.macro_long(cells), S.price_long(cells), table(spark, data_dir, "population_accounts"))
