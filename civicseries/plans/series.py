"""Every monthly series in one stored table, and how far each of them reaches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.functions.periods import safe_date
from civicseries.session import run_dir, table
from civicseries.sources.energy import energy_long
from civicseries.sources.ledger import labelled_accounts
from civicseries.sources.sheets import activity_index, indicator_long, price_long

SERIES = ["source", "metric", "date", "value"]


def _accounts(side: str) -> Callable[[SparkSession, str], DataFrame]:
    def rows(spark: SparkSession, data_dir: str) -> DataFrame:
        long = labelled_accounts(table(spark, data_dir, "ledger_months"), table(spark, data_dir, "ledger_labels"))
        return long.where(F.col("side") == side).select("entity", "account", "date", "amount")
    return rows


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    months = table(spark, data_dir, "population_accounts").where(F.col("grain") == "monthly")
    parts = ["births", "deaths", "migration", "population"]
    dated = months.select("region_code", safe_date(F.col("year"), F.col("month")).alias("date"), *parts)
    return dated.unpivot(["region_code", "date"], parts, "metric", "value").select("region_code", "metric", "date", "value")


#: Each dataset's rows as source, metric, date and value, in this order.
DATASETS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "prices": lambda spark, d: price_long(table(spark, d, "sheet_cells")).select("path", "metric", "date", "value"),
    "indicators": lambda spark, d: indicator_long(table(spark, d, "sheet_cells")).select("path", "metric", "date", "value"),
    "activity": lambda spark, d: activity_index(table(spark, d, "sheet_cells")).select("path", F.lit("index"), "date", "index"),
    "energy": lambda spark, d: energy_long(table(spark, d, "energy_lines")).select("path", "metric", "date", "value"),
    "spending": _accounts("spending"),
    "revenue": _accounts("revenue"),
    "population": _population,
}


def dataset_series(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """``(source, metric, date, value)`` of one dataset, without rows that lack a date or value."""
    return DATASETS[dataset](spark, data_dir).toDF(*SERIES).dropna(subset=["date", "value"])


def refresh_series(spark: SparkSession, data_dir: str, store: str, datasets: Sequence[str] = tuple(DATASETS)) -> DataFrame:
    """Write the named datasets anew to ``store``, one folder each, and return the whole store.

    The folders of other datasets are not touched, and a dataset that has become empty is emptied.
    """
    if unknown := set(datasets) - set(DATASETS):
        raise ValueError(f"unknown datasets {sorted(unknown)}")
    for name in datasets:
        dataset_series(spark, data_dir, name).write.mode("overwrite").parquet(f"{store}/dataset={name}")
    return spark.read.parquet(store).select("dataset", *SERIES)


def build_series_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly series in a new stored table, read by dataset, source and metric."""
    return refresh_series(spark, data_dir, run_dir(spark, "series"))


def coverage(series: DataFrame) -> DataFrame:
    """First and last month, gaps and full calendar years of every series in a table like the store's.

    Months are made distinct before they are counted, so no series is gathered in one task.
    """
    keys = ["dataset", "source", "metric"]
    months = series.select(*keys, F.trunc("date", "month").alias("month")).distinct()
    years = months.groupBy(*keys, F.year("month").alias("year")).agg(
        F.count("*").alias("n"), F.min("month").alias("first"), F.max("month").alias("last"))
    full = F.when(F.col("n") == 12, F.col("year"))
    spans = years.groupBy(*keys).agg(
        F.min("first").alias("first_month"), F.max("last").alias("last_month"), F.sum("n").cast("int").alias("months"),
        F.min(full).alias("first_full_year"), F.max(full).alias("last_full_year"))
    length = F.months_between("last_month", "first_month").cast("int") + 1
    return spans.select(*keys, "first_month", "last_month", "months", (length - F.col("months")).alias("missing"),
                        "first_full_year", "last_full_year")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every monthly series reaches and where it has gaps, for choosing chart cut-off years."""
    return coverage(reduce(DataFrame.union, [
        dataset_series(spark, data_dir, name).select(F.lit(name).alias("dataset"), *SERIES) for name in DATASETS]))
