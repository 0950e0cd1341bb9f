"""Monthly series without their seasonal pattern, and the months at which they change course."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.operators.seasonal import YEAR, breaks_many, decompose
from civicseries.plans.series import DATASETS, SERIES, dataset_series
from civicseries.session import spread

KEYS = ["dataset", "source", "metric"]
_KEYS = "dataset string, source string, metric string"


#: Series handled at once by a task; bounds its memory.
SERIES_TOGETHER = 500


def _by_series(months: DataFrame, value: str) -> DataFrame:
    """One row per series: its months in order, as whole numbers, and their values.

    Series of one length follow each other in a task, as they share most of their work.
    """
    at = (F.year("month") * YEAR + F.month("month") - 1).alias("at")
    listed = (spread(months.select(*KEYS, at, F.col(value).alias("value")), KEYS).groupBy(*KEYS)
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("m")))
    return (listed.select(*KEYS, F.col("m.at").alias("at"), F.col("m.value").alias("value"))
            .sortWithinPartitions(F.size("at"), F.element_at("at", 1)))


def _together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in frames:
        for start in range(0, len(rows), SERIES_TOGETHER):
            yield rows.iloc[start:start + SERIES_TOGETHER].reset_index(drop=True)


def _repeated_keys(rows: pd.DataFrame, times: list[int]) -> pd.DataFrame:
    return rows.loc[np.repeat(np.arange(len(rows)), times), KEYS].reset_index(drop=True)


def _month(at: str) -> Column:
    """The first day of a month given as a whole number."""
    return F.make_date(F.floor(F.col(at) / YEAR).cast("int"), F.pmod(F.col(at), F.lit(YEAR)) + 1, F.lit(1))


def adjusted(series: DataFrame) -> DataFrame:
    """Trend, seasonal part and remainder of every series in a table like the series store.

    A month's values are averaged; months missing within a series are bridged by straight
    lines for the calculation only.  A series that spans less than two years has no parts.
    """
    months = (series.groupBy(*KEYS, F.trunc("date", "month").alias("month")).agg(F.avg("value").alias("value"))
              .where(F.col("value").isNotNull()))

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _together(frames):
            since = [at - at[0] for at in rows["at"]]
            trend, seasonal = ([np.full(len(at), np.nan) for at in since] for _ in range(2))
            by_length = {}
            for i, at in enumerate(since):
                by_length.setdefault(at[-1] + 1, []).append(i)
            for n, members in by_length.items():
                if n < 2 * YEAR:
                    continue
                whole = np.column_stack([np.interp(np.arange(n), since[i], rows["value"][i]) for i in members])
                for i, t, s in zip(members, *(p.T for p in decompose(whole))):
                    trend[i], seasonal[i] = t[since[i]], s[since[i]]
            out = _repeated_keys(rows, [len(at) for at in since])
            out["at"], out["value"] = np.concatenate(rows["at"]), np.concatenate(rows["value"])
            out["trend"], out["seasonal"] = np.concatenate(trend), np.concatenate(seasonal)
            yield out

    out = _by_series(months, "value").mapInPandas(parts, f"{_KEYS}, at int, value double, trend double, seasonal double")
    numbers = {"value": F.col("value"), "trend": F.col("trend"), "seasonal": F.col("seasonal"),
               "remainder": F.col("value") - F.col("trend") - F.col("seasonal"), "adjusted": F.col("value") - F.col("seasonal")}
    # pandas marks a missing number as NaN.
    return out.select(*KEYS, _month("at").alias("month"), *[F.nanvl(c, F.lit(None)).alias(name) for name, c in numbers.items()])


def course_changes(months: DataFrame) -> DataFrame:
    """Months at which a series (keys, month, adjusted) leaves its straight line for another, with both lines' values there."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _together(frames):
            cuts = breaks_many([(at - at[0], values) for at, values in zip(rows["at"], rows["value"])])
            out = _repeated_keys(rows, [len(c) for c in cuts])
            flat = [(rows["at"][i][b], before, after) for i, c in enumerate(cuts) for b, before, after in c]
            yield out.join(pd.DataFrame(flat, columns=["at", "level_before", "level_after"]))

    rows = _by_series(months.where(F.col("adjusted").isNotNull()), "adjusted")
    out = rows.mapInPandas(found, f"{_KEYS}, at int, level_before double, level_after double")
    return out.select(*KEYS, _month("at").alias("break_month"), "level_before", "level_after")


def _all_series(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    if store is not None:
        return spark.read.parquet(store).select("dataset", *SERIES)
    return reduce(DataFrame.union, [
        dataset_series(spark, data_dir, name).select(F.lit(name).alias("dataset"), *SERIES) for name in DATASETS])


def seasonal_adjustment(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every monthly series without its seasonal pattern; ``store`` is a stored series table to read instead."""
    return adjusted(_all_series(spark, data_dir, store))


def series_breaks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Months at which a seasonally adjusted series leaves its course for another."""
    return course_changes(seasonal_adjustment(spark, data_dir, store))
