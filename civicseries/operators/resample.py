"""Resampling of long series ``(keys..., date, value)`` to a coarser grain.

One operator covers every dataset: the grain (monthly, quarterly, yearly or
July-start fiscal), the aggregate (mean, sum, or mean for named metrics and
sum for the rest) and the label style are parameters.  Aggregation is a
single ``groupBy`` with map-side partial aggregation, so hot keys are
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicseries.functions.periods import check_grain, fiscal_year, period_label


def period_columns(date: Column, grain: str) -> list[Column]:
    """Integer period parts of ``date`` for a grain."""
    check_grain(grain)
    if grain == "monthly":
        return [F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month")]
    if grain == "quarterly":
        return [F.year(date).cast("int").alias("year"), F.quarter(date).cast("int").alias("quarter")]
    if grain == "yearly":
        return [F.year(date).cast("int").alias("year")]
    return [fiscal_year(date, 7).alias("fiscal")]


def mean_or_null(value: str = "value") -> Column:
    """Mean of non-null values; null when there are none."""
    return F.avg(value)


def sum_or_zero(value: str = "value") -> Column:
    """Sum of non-null values; 0 when there are none."""
    return F.coalesce(F.sum(value), F.lit(0).cast("double"))


def mixed_aggregate(mean_metrics: Sequence[str], metric: str = "metric", value: str = "value") -> Column:
    """Mean for the named metrics, sum for every other metric (``metric`` must be a key)."""
    return (F.when(F.col(metric).isin(list(mean_metrics)), mean_or_null(value))
            .otherwise(sum_or_zero(value)))


def resample(
    df: DataFrame,
    keys: Sequence[str],
    grain: str,
    how: str | Column = "mean",
    date: str = "date",
    value: str = "value",
    label_style: str | None = None,
) -> DataFrame:
    """Aggregate ``value`` per ``keys`` and period of ``date``.

    ``how`` is ``"mean"``, ``"sum"`` or an aggregate column.  With a
    ``label_style`` a ``time_period`` text column is added; rows are then one
    per keys and label.
    """
    check_grain(grain)
    agg = {"mean": mean_or_null(value), "sum": sum_or_zero(value)}.get(how, how) \
        if isinstance(how, str) else how
    if isinstance(agg, str):
        raise ValueError(f"unknown aggregate {how!r}")
    parts = period_columns(F.col(date), grain)
    groups = [F.col(k) for k in keys] + parts
    if label_style is not None:
        groups.append(period_label(F.col(date), grain, label_style).alias("time_period"))
    return df.groupBy(*groups).agg(agg.alias(value))
