"""Monthly obligations a year ahead for sub-agencies, agencies and the total, such that the parts add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.names import agency_slug
from civicseries.plans.awards import award_rows
from civicseries.session import checkpointed, spread

AHEAD = 12
KEYS = ["level", "agency", "sub_agency"]


def _candidates(values: np.ndarray) -> list[np.ndarray]:
    """Forecasts of the next year: recent months' mean, and that of the same month in recent years; the latest weigh most."""
    recent = 0.9 ** np.arange(len(values))[::-1]
    level = np.full(AHEAD, (values * recent).sum() / recent.sum())
    if len(values) < AHEAD:
        return [level]
    years = values[len(values) % AHEAD:].reshape(-1, AHEAD)
    weight = 0.5 ** np.arange(len(years))[::-1]
    return [level, weight @ years / weight.sum()]


def year_ahead(values: np.ndarray) -> np.ndarray:
    """The next twelve months of a series, by the way that would have forecast its last twelve best."""
    ways = _candidates(values)
    if len(values) < 2 * AHEAD:
        return ways[0]
    errors = [((w - values[-AHEAD:]) ** 2).sum() for w in _candidates(values[:-AHEAD])]
    return ways[int(np.argmin(errors))]


def reconciled(base: DataFrame) -> DataFrame:
    """``forecast`` beside ``base``: sub-agencies add up to agencies and these to the total, changed as little as can be.

    The squared changes, each divided by the number n of sub-agencies within, have the least
    sum.  With S an agency's sub-agencies together, that splits level by level: half way
    between S and the agency's base, then two thirds of that and one of the total's, and each
    agency and sub-agency takes an equal part of what is left over.
    """
    month = Window.partitionBy("month")
    subs = base.where("level = 'sub_agency'")
    own = base.where("level = 'agency'").select(F.col("agency").alias("a"), F.col("month").alias("m"), F.col("base").alias("agency_base"))
    agencies = (subs.groupBy("month", "agency").agg(F.sum("base").alias("s"), F.count("*").alias("n"))
                .join(own, F.col("agency").eqNullSafe(F.col("a")) & (F.col("month") == F.col("m")))
                .join(base.where("level = 'total'").select(F.col("month").alias("t"), F.col("base").alias("total_base")), F.col("month") == F.col("t"))
                .withColumn("middle", (F.col("s") + F.col("agency_base")) / 2))
    both = F.sum("middle").over(month)
    left = (F.col("total_base") - both) / 3
    agencies = agencies.select("month", "agency", "s", "n", "agency_base", "total_base", (both + left).alias("total"),
                               (F.col("middle") + left * F.col("n") / F.sum("n").over(month)).alias("forecast"))
    share = agencies.select(F.col("month").alias("m"), F.col("agency").alias("a"), ((F.col("forecast") - F.col("s")) / F.col("n")).alias("share"))
    none = F.lit(None).cast("string")
    return (subs.join(share, F.col("agency").eqNullSafe(F.col("a")) & (F.col("month") == F.col("m")))
            .select(*KEYS, "month", "base", (F.col("base") + F.col("share")).alias("forecast"))
            .union(agencies.select(F.lit("agency"), "agency", none, "month", "agency_base", "forecast"))
            .union(agencies.groupBy("month").agg(F.first("total_base").alias("b"), F.first("total").alias("f"))
                   .select(F.lit("total"), none, none, "month", "b", "f")))


def forecasts(rows: DataFrame) -> DataFrame:
    """Reconciled forecasts from dated award rows; months without rows count as 0."""
    dated = rows.where("action_date is not null")
    months = checkpointed(dated.groupBy(agency_slug(F.col("awarding_agency_name")).alias("agency"),
                                        agency_slug(F.col("awarding_sub_agency_name")).alias("sub_agency"),
                                        F.trunc("action_date", "month").alias("month"))
                          .agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).cast("decimal(30,2)").alias("amount")))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    length = 0 if first is None else (last.year - first.year) * 12 + last.month - first.month + 1
    none = F.lit(None).cast("string")
    levels = F.array(F.struct(F.lit("sub_agency").alias("level"), F.col("agency").alias("agency"), F.col("sub_agency").alias("sub_agency")),
                     F.struct(F.lit("agency").alias("level"), F.col("agency").alias("agency"), none.alias("sub_agency")),
                     F.struct(F.lit("total").alias("level"), none.alias("agency"), none.alias("sub_agency")))
    at = F.months_between("month", F.lit(first).cast("date")).cast("int")
    series = months.select(F.inline(levels), at.alias("at"), "amount").groupBy(*KEYS, "at").agg(F.sum("amount").cast("double").alias("amount"))

    def ahead(group: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(length)
        values[group["at"]] = group["amount"]
        return group[KEYS].iloc[:1].assign(base=[year_ahead(values)])

    found = spread(series, KEYS).groupBy(*KEYS).applyInPandas(ahead, "level string, agency string, sub_agency string, base array<double>")
    base = found.select(*KEYS, F.posexplode("base").alias("k", "base")).select(
        *KEYS, F.add_months(F.lit(last).cast("date"), F.col("k") + 1).alias("month"), "base")
    return reconciled(checkpointed(base))


def reconciled_award_forecasts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Monthly obligations a year ahead at three levels that add up (``store``: see ``award_rows``)."""
    columns = ["action_date", "awarding_agency_name", "awarding_sub_agency_name", "federal_action_obligation"]
    return forecasts(award_rows(spark, data_dir, columns, store))
