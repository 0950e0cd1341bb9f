"""Population accounts and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicseries.functions.periods import decode_ordinal

# English component names and their Spanish display names.
SPANISH_COMPONENTS = {"births": "nacimientos", "deaths": "muertes", "migration": "migraciones",
                      "population": "populacion"}


def history_period_label(grain: F.Column, year, month, quarter, fiscal) -> F.Column:
    """Population-history period text: ``2020-3``, ``2020-q1``, ``2020``, fiscal year."""
    return (F.when(grain == "monthly", F.concat(year.cast("string"), F.lit("-"), month.cast("string")))
            .when(grain == "quarterly", F.concat(year.cast("string"), F.lit("-q"), quarter.cast("string")))
            .when(grain == "yearly", year.cast("string"))
            .when(grain == "fiscal", fiscal.cast("string")))


def spanish_history(accounts: DataFrame) -> DataFrame:
    """Accounts with Spanish component names, natural change and period text."""
    c = F.col
    return accounts.select(
        "region_code", "grain",
        history_period_label(c("grain"), c("year"), c("month"), c("quarter"), c("fiscal_year")).alias("time_period"),
        c("births").alias("nacimientos"), c("deaths").alias("muertes"),
        c("migration").alias("migraciones"), c("population").alias("populacion"),
        (c("births") - c("deaths")).alias("cambio_natural"),
    )


def spanish_projections(projections: DataFrame) -> DataFrame:
    """Projections with decoded periods, Spanish names and natural change."""
    c = F.col
    label, _ = decode_ordinal(c("grain"), c("period"))
    return projections.select(
        "region_code", "grain", label.alias("time_period"),
        c("births").alias("nacimientos"), c("deaths").alias("muertes"),
        c("net_migration").alias("migraciones"), c("population").alias("populacion"),
        (c("births") - c("deaths")).alias("cambio_natural"), "pop_change",
    )
