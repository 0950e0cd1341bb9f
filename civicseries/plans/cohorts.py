"""Regional populations by sex and age, projected from forecast rates and past migration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.operators.cohorts import project
from civicseries.plans.demography import rates, tuned_rates
from civicseries.session import spread, table

#: Years whose migration is taken to go on.
MIGRATION_YEARS = 10
SEXES = ["female", "male"]
FLOWS = ["population", "births", "deaths", "migration"]
_SCHEMA = "region_code string, year int, sex string, age int, " + ", ".join(f"{c} double" for c in FLOWS)


def _grid(rows: pd.DataFrame, years: np.ndarray, ages: int) -> np.ndarray:
    """``value`` by year and age; ages and years without one take their neighbours'."""
    wide = rows.pivot_table(index="year", columns="age", values="value", aggfunc="mean").reindex(index=years, columns=range(ages))
    return wide.interpolate(axis=1, limit_direction="both").ffill().bfill().to_numpy(dtype=float)


def _project_region(rows: pd.DataFrame, horizon: int) -> pd.DataFrame:
    parts = dict(list(rows.groupby("part")))
    series = {k: parts.get(k, rows[:0]) for k in ("exposure", "fertility", "population", "migration")}
    deaths = dict(list(parts["mortality"].groupby("sex"))) if "mortality" in parts else {}
    exposure, births = series["exposure"], series["fertility"]
    if exposure.empty or births.empty or set(deaths) != set(SEXES):
        return pd.DataFrame(columns=["region_code", "year", "sex", "age", *FLOWS])
    # Forecasts begin after each population's own last year; the projection starts with the earliest.
    start = int(min(r["year"].max() for r in (births, *deaths.values()))) - horizon
    years, ages = start + np.arange(1, horizon + 1), int(exposure["age"].max()) + 1
    known = exposure[exposure["year"] <= start].sort_values("year").groupby(["sex", "age"])["value"].last()
    people = np.array([[known.get((s, a), 0.0) for a in range(ages)] for s in SEXES])

    accounts = series["population"].groupby("year")["value"].mean()
    moves = series["migration"].groupby("year")["value"].mean()
    if accounts.get(start, 0) > 0 and people.sum() > 0:
        people *= accounts[start] / people.sum()
    both = pd.concat([accounts, moves], axis=1, keys=["all", "net"]).dropna().loc[lambda x: (x.index > start - MIGRATION_YEARS) & (x.index <= start)]
    migration = max(both["net"].sum() / both["all"].sum(), -1.0) if both["all"].sum() > 0 else 0.0

    death_rates = np.stack([_grid(deaths[s], years, ages) for s in SEXES], axis=1)
    flows = project(people, death_rates, _grid(births, years, int(births["age"].max()) + 1), migration)
    first = {"population": people[None]} | {c: np.full((1, *people.shape), np.nan) for c in FLOWS[1:]}
    year, sex, age = np.meshgrid(np.append(start, years), range(2), range(ages), indexing="ij")
    out = pd.DataFrame({"region_code": rows["region_code"].iloc[0], "year": year.ravel(), "sex": np.array(SEXES)[sex.ravel()], "age": age.ravel()})
    return out.assign(**{c: np.concatenate([first[c], flows[c]]).ravel() for c in FLOWS})


def project_regions(forecasts: DataFrame, counts: DataFrame, accounts: DataFrame, horizon: int = 30) -> DataFrame:
    """Population by region, year, sex and age group for ``horizon`` years after the last one with rates.

    ``forecasts`` has fitted rates and ``horizon`` forecast years of each population.  The
    mortality exposures of ``counts`` tell how a region's people are spread over sexes and
    ages; their number is that of its yearly account, or the exposures' own without one.
    Migration goes on at its mean share of the last ten years' population, or at none if
    unknown.  The starting year is listed too, with null births, deaths and migration.
    Regions without fertility or without either sex's mortality are left out.
    """
    def long(rows: DataFrame, part, value: str, sex="sex", age="age") -> DataFrame:
        return rows.select("region_code", part.alias("part"), F.col(sex).alias("sex") if sex else F.lit(None).cast("string").alias("sex"),
                           F.col(age).cast("int").alias("age") if age else F.lit(None).cast("int").alias("age"),
                           F.col("year").cast("int").alias("year"), F.col(value).cast("double").alias("value"))

    held = rates(counts.where("measure = 'mortality' and kind = 'exposure'"))
    yearly = accounts.where("grain = 'yearly'").distinct()
    rows = (long(forecasts, F.col("measure"), "rate").union(long(held, F.lit("exposure"), "exposure"))
            .union(long(yearly, F.lit("population"), "population", None, None))
            .union(long(yearly, F.lit("migration"), "migration", None, None)).where("value is not null"))
    return (spread(rows, ["region_code"]).groupBy("region_code")
            .applyInPandas(lambda region: _project_region(region, horizon), _SCHEMA)
            .select(*(F.nanvl(c, F.lit(None)).alias(c) if c in FLOWS else F.col(c) for c in ["region_code", "year", "sex", "age", *FLOWS])))


def cohort_projection(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Each region's population by sex and age group, 30 years ahead."""
    return project_regions(tuned_rates(spark, data_dir, horizon=horizon), table(spark, data_dir, "vital_counts"),
                           table(spark, data_dir, "population_accounts"), horizon)
