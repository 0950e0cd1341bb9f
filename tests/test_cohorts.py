"""Populations carried forward: against a plain version by single persons' ages, and on made-up regions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from civicseries.operators.cohorts import project
from civicseries.plans.cohorts import cohort_projection, project_regions


def plain(start, deaths, births, migration, width, first, girls):
    """The same steps with one number per sex and year of age."""
    sexes, groups = len(start), len(start[0])
    people = {(s, a): start[s][a // width] / width for s in range(sexes) for a in range(groups * width)}
    years = []
    for t in range(len(deaths)):
        after = {k: 0.0 for k in people}
        for (s, a), n in people.items():
            after[s, min(a + 1, groups * width - 1)] += n * math.exp(-deaths[t][s][a // width]) * (1 + migration)
        born = sum(rate * (people[0, a] + after[0, a]) / 2 for k, rate in enumerate(births[t])
                   for a in range((first + k) * width, (first + k + 1) * width))
        for s, share in enumerate((girls, 1 - girls)):
            after[s, 0] = born * share * math.exp(-deaths[t][s][0] / 2)
        people = after
        years.append([[sum(people[s, a] for a in range(g * width, (g + 1) * width)) for g in range(groups)] for s in range(sexes)])
    return years


@pytest.mark.parametrize("seed", range(3))
def test_single_ages(seed):
    rng = np.random.default_rng(seed)
    start, deaths, births = rng.uniform(0, 100, (2, 6)), rng.uniform(0, 0.4, (12, 2, 6)), rng.uniform(0, 0.3, (12, 3))
    got = project(start, deaths, births, -0.02, width=3, first_mothers=1, girls=0.4)
    assert got["population"] == pytest.approx(np.array(plain(start, deaths, births, -0.02, 3, 1, 0.4)))
    before = np.concatenate([start[None], got["population"]]).sum(axis=2)
    change = (got["births"] - got["deaths"] + got["migration"]).sum(axis=2)
    assert np.diff(before, axis=0) == pytest.approx(change)


def test_without_events_people_only_grow_older():
    got = project(np.array([[10.0, 0, 0], [0, 5, 0]]), np.zeros((15, 2, 3)), np.zeros((15, 1)), 0.0)["population"]
    assert got[4].tolist() == pytest.approx(np.array([[0, 10, 0], [0, 0, 5]])) and got[14].sum() == pytest.approx(15)
    assert got[0][0].tolist() == [8, 2, 0]


def made_up(spark, regions):
    rates = [(r, m, s, y, a, 0.01) for r in regions for m, s, n in (("fertility", "female", 2), ("mortality", "female", 4), ("mortality", "male", 4))
             for y in range(2018, 2026) for a in range(n) if (r, m) != ("childless", "fertility")]
    counts = [(r, "mortality", s, "exposure", y, a, 100.0 * (a + 1)) for r in regions for s in ("female", "male") for y in (2019, 2020) for a in range(4)]
    return (spark.createDataFrame(rates, "region_code string, measure string, sex string, year int, age int, rate double"),
            spark.createDataFrame(counts, "region_code string, measure string, sex string, kind string, year int, age int, value double"))


def test_regions(spark):
    forecasts, counts = made_up(spark, ["counted", "plain", "childless"])
    accounts = spark.createDataFrame(
        [("counted", "yearly", y, 500.0, m) for y, m in ((2018, 10.0), (2019, None), (2020, -20.0), (2021, 400.0))] + [("counted", "fiscal", 2020, 9.0, 9.0)],
        "region_code string, grain string, year int, population double, migration double")
    rows = project_regions(forecasts, counts, accounts.union(accounts), horizon=5).collect()
    total = {}
    for r in rows:
        total[r.region_code, r.year] = total.get((r.region_code, r.year), 0) + r.population
    # The region without fertility is left out; one without accounts keeps its exposures' number.
    assert set(total) == {(r, y) for r in ("counted", "plain") for y in range(2020, 2026)} and len(rows) == 2 * 6 * 8
    assert total["counted", 2020] == pytest.approx(500) and total["plain", 2020] == pytest.approx(2000)
    assert {r.births for r in rows if r.year == 2020} == {None}
    moved = sum(r.migration for r in rows if r.region_code == "counted" and r.year == 2021)
    assert moved == pytest.approx(500 * math.exp(-0.01) * -10 / 1000)
    assert all(r.migration == 0 for r in rows if r.region_code == "plain" and r.year > 2020)
    assert project_regions(forecasts.limit(0), counts.limit(0), accounts.limit(0)).count() == 0


def test_landed_regions(spark, sf001):
    rows = cohort_projection(spark, sf001).toPandas()
    assert (rows.groupby("region_code")["year"].nunique() == 31).all() and (rows["population"] >= 0).all()
    sums = rows.groupby(["region_code", "sex", "year"])[["population", "births", "deaths", "migration"]].sum(min_count=1)
    change = sums["population"].groupby(level=[0, 1]).diff()
    assert (change - (sums["births"] - sums["deaths"] + sums["migration"])).abs().max() < 1e-6
