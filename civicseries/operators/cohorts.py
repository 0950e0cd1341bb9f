"""Population by sex and age carried forward year by year from rates."""

from __future__ import annotations

import numpy as np

#: Years in an age group; the last group is open.
WIDTH = 5
#: The age group of the youngest mothers (10 to 14 years) among all groups.
FIRST_MOTHERS = 2
#: Share of girls among births: 100 to 105 boys.
GIRLS = 100 / 205


def project(start: np.ndarray, death_rates: np.ndarray, birth_rates: np.ndarray, migration: float,
            width: int = WIDTH, first_mothers: int = FIRST_MOTHERS, girls: float = GIRLS) -> dict[str, np.ndarray]:
    """Population, births, deaths and migration of every year, each by (year, sex, age group).

    ``start`` is the population by sex (women first) and age group, ``death_rates`` has a
    year in front, and ``birth_rates`` are those of women by year and mothers' age group.
    ``migration`` is the yearly gain per survivor, alike at all ages.

    People are moved on by single years of age, over which a group is first spread evenly.
    In each year they die at their group's rate, then migrate; children are born to the
    mean of the women before and after, and are exposed to death for half a year.  Births stand
    in the youngest group, deaths and migration in the group that people were in before.
    """
    sexes, groups = start.shape
    people = np.repeat(start / width, width, axis=1)
    out = {name: np.zeros((len(death_rates), sexes, groups)) for name in ("population", "births", "deaths", "migration")}

    def grouped(x: np.ndarray) -> np.ndarray:
        return x.reshape(sexes, groups, width).sum(axis=2)

    for t, rates in enumerate(death_rates):
        before = grouped(people)
        left = people * np.exp(-np.repeat(rates, width, axis=1))
        moved = left * migration
        out["deaths"][t], out["migration"][t] = grouped(people - left), grouped(moved)
        older = left + moved
        people = np.roll(older, 1, axis=1)
        people[:, -1] += people[:, 0]
        people[:, 0] = 0
        mothers = ((before + grouped(people))[0] / 2)[first_mothers:first_mothers + birth_rates.shape[1]]
        born = (birth_rates[t][:len(mothers)] * mothers).sum() * np.array([girls, 1 - girls])
        people[:, 0] = born * np.exp(-rates[:, 0] / 2)
        out["births"][t, :, 0] = born
        out["deaths"][t, :, 0] += born - people[:, 0]
        out["population"][t] = grouped(people)
    return out
