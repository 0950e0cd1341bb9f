"""Running totals of things that last from one day (or month) to another.

Each thing adds to the total where it starts and takes itself away where it ends, so a key
has at most one row for every day on which something changes, however many things there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(changes: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], last: str,
                   unit: str = "day") -> DataFrame:
    """The sum of all changes so far, for every day (or ``unit``) from a key's first change to ``last``.

    ``changes`` has the keys, a date ``at`` in whole units, numbers ``values`` that are added
    from there on, and a date ``last``, the same in all rows of a key; changes after it do not
    show.  Changes of one day are added up before any shuffle, so a hot key costs no more
    than its days.
    """
    keys, values = list(keys), list(values)
    daily = changes.where(F.col(at) <= F.col(last)).groupBy(*keys, at).agg(
        *[F.sum(v).alias(v) for v in values], F.max(last).alias(last))
    by_day = Window.partitionBy(*keys).orderBy(at)
    until = F.coalesce(F.date_sub(F.lead(at).over(by_day), 1), F.col(last))
    totals = daily.select(*keys, at, until.alias("__until"), *[F.sum(v).over(by_day).alias(v) for v in values])
    return totals.select(*keys, F.explode(F.sequence(at, "__until", F.expr(f"interval 1 {unit}"))).alias(at), *values)
