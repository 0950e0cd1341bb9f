"""Month filling: every year that has data gets all twelve months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_months(df: DataFrame, keys: Sequence[str], date: str = "date", value: str = "value") -> DataFrame:
    """Monthly sums per ``keys``, zero-filled within each year that has rows.

    Output: ``keys..., year, month, value``.  Years with no rows stay absent,
    so the sum over the output equals the sum over the input.  Months are
    summed first (partial aggregation), then each (keys, year) gathers its at
    most twelve month sums and is expanded to the full year; no join is
    needed and no group holds more than twelve entries.
    """
    keys = list(keys)
    monthly = (df.groupBy(*keys, F.year(date).cast("int").alias("year"),
                          F.month(date).cast("int").alias("month"))
                 .agg(F.sum(value).alias("__sum")))
    per_year = (monthly.groupBy(*keys, "year")
                       .agg(F.map_from_entries(F.collect_list(F.struct("month", "__sum"))).alias("__m")))
    filled = per_year.select(*keys, "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "__m")
    return filled.select(*keys, "year", "month",
                         F.coalesce(F.try_element_at("__m", F.col("month")), F.lit(0)).cast("double").alias(value))
