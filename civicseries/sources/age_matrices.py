"""Age matrices: CSV files with one row per year and one column per age group.

Model inputs often arrive as wide tables: a year column, then one column per
age group whose header is only a label (``15-19``, ``80+``); the column order
is the age order.  ``read_age_matrix`` reads such files with Spark's CSV
source (splittable, no schema inference) and returns the long form
``(path, year, age, value)``, with ``age`` the 0-based position of the column
among the age columns.  Empty cells give no row.  Files may hold many matrices,
told apart by key columns, so that their number need not grow with the populations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_age_matrix(spark: SparkSession, path: str, year_column: str | None = None,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Long ``(path, year, age, value)`` of every non-empty cell of the matrices under ``path``.

    ``keys`` names columns that tell the matrices of one file apart; they are returned
    as text after the path.  ``year_column`` names the year column; by default it is the
    first column that is no key.
    Every other column is an age group, numbered from 0 in file order.  All
    files read together must share the header.  A value that is not a number
    raises.
    """
    wide = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("recursiveFileLookup", "true").csv(path))
    values = [c for c in wide.columns if c not in keys]
    year = year_column or values[0]
    ages = [c for c in values if c != year]
    cells = F.array(*[F.struct(F.lit(i).alias("age"), F.col(f"`{c}`").alias("text")) for i, c in enumerate(ages)])
    names = [F.col(f"`{k}`") for k in keys]
    long = wide.select(F.col("_metadata.file_path").alias("path"), *names,
                       F.trim(F.col(f"`{year}`")).cast("int").alias("year"), F.inline(cells))
    return (long.where(F.col("text").isNotNull() & (F.trim(F.col("text")) != ""))
                .select("path", *names, "year", "age", F.trim(F.col("text")).cast("double").alias("value")))
