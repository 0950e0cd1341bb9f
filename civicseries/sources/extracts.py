"""Yearly CSV extracts whose columns change over the years, kept in one table.

Columns come from each extract's own header.  Every fiscal year has its own folder in the
store, written with the columns it has; reading merges them, so a later extract with new
columns leaves stored years as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.sources.store import open_folders

#: Quotes are doubled inside quoted text; line breaks and outer spaces belong to the text.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The extract's rows with the columns of its header: names in lower case with underscores for hyphens.

    All values are text exactly as landed, empty text as null, but for the whole number fiscal_year.
    """
    rows = spark.read.options(**CSV_OPTIONS).csv(path)
    names = [c.lower().replace("-", "_") for c in rows.columns]
    if len(set(names)) < len(names) or "fiscal_year" not in names:
        raise ValueError(f"{path} needs a fiscal_year column and no name twice; its header gives {names}")
    return rows.toDF(*names).select(*[
        F.col(f"`{n}`").cast("int").alias(n) if n == "fiscal_year" else F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])


def load_extract(spark: SparkSession, path: str, store: str) -> None:
    """Write an extract's fiscal years to the store, replacing these years if they are there already."""
    with open_folders(spark):
        (read_extract(spark, path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fiscal_year").parquet(store))


def read_extracts(spark: SparkSession, store: str) -> DataFrame:
    """All stored years with every column that any of them has; null where a year lacks one."""
    return spark.read.option("mergeSchema", True).parquet(store)
