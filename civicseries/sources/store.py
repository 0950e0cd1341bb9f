"""Materialisation guards: fill a store only when empty, or replace it on refresh."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partition folders that one task writes to at once.
OPEN_FOLDERS = 32


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside put each row into its folder as it comes.

    By default every task sorts its whole rows by folder first, which spills once they
    outgrow its memory.  A task that meets more than ``OPEN_FOLDERS`` folders still sorts
    the rest of its rows.  A number that the session sets itself is kept.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    if before == "0":
        spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def is_empty(spark: SparkSession, path: str) -> bool:
    """True when the store is missing or holds no rows (reads at most one row)."""
    if not path_exists(spark, path):
        return True
    return spark.read.parquet(path).isEmpty()


def load_if_empty(df: DataFrame, path: str, refresh: bool = False,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` when the store is empty, or always with ``refresh``.

    A refresh overwrites; a filled store is left as it is.  Returns the store
    read back, which also cuts the lineage of ``df``.
    """
    spark = df.sparkSession
    if refresh or is_empty(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with open_folders(spark):
            writer.parquet(path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header line (one file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)
