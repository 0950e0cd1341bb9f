"""Obligations per agency and month, kept up to date while award extracts arrive.

Every micro-batch leaves two folders named by its number: the rows that no earlier batch
had, and what they add to the totals.  Both follow from the batch and the earlier ones
alone, so a batch that is run again after a stop writes the same again, and nothing is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.functions.names import agency_slug
from civicseries.functions.periods import fiscal_year
from civicseries.sources.awards import DIGEST, RAW_SCHEMA, row_digest, valid_awards
from civicseries.sources.store import path_exists

ROWS = ["fiscal_year", "action_date", "awarding_agency_name", "federal_action_obligation"]


def add_batch(batch: DataFrame, number: int, store: str) -> None:
    """Writes the batch's new rows and what they add to the totals."""
    spark = batch.sparkSession
    rows = valid_awards(batch.withColumn(DIGEST, row_digest(batch)), ROWS + [DIGEST], distinct=False)
    rows = rows.where("action_date is not null").dropDuplicates([DIGEST])
    if path_exists(spark, f"{store}/rows"):
        # Repeats have the same stamped year, so digests meet within their years.
        years = [r[0] for r in batch.select("fiscal_year").distinct().collect()]
        earlier = spark.read.parquet(f"{store}/rows").where((F.col("batch") < number) & F.col("fiscal_year").isin(years))
        rows = rows.join(earlier.select("fiscal_year", DIGEST), ["fiscal_year", DIGEST], "left_anti")
    path = f"{store}/rows/batch={number}"
    rows.write.mode("overwrite").parquet(path)
    new = spark.read.schema(rows.schema).parquet(path)
    late = fiscal_year(F.col("action_date"), 10) < F.col("fiscal_year")
    (new.groupBy(agency_slug(F.col("awarding_agency_name")).alias("agency"), F.trunc("action_date", "month").alias("month"))
     .agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
          F.count("*").alias("actions"), F.count_if(late).alias("late_actions"))
     .write.mode("overwrite").parquet(f"{store}/totals/batch={number}"))


def run_totals(spark: SparkSession, source_dir: str, glob: str, store: str, checkpoint: str, files_per_batch: int = 64) -> None:
    """Adds every file under ``source_dir`` that matches ``glob`` and has not been read yet, then stops."""
    stream = (spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, store))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Totals so far: what the batches added, a row per agency and month in each."""
    return (spark.read.parquet(f"{store}/totals").groupBy("agency", "month")
            .agg(F.sum("amount").cast("double").alias("federal_action_obligation"), F.sum("actions").alias("actions"),
                 F.sum("late_actions").alias("late_actions")))
