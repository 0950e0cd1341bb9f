"""Streaming award load: files of landed extract rows into the typed store and quarantine.

Each micro-batch is validated and typed exactly as the batch load.  Repeats
are removed within the batch and against the store by the whole-row digest,
restricted to the fiscal-year partitions the batch touches.  Because every
batch write is guarded by that anti-join, a batch replayed after a restart
adds nothing, and the stream's checkpoint makes restarts resume where they
stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.sources.awards import (
    DIGEST, RAW_SCHEMA, TYPED_COLUMNS, invalid_awards, row_digest, valid_awards,
)
from civicseries.sources.store import open_folders, path_exists


def _new_rows(rows: DataFrame, store: str, keys: list[str], years: list[int]) -> DataFrame:
    """``rows`` without those already stored, compared within the given fiscal years only."""
    spark = rows.sparkSession
    if not path_exists(spark, store):
        return rows
    stored = spark.read.parquet(store).where(F.col("fiscal_year").isin(years)).select(*keys)
    return rows.join(stored, keys, "left_anti")


def write_batch(batch: DataFrame, store: str, quarantine: str) -> None:
    """Append a micro-batch's new valid rows to the store and new invalid rows to quarantine.

    The fiscal years the batch touches come from one pass over its
    ``fiscal_year`` column alone, so the digests and typing are computed only
    by the writes themselves.
    """
    years = [r[0] for r in batch.select("fiscal_year").distinct().collect()]
    typed = valid_awards(batch.withColumn(DIGEST, row_digest(batch)), TYPED_COLUMNS + [DIGEST],
                         distinct=False).dropDuplicates([DIGEST])
    fresh = _new_rows(typed, store, ["fiscal_year", DIGEST], years)
    bad = invalid_awards(batch).withColumn(DIGEST, row_digest(batch)).dropDuplicates([DIGEST])
    with open_folders(batch.sparkSession):
        fresh.write.mode("append").partitionBy("fiscal_year").parquet(store)
        _new_rows(bad, quarantine, ["fiscal_year", DIGEST], years).write.mode("append") \
            .partitionBy("fiscal_year").parquet(quarantine)


def run_stream(spark: SparkSession, source_dir: str, glob: str, store: str, quarantine: str,
               checkpoint: str, files_per_batch: int = 64) -> None:
    """Consume every available file matching ``glob`` under ``source_dir``, then stop.

    Each micro-batch takes up to ``files_per_batch`` files: every batch reads
    the stored digests of the fiscal years it touches, so fewer, larger
    batches read the store fewer times.  Results do not depend on it.
    """
    stream = (spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(lambda df, _id: write_batch(df, store, quarantine))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_paths(base: str) -> dict[str, str]:
    return {k: os.path.join(base, k) for k in ("store", "quarantine", "checkpoint")}
