"""Streamed award totals: batches, repeats across files, and a batch that is run twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicseries.plans.award_activity import award_stream_totals
from civicseries.sources.awards import read_award_actions
from civicseries.streaming import award_totals as T


def test_batches_repeats_and_reruns_do_not_change_totals(spark, sf001, tmp_path):
    want = sorted(map(str, award_stream_totals(spark, sf001).collect()))
    raw = read_award_actions(spark, f"{sf001}/award_actions.parquet")
    source, store, checkpoint = (str(tmp_path / k) for k in ("source", "store", "checkpoint"))
    part = F.pmod(F.xxhash64("assistance_transaction_unique_key", "action_date"), F.lit(3))
    raw.where(part == 0).coalesce(1).write.parquet(source)
    T.run_totals(spark, source, "*.parquet", store, checkpoint, files_per_batch=1)
    # Later files repeat rows of the first, and the stream goes on from its checkpoint.
    raw.where(part > 0).union(raw.where(part == 0).limit(500)).repartition(3).write.mode("append").parquet(source)
    T.run_totals(spark, source, "*.parquet", store, checkpoint, files_per_batch=1)
    assert sorted(map(str, T.read_totals(spark, store).collect())) == want
    # A stop after writing, before the checkpoint, makes Spark run a batch again.
    T.add_batch(raw.where(part == 0), 0, store)
    assert sorted(map(str, T.read_totals(spark, store).collect())) == want
