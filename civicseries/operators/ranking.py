"""Row numbers within groups that may be too large for one task.

``Window.partitionBy(key)`` sorts each key's rows in a single task.  When one
key can hold a large share of the rows (every recipient of a fiscal year),
``rank_within`` numbers rows by a global sort instead: rows are
range-partitioned and sorted by ``keys`` then ``order``, so every task holds
a sorted slice; each slice counts its rows per key (a table of about one row
per task and key), the counts of earlier slices become offsets through a
window over that small table, and a row's number is its position in its
slice plus the offset.  No task holds more than its slice.  The input and the
numbered slices are written to the shared checkpoint folder, so the input
is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicseries.session import checkpointed


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within each ``keys`` group by ``order`` (as ``row_number``).

    ``order`` should make rows of a group distinct (add a tie-breaking
    column), otherwise tied rows are numbered in an arbitrary order, as with
    ``row_number``.  ``partitions`` defaults to ``spark.sql.shuffle.partitions``;
    the count is explicit, so adaptive execution keeps the slices as cut.
    """
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by = [F.col(k) for k in keys] + list(order)
    # The input (an aggregate, typically) is written once: cutting the range
    # boundaries, checking the offsets' size and numbering all read that copy.
    # The numbered slices are written too, so every use sees the same numbers.
    base = checkpointed(df)
    sliced = checkpointed(base.repartitionByRange(n, *by).sortWithinPartitions(*by)
                          .withColumn("__slice", F.spark_partition_id())
                          .withColumn("__id", F.monotonically_increasing_id()))
    counts = sliced.groupBy("__slice", *keys).agg(F.min("__id").alias("__first"),
                                                   F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__slice").alias("__s"),
                            "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    cond = reduce(lambda a, b: a & b,
                  [sliced["__slice"] == offsets["__s"]]
                  + [sliced[k].eqNullSafe(offsets[f"__k{i}"]) for i, k in enumerate(keys)])
    joined = sliced.join(offsets, cond)
    rank = (F.col("__id") - F.col("__first") + 1 + F.col("__before")).cast("int")
    return joined.withColumn(name, rank).select(*df.columns, name)
