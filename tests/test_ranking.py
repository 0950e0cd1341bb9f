"""Row numbers by global sort equal window row numbers, with a hot key, nulls and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicseries.operators.ranking import rank_within


def _rows(spark):
    # One key holds most rows; a null key; null and tied amounts broken by the unique name.
    data = [("hot", float(i % 17) if i % 11 else None, f"n{i:04d}") for i in range(600)]
    data += [(f"k{j}", float(j % 3), f"m{j:03d}") for j in range(40)]
    data += [(None, 1.0, "x1"), (None, 1.0, "x0"), (None, None, "x2")]
    return spark.createDataFrame(data, "g string, amount double, name string")


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_equals_row_number(spark, slices):
    df = _rows(spark)
    order = [F.col("amount").desc(), F.col("name").asc()]
    got = rank_within(df, ["g"], order, partitions=slices)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ranks_without_tiebreak_are_a_permutation(spark):
    df = _rows(spark).where(F.col("g") == "hot")
    got = rank_within(df, ["g"], [F.col("amount").desc()], partitions=4)
    ranks = sorted(r["rank"] for r in got.collect())
    assert ranks == list(range(1, df.count() + 1))


def test_global_row_numbers_without_keys(spark):
    df = _rows(spark)
    order = [F.col("name").asc()]
    got = rank_within(df, [], order, name="position", partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_input(spark):
    df = _rows(spark).where(F.lit(False))
    assert rank_within(df, ["g"], [F.col("name").asc()]).count() == 0
