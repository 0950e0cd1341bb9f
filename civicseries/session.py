"""Session helpers: table loading, the shared work folder and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores written by the load jobs live under it, so that every executor can
    read them back and so that lineage can be cut by a written table.  The
    setting is read from the session.  Only a local-mode session without one
    gets a fresh folder of its own; on a cluster an unset folder is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for stores and checkpoints")
        path = tempfile.mkdtemp(prefix="civicseries-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a load job."""
    return os.path.join(shared_dir(spark), "civicseries", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared checkpoint folder.

    Later jobs read the written copy, so a plan used several times is not
    recomputed, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def heavy_tasks(spark: SparkSession) -> int:
    """Tasks for CPU-heavy rows or groups: at least four per core, so that uneven ones still finish close together."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, 4 * spark.sparkContext.defaultParallelism, 1)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spread CPU-heavy groups over tasks; an explicit count is never coalesced away."""
    return df.repartition(heavy_tasks(df.sparkSession), *keys)
