"""Session-level helpers: the shared checkpoint folder and scratch folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
writes to the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage that every executor can reach, so it is read
from the session and never invented.  Only a local-mode session (tests, a
laptop) that leaves it unset gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting one in local mode only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared "
                "folder reachable from every executor"
            )
        configured = tempfile.mkdtemp(prefix="revlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for a job's own tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The frame, computed once and read back from the checkpoint folder.

    A table reduced to one row per id is already partitioned by that id, and a
    join with it cannot be split where one id is hot.  Read back, it is
    shuffled for the join like the other side, and adaptive execution can
    split the hot partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def packed(df: DataFrame) -> DataFrame:
    """Like ``stored``, but in compressed columns, which takes a fraction of the space where rows hold texts."""
    path = scratch_path(df.sparkSession, "packed")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, key: str) -> DataFrame:
    """The frame, shuffled by ``key`` once and kept by the executors until ``unpersist``.

    Joins on ``key`` leave it where it is and shuffle only the other side, for
    large tables that every round of an iteration reads.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).persist()
