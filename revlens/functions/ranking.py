"""Ranking building blocks that stay distributed.

``top_k_per_group`` keeps the first k rows of every group in two steps.  The
rows of each group are first spread over ``salt_buckets`` sub-groups by a
hash of a tie-free column, each sub-group keeps its own first k, and only
those candidates are ranked again per group.  The global first k of a group
is always among the sub-group winners, so the result is exact, while a hot
group is sorted by many tasks instead of one.

``dense_rank_desc`` ranks a whole frame without a global single-partition
window: it ranks the distinct values, spread over range partitions, and
adds per-partition offsets computed from a small table of partition counts.
``with_positions`` numbers the rows of a frame in key order the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root, stored


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_col: str,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows per group in ``order`` (which must be tie-free), ranked 1..k.

    ``salt_col`` spreads a group over ``salt_buckets`` sub-groups; it should
    be a column with many values within a hot group (for example the id
    that ``order`` ends with).
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    inner = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    candidates = (
        salted.withColumn("__r", F.row_number().over(inner))
        .where(F.col("__r") <= k)
        .drop("__r", "__salt")
    )
    outer = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(outer))
        .where(F.col(rank_col) <= k)
    )


def _numbered(df: DataFrame, order: Column, partitions: int) -> DataFrame:
    """Range-partition by ``order``, sort each partition, and number rows within it.

    ``monotonically_increasing_id`` is the partition index shifted left by
    33 bits plus the row's index in the partition, so subtracting the
    shifted partition index leaves the local position without another
    shuffle.  The result is checkpointed so later uses see the same split.
    """
    pid = F.spark_partition_id()
    return (
        df.repartitionByRange(partitions, order)
        .sortWithinPartitions(order)
        .withColumn("__pid", pid)
        .withColumn(
            "__local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("long"), 33) + 1,
        )
        .checkpoint(eager=True)
    )


def dense_rank_desc(
    df: DataFrame, value_col: str, rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add the dense rank of ``value_col`` descending (nulls last, sharing one rank)."""
    spark = df.sparkSession
    # Both uses below must see the same values, to the last bit of a mean.
    df = stored(df)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(value_col)
    order = value.desc_nulls_last()
    # Distinct values, range-partitioned in rank order and numbered within
    # each partition.  Written once so both uses below see the same split.
    local = _numbered(df.select(value).distinct(), order, partitions)
    # One row per range partition: a proven small table, safe to ship to the driver.
    sizes = sorted(
        (r["__pid"], r["n"]) for r in local.groupBy("__pid").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset long")
    ranks = local.join(F.broadcast(offset_df), "__pid").select(
        F.col(value_col).alias("__value"),
        (F.col("__local") + F.col("__offset")).cast("int").alias(rank_col),
    )
    return df.join(ranks, df[value_col].eqNullSafe(ranks["__value"]), "left").drop("__value")


def with_positions(df: DataFrame, key: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``key`` order (``key`` must be unique).

    The frame is range-partitioned by ``key`` and numbered within each
    partition; a small table of per-partition counts, collected on the
    driver, turns local numbers into global positions.  No single task
    ever sees the whole frame.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    k = F.col(key)
    local = _numbered(df, k.asc(), partitions)
    sizes = sorted(
        (r["__pid"], r["n"]) for r in local.groupBy("__pid").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset long")
    return local.join(F.broadcast(offset_df), "__pid").withColumn(
        pos_col, F.col("__local") + F.col("__offset")
    ).drop("__pid", "__local", "__offset")
