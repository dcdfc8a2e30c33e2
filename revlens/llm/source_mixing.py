"""Mixing sources to target weights by systematic sampling.

Each source is given a share of the corpus by weight, but no source is
repeated more than ``most_copies`` times: what a small source cannot fill is
shared among the others, again by weight.  Within a source every document is
expected ``target / size of source`` times.  The documents stand in order of
size, their expected copies are summed along that order from one random
offset, and a document is emitted once for every whole number its step
crosses.  So a document appears ``floor`` or ``ceil`` of its expected copies.
The few longest documents of a source are drawn first, and the others share what
is then left of its target, so a single very long document cannot make the
source miss it.

The running sums need no task that sees a whole source: rows are spread by
ranges of (source, size), numbered within each range, and shifted by the
counts of the ranges before, a table with a row per range and source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.columns import word_count
from revlens.session import checkpoint_root

#: A table of ranges with at most this many rows is shipped to every task.
SHIPPED_ROWS = 50_000
#: Of each source, so many of its longest documents are drawn before the others.
LONGEST = 100


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources weigh ``weights`` in turn, by code point, null last, and share the
    sum of all sizes.  A target is at most ``most_copies`` times its source's
    size; the excess goes to the others by weight until none is above.  In
    order of the level at which a source is full, all full ones come first, so
    running sums find the common level without iterating.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    full = F.col("source_size") * F.lit(float(most_copies))
    w = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), turn.cast("int")))
    w = w.withColumn("full", full).withColumn("full_level", full / F.col("weight"))
    by_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    upto = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    w = w.withColumn(
        "level", (total - F.coalesce(F.sum("full").over(upto), F.lit(0.0))) / F.sum("weight").over(after)
    )
    common = F.max(F.when(F.col("level") < F.col("full_level"), F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("full"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return w.select("source", "source_size", target.alias("target"))


def mix_copies(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(<id_col>, size, source_size, target, copies, *carry)``: how often the mix takes each row.

    ``size`` is the number of words (null text: 0).  A null source is a source
    of its own.  Rows without words take part but add nothing; a source
    without any words has target 0 and no copies.  Repeated rows are drawn
    each on their own.  The same input and seed give the same mix.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["source", "size", "tie", "id"]
    spread = (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("tie"),
            F.struct(*carry).alias("carried") if carry else F.lit(None).cast("string").alias("carried"),
        )
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    ranges = spread.groupBy("source", "part").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.min("row").alias("first_row")
    ).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("source_rows", F.sum("n").over(Window.partitionBy("source")))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("in_source"), F.col("part").alias("in_part"), "first_row", "before", "source_rows", "source_size", "target")
    )
    small = ranges.count() <= SHIPPED_ROWS
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("row") - F.col("first_row") + F.col("before")

    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / float(1 << 30)

    def copies(rate: Column) -> Column:
        return F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)

    def in_place(ranges: DataFrame) -> DataFrame:
        ranges = F.broadcast(ranges) if small else ranges
        return spread.join(ranges, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))

    is_long = place >= F.col("source_rows") - LONGEST
    drawn = in_place(placed).where(is_long).groupBy(F.col("source").alias("for_source")).agg(
        F.sum(copies(rate) * F.col("size")).alias("long_taken"), F.sum("size").alias("long_size")
    )
    rest = F.col("source_size") - F.col("long_size")
    wanted = F.when(rest > 0, (F.col("target") - F.col("long_taken")) / rest).otherwise(0.0)
    placed = (
        placed.join(drawn, F.col("in_source").eqNullSafe(F.col("for_source")))
        .withColumn("rest_rate", F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), wanted)))
        .checkpoint()
    )
    return in_place(placed).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.when(is_long, copies(rate)).otherwise(copies(F.col("rest_rate"))).cast("int").alias("copies"),
        *[F.col("carried")[c].alias(c) for c in carry],
    )
