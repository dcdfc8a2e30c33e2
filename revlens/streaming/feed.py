"""Reading the review feed as a stream, and running streams to completion.

The feed is a folder of Parquet files that arrive over time, each holding
review deliveries in rough ``ingested_at`` order.  Every job here runs as a
Structured Streaming query with a checkpoint folder: offsets and operator
state are committed per micro-batch, and sinks are the exactly-once file
sink, so a job stopped at any point resumes where it stopped without losing
or repeating a delivery.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def read_review_feed(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The review feed folder as a streaming DataFrame, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path is not None else query.start()
    handle.awaitTermination()


@contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """New streams started within keep their state in one partition per core, if that is fewer than shuffles have.

    Every micro-batch opens and commits each partition of the state, even an
    empty one, and their number stays as it is at the first start.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)
