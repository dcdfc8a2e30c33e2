"""Sample the documents whose words are most like those of a target corpus.

Every run of words falls into a hash bucket.  A bucket's gain is the logarithm
of how much more often the target uses it than all documents do, and a
document weighs the sum of the gains of its runs.  The highest weights plus
random Gumbel noise are a sample without replacement in which a document's
chance grows with its likeness to the target.

Texts are scanned once; their buckets are stored in the checkpoint folder for
counting and for scoring.  Counts and gains have one row per bucket, a
parameter, so they fit in every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from revlens.functions.ranking import with_positions
from revlens.llm.columns import add_from_text
from revlens.llm.word_buckets import bucket_lists
from revlens.session import scratch_path, stored


def with_buckets(docs: DataFrame, text_col: str, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``docs`` with ``n_words`` and ``buckets``, that of every run of 1 to ``longest`` words, repeats kept."""

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = list(bucket_lists(texts, longest, buckets))
        ends = np.cumsum([0, *(len(runs) for _, runs in found)])
        flat = np.concatenate([np.empty(0, np.int64), *(runs for _, runs in found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        return [pa.array([n for n, _ in found], pa.int64()), lists]

    return add_from_text(docs, text_col, {"n_words": LongType(), "buckets": ArrayType(IntegerType())}, compute)


def bucket_counts(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    parts = bucketed.select("buckets").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the add-one frequencies in target and raw text, rounded down."""
    buckets, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())

    def gain(s: int, t: int) -> int:
        return math.floor(1000 * math.log((t + 1) * (all_raw + buckets) / ((s + 1) * (all_target + buckets))))

    return np.array([gain(s, t) for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def _weighed(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            sums = np.concatenate([[0], np.cumsum(gains[runs.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            weights = sums[ends[1:]] - sums[ends[:-1]]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    id_type = bucketed.schema["id"].dataType.simpleString()
    return bucketed.select("id", "n_words", "buckets").mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")


def _noise(id_col: str, seed: str) -> Column:
    """A thousand times standard Gumbel noise, rounded down, which only depends on seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def sample_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "2024",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(<id_col>, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and ranked from 1, the highest score first and then the smallest id;
    ``rank`` is null for all others.  Null and empty texts have no features and
    weigh nothing.  Rows without an id share one noise value and rank first
    among equal scores; equal rows are drawn one by one.  Both tables may be
    empty.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-buckets")
    with_buckets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", longest, buckets).drop("text").write.parquet(path)
    bucketed = spark.read.parquet(path)
    wanted = with_buckets(target.select(F.col(text_col).alias("text")), "text", longest, buckets)
    gains = bucket_gains(bucket_counts(bucketed, buckets), bucket_counts(wanted, buckets))

    scored = stored(_weighed(bucketed, gains).withColumn("score", F.col("weight") + _noise("id", seed)))
    fit = F.col("n_words") >= least_words
    drawn = percent * scored.where(fit).count() // 100
    ordered = with_positions(scored.where(fit).withColumn("order", F.struct(-F.col("score"), "id")), "order")
    ranked = ordered.withColumn("rank", F.when(F.col("pos") <= drawn, F.col("pos")).cast("long"))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
