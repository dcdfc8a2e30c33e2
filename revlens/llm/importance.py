"""Choose the texts most like a target corpus by importance resampling.

Two generative models of hashed word n-grams (one and two words) are counted,
one over the target texts and one over all raw texts.  The log-ratio of a
text's probability under the two is its importance.  Adding independent
Gumbel noise and keeping the k largest sums draws k texts without replacement,
with chances in proportion to importance.

The models have a fixed number of buckets, so they are small however large the
corpus is.  The k-th largest sum is found by counting sums in ever narrower
ranges, never by sorting everything in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revlens.llm.columns import add_from_text
from revlens.llm.shingles import blocks, mix, word_hashes
from revlens.session import checkpoint_root

BUCKET_BITS = 17


def ngram_buckets(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of some texts, and the text each is in."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    same = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    every = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return every.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                total += np.bincount(ngram_buckets(*word_hashes(block))[0], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "n": total[at]})

    counted = texts.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for row in counted.collect():  # one row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the log-ratio of its share in the target and in the raw corpus, smoothed."""
    return np.log((target + 1.0) / (target.sum() + len(target))) - np.log((raw + 1.0) / (raw.sum() + len(raw)))


def importance_weights(docs: DataFrame, ratio: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``log_weight``, the summed log-ratio of the text's n-grams, to ``docs``.

    Null texts and texts without words have weight 0: they tell nothing.
    """
    held = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(texts: list[str | None]) -> list[np.ndarray]:
        sums = np.zeros(len(texts))
        for at, block in blocks(texts):
            buckets, owner = ngram_buckets(*word_hashes(block))
            sums[at : at + len(block)] = np.bincount(owner, held.value[buckets], len(block))
        return [sums]

    return add_from_text(docs, text_col, {"log_weight": DoubleType()}, weigh)


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a double column, found by counting within ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        held = values.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        for row in sorted(held.agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).collect(), reverse=True):
            if above + row["n"] >= k:
                low, high = row["a"], row["b"]
                break
            above += row["n"]
    return low


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(<id_col>, log_weight, gumbel_score, kept)`` for every row of ``docs``.

    ``kept`` marks the sample: ``share`` of all rows, rounded up, with the
    largest sums of importance and noise.  The noise depends on id and seed
    alone, so reruns agree; repeated rows get equal sums, and rows that tie
    with the last one kept are kept too.  Without target texts all weights
    come from smoothing alone; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    ratio = log_ratio(bucket_counts(target, text_col), bucket_counts(docs, text_col))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = (
        importance_weights(docs.select(id_col, text_col), ratio, text_col)
        .select(id_col, "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("gumbel_score"))
        .checkpoint()
    )
    k = int(np.ceil(share * scored.count()))
    if k == 0:
        return scored.withColumn("kept", F.lit(False))
    return scored.withColumn("kept", F.col("gumbel_score") >= kth_largest(scored, "gumbel_score", k))
