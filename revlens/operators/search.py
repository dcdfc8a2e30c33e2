"""A stored search index over texts, and ranked answers to search phrases.

The index has one row for each term of each document, in files by a hash of
the term, so a search reads only the files of its terms.  A common term's
rows may fill many files.  Documents score by the rarity of the terms they
share with the phrase, by how often they use them, and by their length (BM25).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ranking import top_k_per_group
from revlens.operators.text import terms

#: Folders that terms are spread over.
TERM_FOLDERS = 64


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(review_id, length, term, times)`` for the terms of each review, from ``(review_id, terms)``."""
    for batch in batches:
        ids, lists = batch.columns
        rows = pa.table({"row": pc.list_parent_indices(lists), "term": pc.list_flatten(lists)})
        counted = rows.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        row = counted["row"]
        found = {"review_id": ids.take(row), "length": pc.list_value_length(lists).take(row), "term": counted["term"], "times": counted["count_all"]}
        yield from pa.table(found).to_batches()


def build_index(current: DataFrame, path: str) -> None:
    """Write the index of all reviews with text to ``path``, which must be new."""
    spark = current.sparkSession
    lists = current.where(F.col("text").isNotNull()).select("review_id", terms(F.col("text")).alias("terms"))
    lists.agg(F.count("*").alias("documents"), F.avg(F.size("terms")).alias("mean_length")).write.parquet(f"{path}/documents")
    folder = F.pmod(F.xxhash64("term"), F.lit(TERM_FOLDERS)).cast("int")
    postings = lists.mapInArrow(count_terms, "review_id string, length int, term string, times long").withColumn("folder", folder)
    postings.hint("rebalance", "folder").write.partitionBy("folder").parquet(f"{path}/postings")
    stored_postings = spark.read.parquet(f"{path}/postings")
    stored_postings.groupBy("folder", "term").agg(F.count("*").alias("held")).write.partitionBy("folder").parquet(f"{path}/terms")


def search(spark: SparkSession, path: str, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """``(phrase, rank, review_id, score)``: the ``k`` best reviews for each phrase in the index at ``path``.

    Upper and lower case and the order of words make no difference.  Phrases
    without terms, or with terms that no review has, find nothing.
    """
    rows = [F.lit(p) for p in dict.fromkeys(phrases)]
    asked = spark.range(1).select(F.explode(F.array(*rows) if rows else F.array().cast("array<string>")).alias("phrase"))
    asked = asked.select("phrase", F.explode(F.array_distinct(terms(F.col("phrase")))).alias("term"))
    wanted = [r[0] for r in asked.select("term").distinct().collect()]  # the caller's own words
    in_folders = F.pmod(F.xxhash64("term"), F.lit(TERM_FOLDERS)).cast("int")
    folders = [r[0] for r in asked.select(in_folders).distinct().collect()]

    def read(table: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{table}").where(F.col("folder").isin(folders) & F.col("term").isin(wanted)).drop("folder")

    documents = spark.read.parquet(f"{path}/documents")
    n, held = F.col("documents"), F.col("held")
    weights = read("terms").crossJoin(F.broadcast(documents)).select("term", "mean_length", F.log(1 + (n - held + 0.5) / (held + 0.5)).alias("weight"))
    times = F.col("times")
    part = F.col("weight") * 2.2 * times / (times + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    # At most one row per word of the phrases on either side.
    matched = read("postings").join(F.broadcast(weights), "term").join(F.broadcast(asked), "term")
    # Summed in the order of terms, so that equal documents score alike to the last bit.
    parts = F.array_sort(F.collect_list(F.struct("term", part.alias("part"))))
    total = F.aggregate(parts, F.lit(0.0), lambda s, x: s + x["part"])
    scored = matched.groupBy("phrase", "review_id").agg(F.round(total, 6).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.desc("score"), F.asc("review_id")], k, "review_id")
    return best.select("phrase", "rank", "review_id", "score")
