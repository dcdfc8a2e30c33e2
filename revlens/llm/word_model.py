"""Score texts by a context-tree byte model, beside a smoothed word-frequency model.

The word model needs the training count of every word of every text.  Words
above a fixed share of the corpus are few whatever its size (a share of one in
n leaves at most n of them) and are counted where the text is read; each text's
other words are joined with the table of counts, so no task holds the
vocabulary and no frequent word is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import context_tree
from revlens.llm.counting import running_counts
from revlens.llm.shingles import blocks, word_hashes
from revlens.session import checkpoint_root

#: Words that make up at least one in this many tokens are sent to every task.
FREQUENT = 500_000
SCHEMA = "key long, word long, n long, sums struct<n_tokens:long,n_known:long,base:double,score:double,bytes:long>"


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)``: occurrences of every word, by its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_of_words = (word_hashes(block)[0] for b in batches for _, block in blocks(b.column(0).to_pylist()))
        for words, n in running_counts(np.unique(w, return_counts=True) for w in blocks_of_words):
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    return texts.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_col: str = "training") -> DataFrame:
    """Score every text under models of the rows whose ``training_col`` is true.

    Returns ``(<id_col>, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``.  A text's tokens are its words and one end mark; the base
    score sums ``log10((c + 1) / (N + V + 1))`` over them, with the token's
    count, all tokens and the distinct tokens of the training texts.  ``score``
    is the byte model's log10 probability of the same tokens, ``bits_per_byte``
    its code length.

    Null texts count as empty: one end mark.  Rows with equal id and text give
    one row.  Without training rows both models are uniform; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(training_col), F.lit(False)).alias("training")
    )
    training = rows.where("training")
    counts = word_counts(training, "text").checkpoint()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total = words + ends
    floor = float(np.log10(total + distinct + (ends > 0) + 1))
    frequent = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    order = np.argsort(frequent.column("word").to_numpy())
    known = tuple(frequent.column(c).to_numpy()[order] for c in ("word", "n"))
    sent = spark.sparkContext.broadcast(known)
    runs = context_tree.count_runs(rows, "text", "training")
    tables = context_tree.probability_tables(context_tree.byte_probabilities(runs))

    def scorer(table, with_words: bool):
        """Per text a row of sums, and one row for each of its less frequent words."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common, n = sent.value
            weights = np.log10(n + 1.0)
            for batch in batches:
                texts = batch.column(1).to_pylist()
                keys = batch.column(0).to_numpy()
                logs = context_tree.text_log10(table.value, texts)
                for at, block in blocks(texts):
                    here = keys[at : at + len(block)]
                    made = {"key": [here], "word": [here], "n": [np.zeros(len(here), np.int64)]}
                    sums = np.zeros((4, len(here)))
                    if with_words:
                        found, begins = word_hashes(block)
                        found = found.view(np.int64)
                        owner = np.repeat(np.arange(len(here)), np.diff(begins))
                        place = np.minimum(np.searchsorted(common, found), max(0, len(common) - 1))
                        hit = common[place] == found if len(common) else np.zeros(len(found), bool)
                        sums[0] = np.diff(begins) + 1
                        sums[1] = np.bincount(owner[hit], minlength=len(here)) + (ends > 0)
                        sums[2] = np.log10(ends + 1.0) - floor * sums[0]
                        if hit.any():
                            sums[2] += np.bincount(owner[hit], weights[place[hit]], len(here))
                        sums[3] = [len(context_tree.canonical(t)) for t in block]
                        made["key"].append(here[owner[~hit]])
                        made["word"].append(found[~hit])
                        made["n"].append(np.ones(int((~hit).sum()), np.int64))
                    columns = {k: np.concatenate(v) for k, v in made.items()}
                    rest = len(columns["key"]) - len(here)
                    parts = [sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], logs[at : at + len(here)], sums[3].astype(np.int64)]
                    names = ["n_tokens", "n_known", "base", "score", "bytes"]
                    given = pa.StructArray.from_arrays([pa.array(x) for x in parts], names=names)
                    columns["sums"] = pa.concat_arrays([given, pa.nulls(rest, given.type)])
                    yield pa.RecordBatch.from_pydict(columns)

        return score

    keyed = rows.select(F.xxhash64("id", F.coalesce("text", F.lit(""))).alias("key"), "text")
    parts = None
    for i, table in enumerate(tables):
        made = keyed.mapInArrow(scorer(spark.sparkContext.broadcast(table), i == 0), SCHEMA)
        parts = made if parts is None else parts.unionByName(made)
    joined = parts.join(counts.select("word", F.col("n").alias("c")), "word", "left")
    c = F.coalesce(F.col("c"), F.lit(0))
    sums = joined.groupBy("key").agg(
        F.sum(F.coalesce(F.col("sums.n_tokens"), F.lit(0))).alias("n_tokens"),
        F.sum(F.coalesce(F.col("sums.n_known"), F.lit(0)) + F.when(c > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce(F.col("sums.base"), F.lit(0.0)) + F.col("n") * F.log10(c + 1.0)).alias("base"),
        F.sum(F.coalesce(F.col("sums.score"), F.lit(0.0))).alias("score"),
        F.sum(F.coalesce(F.col("sums.bytes"), F.lit(0))).alias("bytes"),
    )
    ids = rows.groupBy(F.xxhash64("id", F.coalesce("text", F.lit(""))).alias("key")).agg(F.first("id").alias("id"), F.count("*").alias("same"))
    return ids.join(sums, "key").select(
        F.col("id").alias(id_col),
        (F.col("n_tokens") / F.col("same")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("same")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("same")).alias("base_score"),
        (F.col("score") / F.col("same")).alias("score"),
        (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
