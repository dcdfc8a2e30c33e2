"""The corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    credentials,
    decontamination,
    importance,
    language_id,
    near_duplicates,
    source_mixing,
    target_sampling,
    token_alignment,
    top_k_search,
    toxicity,
    word_model,
    word_pieces,
)
from revlens.llm.columns import in_fold, labelled_texts
from revlens.sources.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k_search.exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled as good.

    The sample is as large a share of all documents as good ones have among
    the labels, and all of them where nothing is labelled.  The target model
    learns from all good documents; all documents are scored.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    share = labels.agg(F.coalesce(F.avg(F.col("quality").cast("double")), F.lit(1.0))).first()[0]
    target = labelled_texts(docs, labels.where("quality = 1"), "doc_id", "text", "quality")
    return importance.resample(docs, target, share)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; labels of a third of them are never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model, weights = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    mixed = source_mixing.mix_copies(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    profiles = language_id.language_profiles(docs.where(~held_out))
    said = language_id.identify(docs.select("doc_id", "text"), profiles)
    return said.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is never learned from."""
    held_out = in_fold("doc_id", 7, 2)
    docs = read_table(spark, folder, "documents").withColumn("training", ~held_out)
    scored = word_model.score_texts(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the credentials in every document."""
    docs = read_table(spark, folder, "documents")
    found = credentials.find_credentials(docs).withColumnRenamed("doc_id", "found_id")
    rows = docs.select("doc_id", credentials.text_key("text").alias("key"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("text_key")), "left")

    def those(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind_name"].isin(*kinds))

    def text(spans: Column) -> Column:
        return F.when(F.col("spans").isNull(), "").otherwise(credentials.described(spans))

    counts = [F.when(F.col("spans").isNull(), 0).otherwise(F.size(those(k))).cast("long").alias(f"n_{k}") for k in credentials.STRONG]
    strong = text(those(*credentials.STRONG))
    return joined.select("doc_id", *counts, F.sha2(strong, 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for the likeness of their words to the benchmark's; the others are unranked."""
    return target_sampling.sample_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_word_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens, and of the text that they decode to.

    The vocabulary file lies in ``tokenizer_dir``, by default that of the
    environment variable ``TOKENIZER_DIR``.
    """
    file = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    encoded = word_pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
    return word_pieces.decode(encoded, file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their pairs are in all of them.

    The vocabulary files are found as for ``document_word_pieces``.
    """
    files = [_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
