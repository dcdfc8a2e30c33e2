"""Prepare a text corpus for training: five stages, each written before the next one reads it.

1. Texts in no language go; the others get the name of theirs where it is missing.
2. Of each group of near duplicates, one text stays.
3. Texts that hold benchmark items go.
4. Credentials are blacked out; the texts stay.
5. Sources are mixed to their target weights; a text taken twice stands twice.

Every stage is a function ``(spark, docs, folder) -> DataFrame`` over all the
documents that the stage before kept.  Ids may be missing or repeated: rows are
told apart by id and text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import credentials, decontamination, language_id, near_duplicates, source_mixing
from revlens.session import scratch_path, stored
from revlens.sources.tables import read_table


ROW = "__row"


def _with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Add a key that only rows with the same values in ``columns`` share."""
    return docs.withColumn(ROW, F.xxhash64(*columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Drop texts in no language, or in none of the ``wanted`` ones; name the language where ``lang`` is missing.

    Profiles come from the documents' own language column.  Where no document
    names its language there is nothing to compare with: every text that holds
    a letter stays, unnamed.
    """
    profiles = stored(language_id.language_profiles(docs))
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    said = language_id.identify(docs, profiles).where(F.col("lang_pred") != language_id.UNKNOWN)
    if wanted is not None:
        said = said.where(F.col("lang_pred").isin(*wanted))
    return said.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of repeated rows one stays."""
    rows = _with_key(docs, "doc_id", "text")
    groups = near_duplicates.near_duplicates(rows, id_col=ROW).select(ROW, "component_id").distinct()
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = rows.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min_by(ROW, by_id).alias(ROW))
    return rows.dropDuplicates([ROW]).join(first, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _with_key(docs, "doc_id", "text")
    leaks = decontamination.contained_items(rows, read_table(spark, folder, "benchmark"), doc_id=ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def black_out_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a placeholder and count the characters anew."""
    clean = credentials.redact(docs)
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Emit each document as often as the mix takes it, numbered by ``copy``."""
    rows = _with_key(docs, *docs.columns)
    times = source_mixing.mix_copies(rows, id_col=ROW).where("copies > 0").groupBy(ROW).agg(F.sum("copies").cast("int").alias("__copies"))
    # Equal rows become one, which stands for all their copies.
    once = rows.dropDuplicates([ROW]).join(times, ROW)
    return once.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("credential scan", black_out_credentials),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; their results go to the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
