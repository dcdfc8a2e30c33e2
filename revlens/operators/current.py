"""Current reviews: the latest delivered version of every review.

The review feed delivers some reviews more than once: exact repeats, and
later versions (same review_id, a later ``ingested_at``, edited stars or
text).  Rows equal in (review_id, ingested_at) are identical, so the row
with the greatest ``ingested_at`` per review_id is well defined.

``current_reviews`` is a keyed ``row_number() == 1``; Spark plans it with a
partial group limit before the shuffle, so each task already drops the
older versions it holds.  A review has only a handful of versions, so the
review_id key never skews.

``upsert_current`` maintains the current table on storage across batches, and
``merge_history`` one of all versions with the periods in which they were
current.  Both tables are partitioned by the month in which a review was
written, which its versions share.  A batch reads and rewrites only the months
it holds.  Both rules are order-free and idempotent, so batches may arrive in
any order and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revlens.functions.time import utc_day
from revlens.session import stored

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
    "text", "date", "ingested_at",
]


def latest_per_key(rows: DataFrame, key: str = "review_id", version: str = "ingested_at") -> DataFrame:
    """The row with the greatest ``version`` for every ``key``."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its latest delivered version, all columns kept."""
    return latest_per_key(reviews)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _merge_months(
    spark: SparkSession, table_path: str, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame], stored_columns: dict[str, str]
) -> DataFrame:
    """Replace the batch's months of the table by ``reduce`` of their stored and new rows.

    ``stored_columns`` names the table's column for a review column where they differ.
    """
    day = utc_day(F.col("date"))
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).alias("written_month")
    incoming = batch.select(*REVIEW_COLUMNS, month)
    # As literals, the months select the folders to read.
    months = [r[0] for r in incoming.select("written_month").distinct().collect()]
    table = _read_or_none(spark, table_path)
    if table is not None:
        columns = [F.col(stored_columns.get(c, c)).alias(c) for c in REVIEW_COLUMNS]
        incoming = table.where(F.col("written_month").isin(months)).select(*columns, "written_month").unionByName(incoming)
    # Computed before the folders it came from are overwritten.
    merged = stored(reduce(incoming))
    (
        merged.hint("rebalance", "written_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("written_month")
        .parquet(table_path)
    )
    return spark.read.schema(merged.schema).parquet(table_path).drop("written_month")


def upsert_current(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of review deliveries into the current-reviews table at ``table_path``.

    Returns the table as stored after the merge.
    """
    return _merge_months(spark, table_path, batch, latest_per_key, {})


def version_periods(deliveries: DataFrame) -> DataFrame:
    """Every version of every review, numbered, with the period in which it was current.

    ``valid_to`` is the arrival of the next version, null for the latest.
    Columns other than those of reviews are kept.
    """
    versions = Window.partitionBy("review_id").orderBy("ingested_at")
    others = [c for c in deliveries.columns if c not in ("review_id", "ingested_at")]
    kept = [c for c in others if c in REVIEW_COLUMNS]
    return deliveries.dropDuplicates(["review_id", "ingested_at"]).select(
        "review_id",
        F.row_number().over(versions).alias("version"),
        *kept,
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(versions).alias("valid_to"),
        *[c for c in others if c not in kept],
    )


def merge_history(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of review deliveries into the history table at ``table_path``.

    A version that arrives late takes its place between the others.  Returns
    the table as stored after the merge.
    """
    return _merge_months(spark, table_path, batch, version_periods, {"ingested_at": "valid_from"})
