"""Review tables for downstream use: the enriched fact table and the monthly export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.time import utc_month_number, utc_year
from revlens.session import stored


def reviews_enriched(businesses: DataFrame, users: DataFrame, current: DataFrame) -> DataFrame:
    """Current reviews with the business's name and city and the reviewer's name.

    An id with several dimension rows takes, per column, the smallest
    non-null value.  The dimensions are reduced to one row per id before
    the (left) joins, so the joins never multiply reviews.
    """
    b = businesses.groupBy("business_id").agg(
        F.min("name").alias("business_name"), F.min("city").alias("city")
    )
    u = users.groupBy("user_id").agg(F.min("name").alias("reviewer_name"))
    return (
        current.select("review_id", "business_id", "user_id", "stars", "date")
        .join(stored(b), "business_id", "left")
        .join(stored(u), "user_id", "left")
        .select(
            "review_id", "business_id", "business_name", "city", "user_id",
            "reviewer_name", "stars", "date",
        )
    )


def with_year_month(current: DataFrame) -> DataFrame:
    """Current reviews plus ``year`` and ``month`` (1-12) of the UTC date written."""
    return current.withColumn("year", utc_year(F.col("date"))).withColumn(
        "month", utc_month_number(F.col("date"))
    )


def export_by_month(spark: SparkSession, current: DataFrame, out_dir: str) -> DataFrame:
    """Write current reviews to ``out_dir`` partitioned by year and month.

    Only the (year, month) partitions present in the input are replaced
    (dynamic partition overwrite); other months stay untouched, and a rerun
    with the same input leaves the folder unchanged.  Returns the folder's
    contents read back.  Rows are rebalanced by month first, which writes few
    files per month and splits a busy month over several tasks.
    """
    (
        with_year_month(current)
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(out_dir)
    )
    return spark.read.parquet(out_dir)
