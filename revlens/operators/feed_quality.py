"""Checks on the raw feeds: orphans, repeated deliveries, conflicting records, lateness.

These read every delivered row (not only current reviews).  Lookups of
ids in the dimension tables are joins against the distinct ids, which
Spark broadcasts when small and otherwise shuffles with adaptive skew
splitting, so a business holding a large share of reviews stays spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.time import hours_between, utc_month
from revlens.session import stored


def orphan_reviews(businesses: DataFrame, users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows pointing at an unknown business, no reviewer, or an unknown reviewer.

    ``(review_id, ingested_at, business_id, user_id, problem)`` with problem
    ``unknown_business``, ``missing_user`` or ``unknown_user``, the first
    that applies.  Repeated rows stay.
    """
    known_b = stored(businesses.select("business_id").distinct()).withColumn("__kb", F.lit(True))
    known_u = stored(users.select("user_id").distinct()).withColumn("__ku", F.lit(True))
    flagged = (
        reviews.select("review_id", "ingested_at", "business_id", "user_id")
        .join(known_b, "business_id", "left")
        .join(known_u, "user_id", "left")
    )
    problem = (
        F.when(F.col("__kb").isNull(), F.lit("unknown_business"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("__ku").isNull(), F.lit("unknown_user"))
    )
    return (
        flagged.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("review_id", "ingested_at", "business_id", "user_id", "problem")
    )


def review_delivery_audit(reviews: DataFrame) -> DataFrame:
    """Reviews delivered more than once: copies, versions, first/last arrival, stars changed."""
    return (
        reviews.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("ingested_at").alias("versions"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            F.min("stars").alias("__lo"),
            F.max("stars").alias("__hi"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "review_id", "deliveries", "versions", "first_ingested", "last_ingested",
            F.coalesce(F.col("__lo") != F.col("__hi"), F.lit(False)).alias("stars_changed"),
        )
    )


def business_id_conflicts(businesses: DataFrame) -> DataFrame:
    """Business ids carried by two or more distinct records (nulls equal to nulls).

    ``(business_id, row_count, records)``; ids whose rows are all identical
    copies give no row.
    """
    rows = businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("row_count"))
    records = businesses.dropDuplicates().groupBy("business_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    return rows.join(records.where(F.col("records") >= 2), "business_id").select(
        "business_id", "row_count", "records"
    )


def late_arrival_stats(reviews: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per UTC month of writing: deliveries, late ones (over ``late_hours``), share, worst delay."""
    deliveries = reviews.select("review_id", "ingested_at", "date").dropDuplicates(
        ["review_id", "ingested_at"]
    )
    delay = hours_between(F.col("ingested_at"), F.col("date"))
    return (
        deliveries.groupBy(utc_month(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(delay > late_hours, 1)).alias("late"),
            F.max(delay).alias("max_delay_hours"),
        )
        .select(
            "month", "deliveries", "late",
            (F.col("late") / F.col("deliveries")).alias("late_share"),
            "max_delay_hours",
        )
        .select("month", "deliveries", "late", "late_share", "max_delay_hours")
    )
