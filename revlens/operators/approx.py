"""Sketch-based estimates: distinct reviewers and review-length quantiles.

Both are mergeable sketches built per task and merged per key, so a
business with a large share of reviews costs one small sketch per task
rather than a group of all its rows.  Distinct counts use the Apache
DataSketches HLL sketch, which keeps exact hash coupons while a set is
small (so small counts come out exact) and switches to HyperLogLog
registers as it grows; repeated rows never change it.  Quantiles use the
Greenwald-Khanna summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_reviewers_approx(reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(business_id, reviewers_est)``: estimated distinct reviewers per business.

    ``lg_config_k`` sets the sketch size: 2^k registers, a relative
    standard error near ``1.04 / sqrt(2^k)`` (0.8% at the default 14).
    """
    sketch = F.hll_sketch_agg(F.col("user_id"), lg_config_k)
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("reviewers_est"))
    )


def review_length_quantiles_approx(current: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``(business_id, reviews, p50, p90, p99)``: review text length quantiles per business.

    Length is code points of the stored text.  Rank error is at most
    ``1/accuracy`` of each business's count (0.1% by default, well inside a
    1% allowance, with sketches ten times smaller than Spark's default), and
    every returned value is a length that occurs for that business.
    """
    length = F.length("text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("text").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("__q"))
        .select(
            "business_id",
            "reviews",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )
