"""Per-business analytics recomputed from current reviews.

Inputs are the current reviews of ``revlens.operators.current`` (one row
per review_id) and, where named, the ``businesses`` table.  A single
business may hold a large share of all reviews, so every operator
aggregates per business with map-side combining before any join or
window: windows run over per-(business, day) or per-(business, user)
aggregates, and per-group top-k lists are pre-ranked in salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ranking import top_k_per_group
from revlens.functions.time import utc_day, utc_month


def business_review_stats(current: DataFrame) -> DataFrame:
    """``(business_id, reviews, rated, mean_stars, first_date, last_date)`` per business."""
    return current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.avg("stars").alias("mean_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _stored_counts(businesses: DataFrame) -> DataFrame:
    return businesses.groupBy("business_id").agg(F.max("review_count").alias("stored_count"))


def business_count_reconcile(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Stored versus actual review counts for every distinct business_id.

    ``(business_id, stored_count, actual_count, difference)``: the largest
    non-null stored count, the number of current reviews (0 if none), and
    stored minus actual (null when nothing is stored).
    """
    actual = current.groupBy("business_id").agg(F.count(F.lit(1)).alias("actual_count"))
    joined = _stored_counts(businesses).join(actual, "business_id", "left")
    actual_count = F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "business_id",
        "stored_count",
        actual_count.alias("actual_count"),
        (F.col("stored_count") - actual_count).alias("difference"),
    )


def businesses_without_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(business_id, review_count)`` of businesses no review row references."""
    referenced = reviews.select("business_id").distinct()
    return _stored_counts(businesses).join(referenced, "business_id", "left_anti").select(
        "business_id", F.col("stored_count").alias("review_count")
    )


def business_monthly_ratings(current: DataFrame) -> DataFrame:
    """``(business_id, month, reviews, mean_stars)``; month is the first day of the UTC month."""
    return current.groupBy("business_id", utc_month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")
    )


def business_rolling_rating(current: DataFrame, days: int = 90) -> DataFrame:
    """Trailing ``days``-day review count and mean stars per business, for each review day.

    Reviews are first reduced to one row per (business, UTC day); the
    trailing window then runs over at most one row per calendar day.
    """
    daily = current.groupBy("business_id", utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stars").alias("s"),
        F.count("stars").alias("rated"),
    )
    w = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    rated = F.sum("rated").over(w)
    return daily.select(
        "business_id",
        "day",
        F.sum("n").over(w).alias("reviews_90d"),
        F.when(rated > 0, F.sum("s").over(w) / rated).alias("mean_stars_90d"),
    )


def business_star_histogram(current: DataFrame) -> DataFrame:
    """``(business_id, stars_1..stars_5, unrated)``: current reviews per star value."""
    s = F.col("stars")
    counts = [F.count(F.when(s == float(v), 1)).alias(f"stars_{v}") for v in range(1, 6)]
    return current.groupBy("business_id").agg(*counts, F.count(F.when(s.isNull(), 1)).alias("unrated"))


def review_votes_by_business(current: DataFrame) -> DataFrame:
    """Summed votes per business and its most useful review (ties: smallest id)."""
    best = F.min(F.struct((-F.col("useful")).alias("neg_useful"), F.col("review_id")))
    return current.groupBy("business_id").agg(
        F.sum("useful").alias("useful"),
        F.sum("funny").alias("funny"),
        F.sum("cool").alias("cool"),
        best["review_id"].alias("top_review_id"),
    )


def top_reviewers_per_business(current: DataFrame, k: int = 3) -> DataFrame:
    """``(business_id, rank, user_id, reviews)``: the ``k`` most active reviewers per business."""
    counts = (
        current.where(F.col("user_id").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    order = [F.col("reviews").desc(), F.col("user_id").asc()]
    ranked = top_k_per_group(counts, ["business_id"], order, k, salt_col="user_id")
    return ranked.select("business_id", F.col("rank").cast("int"), "user_id", "reviews")


def business_bayesian_rating(current: DataFrame, c: float = 10.0) -> DataFrame:
    """``(business_id, rated, mean_stars, score)``: ratings shrunk toward the overall mean.

    ``score = (c * m + s) / (c + n)`` for a business with n rated reviews
    summing to s, m being the mean of all rated current reviews.
    """
    rated = current.where(F.col("stars").isNotNull())
    per = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rated"), F.sum("stars").alias("s")
    )
    # The overall mean is one number: a single-row aggregate read on the driver.
    m = rated.agg(F.avg("stars")).first()[0]
    m_col = F.lit(m).cast("double")
    return per.select(
        "business_id",
        "rated",
        (F.col("s") / F.col("rated")).alias("mean_stars"),
        ((F.lit(c) * m_col + F.col("s")) / (F.lit(c) + F.col("rated"))).alias("score"),
    )


def city_top_businesses(businesses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best businesses per city by stored stars, then review count.

    Exact repeat rows count once; rows with null stars are left out.  Ties
    go to the smaller business_id, then the smaller name.
    """
    rows = businesses.where(F.col("stars").isNotNull()).dropDuplicates()
    order = [
        F.col("stars").desc(),
        F.col("review_count").desc_nulls_last(),
        F.col("business_id").asc(),
        F.col("name").asc_nulls_last(),
    ]
    ranked = top_k_per_group(rows, ["city"], order, k, salt_col="business_id")
    return ranked.select(
        "city", F.col("rank").cast("int"), "business_id", "name", "stars", "review_count"
    )


def business_categories(businesses: DataFrame) -> DataFrame:
    """``(business_id, category)``: distinct trimmed, non-empty categories of each business_id."""
    return (
        businesses.select(
            "business_id", F.explode(F.split(F.col("categories"), ",")).alias("category")
        )
        .select("business_id", F.trim(F.col("category")).alias("category"))
        .where(F.col("category") != "")
        .distinct()
    )


def category_review_stats(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """``(category, businesses, reviews, mean_stars)`` per business category."""
    per_business = current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("rated")
    )
    joined = business_categories(businesses).join(per_business, "business_id", "left")
    rated = F.sum("rated")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.when(rated > 0, F.sum("s") / rated).alias("mean_stars"),
    )


def heavy_hitter_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """``(business_id, rows_est)``: businesses receiving at least ``share`` of all rows.

    Counts are exact (a keyed count with map-side combining), which is
    within any error allowance; the total is one driver-side number.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("rows_est"))
    total = reviews.count()
    return counts.where(F.col("rows_est") >= F.lit(share * total))


def business_stars_reconcile(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Stored star rating versus the mean stars of current reviews, per distinct business_id.

    ``(business_id, stored_stars, actual_mean, actual_half_stars, matches)``:
    the largest non-null stored rating, the mean of non-null review stars
    (null if none), that mean rounded to the nearest half star (halves
    round up), and whether it equals the stored rating (null when either
    side is unknown).
    """
    stored = businesses.groupBy("business_id").agg(F.max("stars").alias("stored_stars"))
    actual = current.groupBy("business_id").agg(F.avg("stars").alias("actual_mean"))
    half = F.floor(F.col("actual_mean") * 2 + 0.5) / 2
    return stored.join(actual, "business_id", "left").select(
        "business_id",
        "stored_stars",
        "actual_mean",
        half.alias("actual_half_stars"),
        (F.col("stored_stars") == half).alias("matches"),
    )


def category_monthly_reviews(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """``(category, month, reviews, mean_stars)``: review volume per category and UTC month.

    Reviews are first reduced per (business, month), then spread over the
    business's distinct categories, so no category gathers raw reviews.
    """
    per_month = current.groupBy("business_id", utc_month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("rated")
    )
    joined = business_categories(businesses).join(per_month, "business_id")
    rated = F.sum("rated")
    return joined.groupBy("category", "month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.when(rated > 0, F.sum("s") / rated).alias("mean_stars"),
    )
