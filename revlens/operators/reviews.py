"""The five review questions, through the DataFrame API.

The inputs are the three review tables: ``businesses`` (business_id, name,
stars, review_count), ``users`` (user_id, name, review_count) and
``reviews`` (review_id, user_id, business_id, stars).  Extra columns are
ignored.  Stored ``review_count`` values are used as they are, never
recomputed from reviews.

Joins follow inner-join semantics exactly: repeated rows on either side
multiply, and null ids match nothing.  The plans aggregate the large review
table *before* joining the dimensions: counts and sums per business or per
user are computed with map-side combining, and the dimension rows are then
joined to one row per key.  Multiplicities of repeated dimension rows are
carried as counts, so the results equal those of join-then-group, while a
business holding a tenth of all reviews never becomes one hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import stored


def total_reviews(businesses: DataFrame) -> DataFrame:
    """One row ``(total_reviews)``: the sum of stored review counts, nulls skipped."""
    return businesses.agg(F.sum("review_count").cast("bigint").alias("total_reviews"))


def top_businesses(
    businesses: DataFrame,
    stars: float = 5.0,
    threshold: int = 1000,
    inclusive: bool = True,
) -> DataFrame:
    """``(name, stars, review_count)`` of every row with the given stars and enough reviews.

    ``inclusive=True`` keeps ``review_count >= threshold``; ``False`` keeps
    ``review_count > threshold``.  Repeated rows stay; nulls never qualify.
    """
    count = F.col("review_count")
    enough = count >= threshold if inclusive else count > threshold
    return businesses.where((F.col("stars") == stars) & enough).select(
        "name", "stars", "review_count"
    )


def influencers(users: DataFrame, more_than: int = 1000) -> DataFrame:
    """``(user_id)`` of every user row whose stored review count exceeds ``more_than``."""
    return users.where(F.col("review_count") > more_than).select("user_id")


def _influencer_reviews_per_business(reviews: DataFrame, influencer_ids: DataFrame) -> DataFrame:
    """``(business_id, n)``: non-null review ids joined to influencer rows, per business.

    Influencer rows are first counted per user_id, so a repeated influencer
    row multiplies its reviews exactly as a join would.
    """
    weights = influencer_ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("__w"))
    return (
        reviews.select("business_id", "user_id", "review_id")
        .join(stored(weights), "user_id")
        .groupBy("business_id")
        .agg(F.sum(F.when(F.col("review_id").isNotNull(), F.col("__w")).otherwise(0)).alias("n"))
    )


def _business_names(businesses: DataFrame) -> DataFrame:
    """``(business_id, name, __m)``: distinct id/name pairs with their row counts."""
    return businesses.groupBy("business_id", "name").agg(F.count(F.lit(1)).alias("__m"))


def influencer_reviews_per_business(
    businesses: DataFrame, reviews: DataFrame, influencer_ids: DataFrame
) -> DataFrame:
    """``(business_id, name, influencer_reviews)`` for every group with a joined row.

    The count behind the famous-business questions: reviews joined to the
    business rows and to the influencer rows, counted per (business_id,
    name) over non-null review ids.
    """
    per_business = _influencer_reviews_per_business(reviews, influencer_ids)
    return _business_names(businesses).join(per_business, "business_id").select(
        "business_id", "name", (F.col("n") * F.col("__m")).cast("bigint").alias("influencer_reviews")
    )


def famous_businesses(
    businesses: DataFrame,
    reviews: DataFrame,
    influencer_ids: DataFrame,
    more_than: int = 5,
    per: str = "business",
) -> DataFrame:
    """``(name)`` of businesses with more than ``more_than`` influencer reviews.

    ``per="business"`` tests each (business_id, name) group alone, so a name
    may repeat.  ``per="name"`` pools every business sharing a name (a null
    name is one group).  Reviews are counted, not distinct influencers.
    """
    groups = influencer_reviews_per_business(businesses, reviews, influencer_ids)
    if per == "business":
        return groups.where(F.col("influencer_reviews") > more_than).select("name")
    if per == "name":
        return (
            groups.groupBy("name")
            .agg(F.sum("influencer_reviews").alias("n"))
            .where(F.col("n") > more_than)
            .select("name")
        )
    raise ValueError("per must be 'business' or 'name'")


def famous_businesses_by_users(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame,
    review_count_over: int = 1000, more_than: int = 5,
) -> DataFrame:
    """``(business_id, name, influencer_count)``: businesses with over ``more_than`` distinct influencers.

    Influencers are the distinct user_ids of users with a stored count over
    ``review_count_over``; a business counts each influencer once however
    many reviews they wrote.  ``name`` is one of the business's non-null names.
    """
    ids = users.where(F.col("review_count") > review_count_over).select("user_id").distinct()
    pairs = reviews.select("business_id", "user_id").join(stored(ids), "user_id").distinct()
    counted = (
        pairs.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("influencer_count"))
        .where(F.col("influencer_count") > more_than)
    )
    names = businesses.groupBy("business_id").agg(F.min("name").alias("name"))
    return names.join(counted, "business_id").select("business_id", "name", "influencer_count")


def user_avg_stars_by_id(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, name, avg_stars)`` per (user_id, name) group of the reviews-users join.

    Repeated user rows multiply the join but not the mean, so the mean is
    taken per user_id first and joined to the distinct (user_id, name)
    pairs.  Users without reviews and reviews without a user disappear; a
    group whose stars are all null has a null mean.
    """
    pairs = users.select("user_id", "name").distinct()
    means = reviews.groupBy("user_id").agg(F.avg("stars").alias("avg_stars"))
    return pairs.join(means, "user_id").select("user_id", "name", "avg_stars")


def user_avg_order() -> list:
    """avg_stars descending (nulls last), then name, then user_id ascending."""
    return [
        F.col("avg_stars").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
    ]


def user_avg_stars(reviews: DataFrame, users: DataFrame, limit: int | None = None) -> DataFrame:
    """``(name, avg_stars)`` per reviewer, most generous first.

    Ordered by avg_stars descending (nulls last), then name, then user_id.
    ``limit`` keeps the first rows of that order (a top-k, not a sample).
    """
    ordered = user_avg_stars_by_id(reviews, users).orderBy(*user_avg_order())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("name", "avg_stars")
