"""The five review questions, through Spark SQL.

Same signatures and results as ``revlens.operators.reviews``; each is one
``spark.sql`` statement over DataFrame arguments (``{businesses}`` etc.)
with named parameters, so nothing is registered in the catalog and every
call is independent of the others.  The statements aggregate reviews
before joining the dimension tables, as the DataFrame versions do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import stored

# Sum of stored review counts over all business rows; null when none is known.
TOTAL_REVIEWS = "SELECT CAST(sum(review_count) AS BIGINT) AS total_reviews FROM {businesses}"

# Business rows with the given stars and at least / more than the threshold.
TOP_BUSINESSES_AT_LEAST = """
SELECT name, stars, review_count FROM {businesses}
WHERE stars = :stars AND review_count >= :threshold
"""
TOP_BUSINESSES_OVER = """
SELECT name, stars, review_count FROM {businesses}
WHERE stars = :stars AND review_count > :threshold
"""

# User rows whose stored review count exceeds the limit.
INFLUENCERS = "SELECT user_id FROM {users} WHERE review_count > :more_than"

# Influencer reviews per business: influencer rows weigh their user's reviews.
INFLUENCER_WEIGHTS = "SELECT user_id, count(*) AS w FROM {influencers} GROUP BY user_id"
_INFLUENCER_REVIEWS = """
WITH per_business AS (
  SELECT r.business_id, sum(CASE WHEN r.review_id IS NOT NULL THEN w.w ELSE 0 END) AS n
  FROM {reviews} r JOIN {weights} w ON r.user_id = w.user_id
  GROUP BY r.business_id
),
names AS (
  SELECT business_id, name, count(*) AS m FROM {businesses} GROUP BY business_id, name
)
"""

# Names with more than the limit of influencer reviews, pooling namesakes.
FAMOUS_BUSINESS_NAMES = _INFLUENCER_REVIEWS + """
SELECT names.name FROM names JOIN per_business p ON names.business_id = p.business_id
GROUP BY names.name
HAVING sum(p.n * names.m) > :more_than
"""

# Names of single businesses with more than the limit of influencer reviews.
FAMOUS_BUSINESSES = _INFLUENCER_REVIEWS + """
SELECT names.name FROM names JOIN per_business p ON names.business_id = p.business_id
WHERE p.n * names.m > :more_than
"""

# Mean stars per (user_id, name), most generous first, namesakes apart.
USER_AVG_STARS = """
WITH means AS (
  SELECT user_id, avg(stars) AS avg_stars FROM {reviews} GROUP BY user_id
),
pairs AS (
  SELECT DISTINCT user_id, name FROM {users}
)
SELECT name, avg_stars FROM pairs JOIN means ON pairs.user_id = means.user_id
ORDER BY avg_stars DESC NULLS LAST, name ASC NULLS LAST, pairs.user_id ASC NULLS LAST
"""


def total_reviews(businesses: DataFrame) -> DataFrame:
    return businesses.sparkSession.sql(TOTAL_REVIEWS, businesses=businesses)


def top_businesses(
    businesses: DataFrame, stars: float = 5.0, threshold: int = 1000, inclusive: bool = True
) -> DataFrame:
    text = TOP_BUSINESSES_AT_LEAST if inclusive else TOP_BUSINESSES_OVER
    return businesses.sparkSession.sql(
        text, args={"stars": float(stars), "threshold": int(threshold)}, businesses=businesses
    )


def influencers(users: DataFrame, more_than: int = 1000) -> DataFrame:
    return users.sparkSession.sql(INFLUENCERS, args={"more_than": int(more_than)}, users=users)


def famous_businesses(
    businesses: DataFrame,
    reviews: DataFrame,
    influencer_ids: DataFrame,
    more_than: int = 5,
    per: str = "business",
) -> DataFrame:
    if per not in ("business", "name"):
        raise ValueError("per must be 'business' or 'name'")
    text = FAMOUS_BUSINESSES if per == "business" else FAMOUS_BUSINESS_NAMES
    spark = businesses.sparkSession
    return spark.sql(
        text,
        args={"more_than": int(more_than)},
        businesses=businesses,
        reviews=reviews,
        weights=stored(spark.sql(INFLUENCER_WEIGHTS, influencers=influencer_ids)),
    )


def user_avg_stars(reviews: DataFrame, users: DataFrame, limit: int | None = None) -> DataFrame:
    text = USER_AVG_STARS if limit is None else USER_AVG_STARS + "\nLIMIT :k"
    args = {} if limit is None else {"k": int(limit)}
    return reviews.sparkSession.sql(text, args=args, reviews=reviews, users=users)
