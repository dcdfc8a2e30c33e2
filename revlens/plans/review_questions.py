"""Review-question jobs: each reads the review tables of a data folder.

The tables are ``businesses``, ``reviewers`` (the users) and ``reviews``.
Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_sql`` variants answer the same question through Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.ranking import dense_rank_desc
from revlens.operators import reviews as q
from revlens.operators import reviews_sql as qs
from revlens.session import scratch_path
from revlens.sources.tables import read_table

INFLUENCER_REVIEW_COUNT = 1000
FAMOUS_MORE_THAN = 5


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.total_reviews(_t(spark, data_dir, "businesses"))


def total_reviews_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.total_reviews(_t(spark, data_dir, "businesses"))


def top_businesses_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star businesses with at least 1000 stored reviews (SQL)."""
    return qs.top_businesses(_t(spark, data_dir, "businesses"), 5.0, 1000, inclusive=True)


def top_businesses_at_least_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_businesses(_t(spark, data_dir, "businesses"), 5.0, 1000, inclusive=True)


def top_businesses_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star businesses with more than 1000 stored reviews (DataFrame)."""
    return q.top_businesses(_t(spark, data_dir, "businesses"), 5.0, 1000, inclusive=False)


def top_businesses_over_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.top_businesses(_t(spark, data_dir, "businesses"), 5.0, 1000, inclusive=False)


def influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.influencers(_t(spark, data_dir, "reviewers"), INFLUENCER_REVIEW_COUNT)


def influencers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.influencers(_t(spark, data_dir, "reviewers"), INFLUENCER_REVIEW_COUNT)


def _famous(spark: SparkSession, data_dir: str, per: str, api) -> DataFrame:
    users = _t(spark, data_dir, "reviewers")
    return api.famous_businesses(
        _t(spark, data_dir, "businesses"),
        _t(spark, data_dir, "reviews"),
        api.influencers(users, INFLUENCER_REVIEW_COUNT),
        FAMOUS_MORE_THAN,
        per=per,
    )


def famous_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with over five influencer reviews, namesakes pooled (SQL)."""
    return _famous(spark, data_dir, "name", qs)


def famous_business_names_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return _famous(spark, data_dir, "name", q)


def famous_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of single businesses with over five influencer reviews (DataFrame)."""
    return _famous(spark, data_dir, "business", q)


def famous_businesses_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _famous(spark, data_dir, "business", qs)


def famous_businesses_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.famous_businesses_by_users(
        _t(spark, data_dir, "businesses"),
        _t(spark, data_dir, "reviews"),
        _t(spark, data_dir, "reviewers"),
        INFLUENCER_REVIEW_COUNT,
        FAMOUS_MORE_THAN,
    )


def influencer_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.influencer_reviews_per_business(
        _t(spark, data_dir, "businesses"),
        _t(spark, data_dir, "reviews"),
        q.influencers(_t(spark, data_dir, "reviewers"), INFLUENCER_REVIEW_COUNT),
    )


def user_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.user_avg_stars(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "reviewers"))


def user_avg_stars_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.user_avg_stars(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "reviewers"))


def user_avg_stars_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return q.user_avg_stars(
        _t(spark, data_dir, "reviews"), _t(spark, data_dir, "reviewers"), limit=k
    )


def user_avg_stars_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per (user_id, name) with a dense rank of the mean, descending."""
    means = q.user_avg_stars_by_id(_t(spark, data_dir, "reviews"), _t(spark, data_dir, "reviewers"))
    return dense_rank_desc(means, "avg_stars", "rank").select("user_id", "name", "avg_stars", "rank")


def review_questions(
    businesses: DataFrame, users: DataFrame, reviews: DataFrame, out_dir: str
) -> DataFrame:
    """The review job end to end: five questions, each through SQL and DataFrames.

    Each answer is written to ``out_dir/<question>_<api>``.  Returns one
    row per answer: ``(question, api, rows)``, the number of rows it holds.
    """
    spark = businesses.sparkSession
    answers = {}
    for api_name, api in (("sql", qs), ("df", q)):
        infl = api.influencers(users, INFLUENCER_REVIEW_COUNT)
        answers[("total_reviews", api_name)] = api.total_reviews(businesses)
        answers[("top_businesses", api_name)] = api.top_businesses(
            businesses, 5.0, 1000, inclusive=(api_name == "sql")
        )
        answers[("influencers", api_name)] = infl
        answers[("famous_businesses", api_name)] = api.famous_businesses(
            businesses, reviews, infl, FAMOUS_MORE_THAN, per="name" if api_name == "sql" else "business"
        )
        answers[("user_avg_stars", api_name)] = api.user_avg_stars(reviews, users)
    counts = []
    for (question, api_name), df in answers.items():
        path = f"{out_dir}/{question}_{api_name}"
        df.write.parquet(path)
        counts.append((question, api_name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "question string, api string, rows long")


def review_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_questions(
        _t(spark, data_dir, "businesses"),
        _t(spark, data_dir, "reviewers"),
        _t(spark, data_dir, "reviews"),
        scratch_path(spark, "review-questions"),
    )


# Reference SQL (DuckDB) over the tables businesses, reviewers, reviews.
TOTAL_STORED_REVIEWS_SQL = "SELECT sum(review_count)::BIGINT AS total_reviews FROM businesses"

FIVE_STAR_AT_LEAST_1000_SQL = (
    "SELECT name, stars, review_count FROM businesses WHERE stars = 5 AND review_count >= 1000"
)

FIVE_STAR_OVER_1000_SQL = (
    "SELECT name, stars, review_count FROM businesses WHERE stars = 5 AND review_count > 1000"
)

INFLUENCER_IDS_SQL = "SELECT user_id FROM reviewers WHERE review_count > 1000"

_INFLUENCER_JOIN_SQL = """
FROM reviews r
JOIN businesses b ON b.business_id = r.business_id
JOIN (SELECT user_id FROM reviewers WHERE review_count > 1000) i ON i.user_id = r.user_id
"""

FAMOUS_NAMES_POOLED_SQL = (
    "SELECT b.name" + _INFLUENCER_JOIN_SQL + "GROUP BY b.name HAVING count(r.review_id) > 5"
)

FAMOUS_SINGLE_BUSINESSES_SQL = (
    "SELECT b.name" + _INFLUENCER_JOIN_SQL
    + "GROUP BY b.business_id, b.name HAVING count(r.review_id) > 5"
)

INFLUENCER_REVIEWS_PER_BUSINESS_SQL = (
    "SELECT b.business_id, b.name, count(r.review_id)::BIGINT AS influencer_reviews"
    + _INFLUENCER_JOIN_SQL + "GROUP BY b.business_id, b.name"
)

FAMOUS_BY_DISTINCT_INFLUENCERS_SQL = """
SELECT b.business_id, b.name, c.influencer_count FROM
  (SELECT business_id, min(name) AS name FROM businesses GROUP BY business_id) b
JOIN (
  SELECT r.business_id, count(DISTINCT r.user_id)::BIGINT AS influencer_count
  FROM reviews r JOIN (SELECT DISTINCT user_id FROM reviewers WHERE review_count > 1000) i
    ON i.user_id = r.user_id
  GROUP BY r.business_id HAVING count(DISTINCT r.user_id) > 5
) c ON b.business_id = c.business_id
"""

USER_MEAN_STARS_SQL = """
SELECT name, avg_stars FROM (
  SELECT u.user_id, u.name, avg(r.stars) AS avg_stars
  FROM reviewers u JOIN reviews r ON r.user_id = u.user_id GROUP BY u.user_id, u.name
) ORDER BY avg_stars DESC NULLS LAST, name ASC NULLS LAST, user_id ASC NULLS LAST
"""

TOP_20_USER_MEAN_STARS_SQL = USER_MEAN_STARS_SQL + " LIMIT 20"

USER_MEAN_STARS_RANKED_SQL = """
SELECT user_id, name, avg_stars,
       dense_rank() OVER (ORDER BY avg_stars DESC NULLS LAST)::INTEGER AS rank
FROM (
  SELECT u.user_id, u.name, avg(r.stars) AS avg_stars
  FROM reviewers u JOIN reviews r ON r.user_id = u.user_id GROUP BY u.user_id, u.name
)
"""
