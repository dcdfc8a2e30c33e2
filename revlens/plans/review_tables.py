"""Review-table jobs: recomputed statistics, feed checks, sketches and exports.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Most
work on the current reviews (the latest version of each review_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    approx,
    business_stats,
    current,
    exports,
    feed_quality,
    reviewer_stats,
    text,
)
from revlens.session import scratch_path
from revlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_reviews(_t(spark, data_dir, "reviews"))


def business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_review_stats(_current(spark, data_dir))


def business_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_count_reconcile(
        _t(spark, data_dir, "businesses"), _current(spark, data_dir)
    )


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.businesses_without_reviews(
        _t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews")
    )


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_monthly_ratings(_current(spark, data_dir))


def business_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_rolling_rating(_current(spark, data_dir))


def business_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_star_histogram(_current(spark, data_dir))


def review_votes_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.review_votes_by_business(_current(spark, data_dir))


def top_reviewers_per_business(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return business_stats.top_reviewers_per_business(_current(spark, data_dir), k)


def business_bayesian_rating(spark: SparkSession, data_dir: str, c: float = 10.0) -> DataFrame:
    return business_stats.business_bayesian_rating(_current(spark, data_dir), c)


def city_top_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return business_stats.city_top_businesses(_t(spark, data_dir, "businesses"), k)


def category_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.category_review_stats(
        _t(spark, data_dir, "businesses"), _current(spark, data_dir)
    )


def business_stars_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.business_stars_reconcile(
        _t(spark, data_dir, "businesses"), _current(spark, data_dir)
    )


def category_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.category_monthly_reviews(
        _t(spark, data_dir, "businesses"), _current(spark, data_dir)
    )


def heavy_hitter_businesses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_stats.heavy_hitter_businesses(_t(spark, data_dir, "reviews"), 0.01)


def reviewer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.reviewer_activity_span(_current(spark, data_dir))


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.cohort_retention(_current(spark, data_dir))


def reviewer_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.reviewer_count_reconcile(
        _t(spark, data_dir, "reviewers"), _current(spark, data_dir)
    )


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.reviewer_rating_bias(_current(spark, data_dir))


def elite_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.elite_year_stats(_t(spark, data_dir, "reviewers"), _current(spark, data_dir))


def yearly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.yearly_review_trend(_current(spark, data_dir))


def review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_stats.review_sessions(_current(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.orphan_reviews(
        _t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviewers"), _t(spark, data_dir, "reviews")
    )


def review_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.review_delivery_audit(_t(spark, data_dir, "reviews"))


def business_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.business_id_conflicts(_t(spark, data_dir, "businesses"))


def late_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.late_arrival_stats(_t(spark, data_dir, "reviews"))


def review_text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_text_terms(_current(spark, data_dir))


def review_length_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_length_by_stars(_current(spark, data_dir))


def distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_reviewers_approx(_t(spark, data_dir, "reviews"))


def review_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.review_length_quantiles_approx(_current(spark, data_dir))


def reviews_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched fact table, written under the checkpoint folder and read back."""
    enriched = exports.reviews_enriched(
        _t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviewers"), _current(spark, data_dir)
    )
    path = scratch_path(spark, "reviews-enriched")
    enriched.write.parquet(path)
    return spark.read.parquet(path)


def reviews_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_by_month(
        spark, _current(spark, data_dir), scratch_path(spark, "reviews-by-month")
    )


def _merge_by_arrival_year(spark: SparkSession, data_dir: str, merge, name: str) -> DataFrame:
    """Merge the review feed into a new table, one arrival year per batch.

    Batches are merged newest first and the first batch is replayed at the
    end, which must change nothing.
    """
    reviews = _t(spark, data_dir, "reviews")
    table = scratch_path(spark, name)
    year = F.year(F.col("ingested_at"))
    years = sorted((r[0] for r in reviews.select(year.alias("y")).distinct().collect()), reverse=True)
    for y in years + years[:1]:
        merged = merge(spark, table, reviews.where(year == y))
    return merged


def reviews_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every review, merged batch by batch into a stored table."""
    return _merge_by_arrival_year(spark, data_dir, current.upsert_current, "current-reviews")


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every review with its period, merged batch by batch into a stored table."""
    return _merge_by_arrival_year(spark, data_dir, current.merge_history, "review-history")


# Reference SQL (DuckDB).  ``CURRENT_REVIEWS_CTE`` defines ``cur``: the latest
# version of every review.
CURRENT_REVIEWS_CTE = """
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
"""

REVIEW_VERSION_PERIODS_SQL = """
SELECT review_id, row_number() OVER v::INTEGER AS version, user_id, business_id, stars, useful, funny, cool, text,
       date, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to
FROM (SELECT DISTINCT * FROM reviews)
WINDOW v AS (PARTITION BY review_id ORDER BY ingested_at)
"""

LATEST_REVIEW_VERSIONS_SQL = CURRENT_REVIEWS_CTE + "SELECT * FROM cur"

BUSINESS_REVIEW_STATS_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id, count(*)::BIGINT AS reviews, count(stars)::BIGINT AS rated,
       avg(stars) AS mean_stars, min(date) AS first_date, max(date) AS last_date
FROM cur GROUP BY business_id
"""

BUSINESS_COUNT_RECONCILE_SQL = CURRENT_REVIEWS_CTE + """
SELECT b.business_id, b.stored_count, coalesce(a.n, 0)::BIGINT AS actual_count,
       (b.stored_count - coalesce(a.n, 0))::BIGINT AS difference
FROM (SELECT business_id, max(review_count) AS stored_count FROM businesses GROUP BY business_id) b
LEFT JOIN (SELECT business_id, count(*) AS n FROM cur GROUP BY business_id) a USING (business_id)
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT business_id, max(review_count) AS review_count FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM reviews)
GROUP BY business_id
"""

BUSINESS_MONTHLY_RATINGS_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id, date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS reviews,
       avg(stars) AS mean_stars
FROM cur GROUP BY ALL
"""

BUSINESS_ROLLING_90_DAY_SQL = CURRENT_REVIEWS_CTE + """
, days AS (SELECT DISTINCT business_id, (date AT TIME ZONE 'UTC')::DATE AS day FROM cur)
SELECT d.business_id, d.day, count(*)::BIGINT AS reviews_90d, avg(c.stars) AS mean_stars_90d
FROM days d JOIN cur c ON c.business_id = d.business_id
  AND (c.date AT TIME ZONE 'UTC')::DATE BETWEEN d.day - INTERVAL 89 DAY AND d.day
GROUP BY d.business_id, d.day
"""

BUSINESS_STAR_HISTOGRAM_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id,
  count(*) FILTER (WHERE stars = 1)::BIGINT AS stars_1, count(*) FILTER (WHERE stars = 2)::BIGINT AS stars_2,
  count(*) FILTER (WHERE stars = 3)::BIGINT AS stars_3, count(*) FILTER (WHERE stars = 4)::BIGINT AS stars_4,
  count(*) FILTER (WHERE stars = 5)::BIGINT AS stars_5, count(*) FILTER (WHERE stars IS NULL)::BIGINT AS unrated
FROM cur GROUP BY business_id
"""

REVIEW_VOTES_BY_BUSINESS_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id, sum(useful)::BIGINT AS useful, sum(funny)::BIGINT AS funny, sum(cool)::BIGINT AS cool,
       arg_min(review_id, (-useful, review_id)) AS top_review_id
FROM cur GROUP BY business_id
"""

TOP_3_REVIEWERS_PER_BUSINESS_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id, rank::INTEGER AS rank, user_id, reviews FROM (
  SELECT business_id, user_id, count(*)::BIGINT AS reviews,
         row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, user_id) AS rank
  FROM cur WHERE user_id IS NOT NULL GROUP BY business_id, user_id
) WHERE rank <= 3
"""

BAYESIAN_BUSINESS_RATING_SQL = CURRENT_REVIEWS_CTE + """
SELECT business_id, count(*)::BIGINT AS rated, avg(stars) AS mean_stars,
       (10 * (SELECT avg(stars) FROM cur WHERE stars IS NOT NULL) + sum(stars)) / (10 + count(*)) AS score
FROM cur WHERE stars IS NOT NULL GROUP BY business_id
"""

CITY_TOP_5_BUSINESSES_SQL = """
SELECT city, rank::INTEGER AS rank, business_id, name, stars, review_count FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY stars DESC, review_count DESC NULLS LAST,
                               business_id, name NULLS LAST) AS rank
  FROM (SELECT DISTINCT * FROM businesses WHERE stars IS NOT NULL)
) WHERE rank <= 5
"""

CATEGORY_REVIEW_STATS_SQL = CURRENT_REVIEWS_CTE + """
, cats AS (
  SELECT DISTINCT business_id, trim(c) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses)
  WHERE trim(c) <> ''
)
SELECT category, count(DISTINCT cats.business_id)::BIGINT AS businesses,
       count(cur.review_id)::BIGINT AS reviews, avg(cur.stars) AS mean_stars
FROM cats LEFT JOIN cur USING (business_id) GROUP BY category
"""

HEAVY_HITTER_BUSINESSES_SQL = """
SELECT business_id, count(*)::BIGINT AS rows_est FROM reviews GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reviews)
"""

REVIEWER_ACTIVITY_SPAN_SQL = CURRENT_REVIEWS_CTE + """
SELECT user_id, count(*)::BIGINT AS reviews, count(DISTINCT business_id)::BIGINT AS businesses,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT (date AT TIME ZONE 'UTC')::DATE)::BIGINT AS active_days
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
"""

REVIEWER_COUNT_RECONCILE_SQL = CURRENT_REVIEWS_CTE + """
SELECT u.user_id, u.stored_count, coalesce(a.n, 0)::BIGINT AS actual_count,
       u.stored_average, a.m AS actual_average
FROM (SELECT user_id, max(review_count) AS stored_count, max(average_stars) AS stored_average
      FROM reviewers GROUP BY user_id) u
LEFT JOIN (SELECT user_id, count(*) AS n, avg(stars) AS m FROM cur GROUP BY user_id) a USING (user_id)
"""

REVIEWER_RATING_BIAS_SQL = CURRENT_REVIEWS_CTE + """
, rated AS (SELECT * FROM cur WHERE stars IS NOT NULL)
SELECT r.user_id, count(*)::BIGINT AS rated, avg(r.stars - b.m) AS mean_deviation
FROM rated r JOIN (SELECT business_id, avg(stars) AS m FROM rated GROUP BY business_id) b USING (business_id)
WHERE r.user_id IS NOT NULL GROUP BY r.user_id
"""

ELITE_YEAR_STATS_SQL = CURRENT_REVIEWS_CTE + """
, elite AS (SELECT DISTINCT user_id, unnest(elite) AS year FROM reviewers)
SELECT e.year::INTEGER AS year, count(DISTINCT e.user_id)::BIGINT AS elite_users,
       count(c.review_id)::BIGINT AS reviews, avg(c.stars) AS mean_stars
FROM elite e LEFT JOIN cur c ON c.user_id = e.user_id AND year(c.date AT TIME ZONE 'UTC') = e.year
GROUP BY e.year
"""

YEARLY_REVIEW_TREND_SQL = CURRENT_REVIEWS_CTE + """
, y AS (SELECT year(date AT TIME ZONE 'UTC')::INTEGER AS year, count(*)::BIGINT AS reviews,
               count(DISTINCT user_id)::BIGINT AS reviewers, avg(stars) AS mean_stars
        FROM cur GROUP BY 1)
SELECT y.year, y.reviews, y.reviewers, y.mean_stars, y.reviews / p.reviews - 1 AS growth
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

REVIEW_SESSIONS_SQL = CURRENT_REVIEWS_CTE + """
, ordered AS (
  SELECT user_id, business_id, date,
         CASE WHEN lag(date) OVER (PARTITION BY user_id ORDER BY date) IS NULL
                OR date - lag(date) OVER (PARTITION BY user_id ORDER BY date) > INTERVAL 24 HOUR
              THEN 1 ELSE 0 END AS starts
  FROM cur WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY date, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS session FROM ordered
)
SELECT user_id, session::INTEGER AS session, min(date) AS session_start, max(date) AS session_end,
       count(*)::BIGINT AS reviews, count(DISTINCT business_id)::BIGINT AS businesses
FROM numbered GROUP BY user_id, session
"""

ORPHAN_REVIEWS_SQL = """
SELECT review_id, ingested_at, business_id, user_id,
  CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business'
       WHEN user_id IS NULL THEN 'missing_user'
       WHEN user_id NOT IN (SELECT user_id FROM reviewers) THEN 'unknown_user' END AS problem
FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses) OR user_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM reviewers)
"""

REVIEW_DELIVERY_AUDIT_SQL = """
SELECT review_id, count(*)::BIGINT AS deliveries, count(DISTINCT ingested_at)::BIGINT AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       coalesce(min(stars) <> max(stars), false) AS stars_changed
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""

BUSINESS_ID_CONFLICTS_SQL = """
SELECT r.business_id, r.row_count, d.records FROM
  (SELECT business_id, count(*)::BIGINT AS row_count FROM businesses GROUP BY business_id) r
JOIN (SELECT business_id, count(*)::BIGINT AS records FROM (SELECT DISTINCT * FROM businesses)
      GROUP BY business_id HAVING count(*) >= 2) d USING (business_id)
"""

LATE_ARRIVAL_STATS_SQL = """
SELECT date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(date) > 48 * 3600000000)::BIGINT AS late,
       (count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(date) > 48 * 3600000000)) / count(*) AS late_share,
       max((epoch_us(ingested_at) - epoch_us(date)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT ON (review_id, ingested_at) * FROM reviews) GROUP BY 1
"""

REVIEW_LENGTH_BY_STARS_SQL = CURRENT_REVIEWS_CTE + r"""
SELECT stars, count(*)::BIGINT AS reviews, avg(len) AS mean_length, max(len)::INTEGER AS max_length,
       count(*) FILTER (WHERE len = 0)::BIGINT AS empty
FROM (SELECT stars, length(regexp_replace(text, '^\s+|\s+$', '', 'g')) AS len FROM cur WHERE text IS NOT NULL)
GROUP BY stars
"""

REVIEW_TEXT_TERMS_SQL = CURRENT_REVIEWS_CTE + r"""
, t AS (SELECT review_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS term
        FROM cur WHERE text IS NOT NULL)
SELECT term, count(DISTINCT review_id)::BIGINT AS reviews, count(*)::BIGINT AS occurrences
FROM t GROUP BY term
"""

ENRICHED_REVIEWS_SQL = CURRENT_REVIEWS_CTE + """
SELECT c.review_id, c.business_id, b.business_name, b.city, c.user_id, u.reviewer_name, c.stars, c.date
FROM cur c
LEFT JOIN (SELECT business_id, min(name) AS business_name, min(city) AS city
           FROM businesses GROUP BY business_id) b USING (business_id)
LEFT JOIN (SELECT user_id, min(name) AS reviewer_name FROM reviewers GROUP BY user_id) u USING (user_id)
"""

REVIEWS_BY_MONTH_SQL = CURRENT_REVIEWS_CTE + """
SELECT *, year(date AT TIME ZONE 'UTC')::INTEGER AS year,
       month(date AT TIME ZONE 'UTC')::INTEGER AS month FROM cur
"""

BUSINESS_STARS_RECONCILE_SQL = CURRENT_REVIEWS_CTE + """
SELECT b.business_id, b.stored_stars, a.m AS actual_mean,
       floor(a.m * 2 + 0.5) / 2 AS actual_half_stars,
       b.stored_stars = floor(a.m * 2 + 0.5) / 2 AS matches
FROM (SELECT business_id, max(stars) AS stored_stars FROM businesses GROUP BY business_id) b
LEFT JOIN (SELECT business_id, avg(stars) AS m FROM cur GROUP BY business_id) a USING (business_id)
"""

CATEGORY_MONTHLY_REVIEWS_SQL = CURRENT_REVIEWS_CTE + """
, cats AS (
  SELECT DISTINCT business_id, trim(c) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses)
  WHERE trim(c) <> ''
)
SELECT category, date_trunc('month', cur.date AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS reviews,
       avg(cur.stars) AS mean_stars
FROM cats JOIN cur USING (business_id) GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = CURRENT_REVIEWS_CTE + """
, m AS (
  SELECT DISTINCT user_id, date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month
  FROM cur WHERE user_id IS NOT NULL AND date IS NOT NULL
),
f AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*)::BIGINT AS active,
       cohort_size, count(*) / cohort_size AS retention
FROM m JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
