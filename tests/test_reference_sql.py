"""Every job with reference SQL gives the same rows as DuckDB at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from revlens.plans import catalog, catalog_sql, review_questions as rq, review_tables as rt

from tests.helpers import assert_same

CASES = [
    (catalog.books_ingest, catalog_sql.VALID_BOOKS_SQL, False),
    (catalog.book_lines_quarantine, catalog_sql.INVALID_LINES_SQL, False),
    (catalog.book_works, catalog_sql.BOOK_WORKS_SQL, False),
    (catalog.genres_distinct, catalog_sql.DISTINCT_GENRES_SQL, False),
    (catalog.genre_book_count, catalog_sql.FICTION_BOOK_COUNT_SQL, False),
    (catalog.genre_rank_listed, catalog_sql.LISTED_GENRE_RANKING_SQL, True),
    (catalog.genre_isbn_index, catalog_sql.GENRE_ISBN_INDEX_SQL, False),
    (catalog.genre_rank_from_index, catalog_sql.GENRE_RANKING_SQL, True),
    (catalog.genre_counts, catalog_sql.GENRE_BOOK_COUNTS_SQL, False),
    (catalog.genre_rank_dense, catalog_sql.DENSE_GENRE_RANK_SQL, False),
    (catalog.genre_cooccurrence, catalog_sql.GENRE_PAIR_COUNTS_SQL, False),
    (catalog.genre_rating_summary, catalog_sql.GENRE_RATING_SUMMARY_SQL, False),
    (catalog.author_book_stats, catalog_sql.AUTHOR_BOOK_STATS_SQL, False),
    (catalog.top_books_per_genre, catalog_sql.TOP_BOOKS_PER_GENRE_SQL, False),
    (catalog.book_format_summary, catalog_sql.BOOK_FORMAT_SUMMARY_SQL, False),
    (catalog.book_pages_histogram, catalog_sql.BOOK_PAGES_HISTOGRAM_SQL, False),
    (catalog.genre_case_variants, catalog_sql.GENRE_CASE_VARIANTS_SQL, False),
    (catalog.duplicate_book_lines, catalog_sql.REPEATED_LINES_SQL, False),
    (catalog.book_genre_report, catalog_sql.GENRE_RANKING_SQL, True),
    (catalog.genre_itemsets, catalog_sql.FREQUENT_GENRE_SETS_SQL, False),
    (catalog.genre_rules, catalog_sql.GENRE_RULES_SQL, False),
    (rq.total_reviews, rq.TOTAL_STORED_REVIEWS_SQL, False),
    (rq.total_reviews_sql, rq.TOTAL_STORED_REVIEWS_SQL, False),
    (rq.top_businesses_at_least, rq.FIVE_STAR_AT_LEAST_1000_SQL, False),
    (rq.top_businesses_at_least_df, rq.FIVE_STAR_AT_LEAST_1000_SQL, False),
    (rq.top_businesses_over, rq.FIVE_STAR_OVER_1000_SQL, False),
    (rq.top_businesses_over_sql, rq.FIVE_STAR_OVER_1000_SQL, False),
    (rq.influencers, rq.INFLUENCER_IDS_SQL, False),
    (rq.influencers_sql, rq.INFLUENCER_IDS_SQL, False),
    (rq.famous_business_names, rq.FAMOUS_NAMES_POOLED_SQL, False),
    (rq.famous_business_names_df, rq.FAMOUS_NAMES_POOLED_SQL, False),
    (rq.famous_businesses, rq.FAMOUS_SINGLE_BUSINESSES_SQL, False),
    (rq.famous_businesses_sql, rq.FAMOUS_SINGLE_BUSINESSES_SQL, False),
    (rq.famous_businesses_by_users, rq.FAMOUS_BY_DISTINCT_INFLUENCERS_SQL, False),
    (rq.influencer_reviews_per_business, rq.INFLUENCER_REVIEWS_PER_BUSINESS_SQL, False),
    (rq.user_avg_stars, rq.USER_MEAN_STARS_SQL, True),
    (rq.user_avg_stars_sql, rq.USER_MEAN_STARS_SQL, True),
    (rq.user_avg_stars_top, rq.TOP_20_USER_MEAN_STARS_SQL, True),
    (rq.user_avg_stars_ranked, rq.USER_MEAN_STARS_RANKED_SQL, False),
    (rt.business_review_stats, rt.BUSINESS_REVIEW_STATS_SQL, False),
    (rt.business_count_reconcile, rt.BUSINESS_COUNT_RECONCILE_SQL, False),
    (rt.businesses_without_reviews, rt.BUSINESSES_WITHOUT_REVIEWS_SQL, False),
    (rt.business_monthly_ratings, rt.BUSINESS_MONTHLY_RATINGS_SQL, False),
    (rt.business_rolling_rating, rt.BUSINESS_ROLLING_90_DAY_SQL, False),
    (rt.business_star_histogram, rt.BUSINESS_STAR_HISTOGRAM_SQL, False),
    (rt.review_votes_by_business, rt.REVIEW_VOTES_BY_BUSINESS_SQL, False),
    (rt.top_reviewers_per_business, rt.TOP_3_REVIEWERS_PER_BUSINESS_SQL, False),
    (rt.business_bayesian_rating, rt.BAYESIAN_BUSINESS_RATING_SQL, False),
    (rt.city_top_businesses, rt.CITY_TOP_5_BUSINESSES_SQL, False),
    (rt.category_review_stats, rt.CATEGORY_REVIEW_STATS_SQL, False),
    (rt.heavy_hitter_businesses_approx, rt.HEAVY_HITTER_BUSINESSES_SQL, False),
    (rt.reviewer_activity_span, rt.REVIEWER_ACTIVITY_SPAN_SQL, False),
    (rt.reviewer_cohort_retention, rt.COHORT_RETENTION_SQL, False),
    (rt.reviewer_count_reconcile, rt.REVIEWER_COUNT_RECONCILE_SQL, False),
    (rt.reviewer_rating_bias, rt.REVIEWER_RATING_BIAS_SQL, False),
    (rt.elite_year_stats, rt.ELITE_YEAR_STATS_SQL, False),
    (rt.yearly_review_trend, rt.YEARLY_REVIEW_TREND_SQL, False),
    (rt.review_sessions, rt.REVIEW_SESSIONS_SQL, False),
    (rt.orphan_reviews, rt.ORPHAN_REVIEWS_SQL, False),
    (rt.review_delivery_audit, rt.REVIEW_DELIVERY_AUDIT_SQL, False),
    (rt.business_id_conflicts, rt.BUSINESS_ID_CONFLICTS_SQL, False),
    (rt.late_arrival_stats, rt.LATE_ARRIVAL_STATS_SQL, False),
    (rt.review_text_terms, rt.REVIEW_TEXT_TERMS_SQL, False),
    (rt.review_length_by_stars, rt.REVIEW_LENGTH_BY_STARS_SQL, False),
    (rt.reviews_enriched, rt.ENRICHED_REVIEWS_SQL, False),
    (rt.reviews_month_export, rt.REVIEWS_BY_MONTH_SQL, False),
    (rt.business_stars_reconcile, rt.BUSINESS_STARS_RECONCILE_SQL, False),
    (rt.category_monthly_reviews, rt.CATEGORY_MONTHLY_REVIEWS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ + "_" + c[0].__module__.split(".")[-1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered)


@pytest.mark.parametrize(
    "job,sql",
    [
        (rt.business_monthly_ratings, rt.BUSINESS_MONTHLY_RATINGS_SQL),
        (rt.business_rolling_rating, rt.BUSINESS_ROLLING_90_DAY_SQL),
        (rt.yearly_review_trend, rt.YEARLY_REVIEW_TREND_SQL),
    ],
    ids=["monthly", "rolling", "yearly"],
)
def test_calendar_parts_ignore_session_time_zone(spark, data_root, job, sql):
    d = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, d), d, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
