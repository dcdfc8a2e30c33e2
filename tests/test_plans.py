"""Plan shape: no cross products, no row-at-a-time Python, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from revlens.plans import catalog, review_questions as rq, review_tables as rt

JOBS = [
    catalog.genre_counts, catalog.genre_rank_listed, catalog.genre_cooccurrence,
    rq.famous_businesses, rq.famous_business_names, rq.user_avg_stars, rq.user_avg_stars_top,
    rt.business_review_stats, rt.business_rolling_rating, rt.top_reviewers_per_business,
    rt.orphan_reviews, rt.category_review_stats, rt.review_sessions, rt.reviews_enriched,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns_and_rows(spark, sf0001):
    reviews = _formatted(spark, rq.famous_businesses(spark, sf0001))
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string>" in reviews
    # The influencers are stored before they are joined; their own plan shows the filter.
    assert "GreaterThan(review_count,1000)" in _formatted(spark, rq.influencers(spark, sf0001))


def test_reviews_aggregated_before_dimension_join(spark, sf0001):
    plan = _plan(rq.famous_businesses(spark, sf0001))
    assert "partial_sum" in plan
