"""The five review questions on a hand-built case, through both APIs."""

from __future__ import annotations

import pytest

from revlens.operators import reviews as q
from revlens.operators import reviews_sql as qs

BUSINESSES = [
    ("b1", "Cafe", 5.0, 1000), ("b2", "Cafe", 5.0, 1001), ("b3", "Diner", 4.5, 2000),
    ("b4", "Bar", 5.0, None), ("b5", "Diner", 3.0, 9),
]
USERS = [("u1", "Sam", 1001), ("u2", "Sam", 1000), ("u3", "Lee", 5000), ("u4", "Kim", 3)]
# (user_id, business_id, stars, copies); u9 and b9 are deliberately unknown ids.
REVIEW_GROUPS = [
    ("u1", "b1", 5.0, 3), ("u3", "b2", 4.0, 3), ("u1", "b3", 2.0, 6), ("u3", "b5", 1.0, 6),
    ("u1", "b4", 3.0, 5), ("u2", "b4", 5.0, 2), ("u9", "b4", 1.0, 1), ("u2", "b9", 2.0, 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    b = spark.createDataFrame(BUSINESSES, "business_id string, name string, stars double, review_count bigint")
    u = spark.createDataFrame(USERS, "user_id string, name string, review_count bigint")
    rows, n = [], 0
    for user, biz, stars, copies in REVIEW_GROUPS:
        for _ in range(copies):
            n += 1
            rows.append((f"r{n}", user, biz, stars))
    r = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double")
    return b, u, r


@pytest.mark.parametrize("api", [q, qs])
def test_total(tables, api):
    b, _, _ = tables
    assert api.total_reviews(b).collect()[0].total_reviews == 4010


@pytest.mark.parametrize("api", [q, qs])
def test_top_businesses_bounds(tables, api):
    b, _, _ = tables
    inclusive = sorted(tuple(r) for r in api.top_businesses(b, inclusive=True).collect())
    strict = [tuple(r) for r in api.top_businesses(b, inclusive=False).collect()]
    assert inclusive == [("Cafe", 5.0, 1000), ("Cafe", 5.0, 1001)]
    assert strict == [("Cafe", 5.0, 1001)]


@pytest.mark.parametrize("api", [q, qs])
def test_influencers_and_famous(tables, api):
    b, u, r = tables
    infl = api.influencers(u)
    assert sorted(x.user_id for x in infl.collect()) == ["u1", "u3"]
    pooled = sorted(x.name for x in api.famous_businesses(b, r, infl, per="name").collect())
    single = sorted(x.name for x in api.famous_businesses(b, r, infl, per="business").collect())
    assert pooled == ["Cafe", "Diner"]
    assert single == ["Diner", "Diner"]


@pytest.mark.parametrize("api", [q, qs])
def test_user_avg_stars_order(tables, api):
    _, u, r = tables
    got = [tuple(x) for x in api.user_avg_stars(r, u).collect()]
    assert got == [("Sam", 4.0), ("Sam", 3.0), ("Lee", 2.0)]
    top = [tuple(x) for x in api.user_avg_stars(r, u, limit=2).collect()]
    assert top == [("Sam", 4.0), ("Sam", 3.0)]


def test_repeated_dimension_rows_multiply(spark, tables):
    b, u, r = tables
    doubled_b = b.unionByName(b.where("business_id = 'b5'"))
    infl = q.influencers(u)
    counts = {x.business_id: x.influencer_reviews for x in
              q.influencer_reviews_per_business(doubled_b, r, infl).collect()}
    assert counts["b5"] == 12 and counts["b3"] == 6


def test_operators_are_pure(tables):
    b, u, r = tables
    first = qs.famous_businesses(b, r, qs.influencers(u), per="name").collect()
    second = qs.famous_businesses(b, r, qs.influencers(u), per="name").collect()
    assert sorted(first) == sorted(second)


def test_review_job_end_to_end(tables):
    import tempfile

    from revlens.plans.review_questions import review_questions

    b, u, r = tables
    out = tempfile.mkdtemp(prefix="run-review-job-", dir="/tmp")
    got = {(x.question, x.api): x.rows for x in review_questions(b, u, r, out).collect()}
    assert got == {
        ("total_reviews", "sql"): 1, ("total_reviews", "df"): 1,
        ("top_businesses", "sql"): 2, ("top_businesses", "df"): 1,
        ("influencers", "sql"): 2, ("influencers", "df"): 2,
        ("famous_businesses", "sql"): 2, ("famous_businesses", "df"): 2,
        ("user_avg_stars", "sql"): 3, ("user_avg_stars", "df"): 3,
    }
