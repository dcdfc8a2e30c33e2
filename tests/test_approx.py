"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from revlens.plans import review_tables as rt

from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.business_id: r.reviewers_est for r in rt.distinct_reviewers_approx(spark, d).collect()}
    _, exact = duck(d, "SELECT business_id, count(DISTINCT user_id) FROM reviews WHERE user_id IS NOT NULL GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    for b, n in exact.items():
        limit = 0.05 if n <= 100 else 0.10
        assert abs(got[b] - n) <= limit * n, (b, n, got[b])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.business_id: r for r in rt.review_length_quantiles_approx(spark, d).collect()}
    _, rows = duck(d, """
        SELECT business_id, list(length(text) ORDER BY length(text)) FROM (
          SELECT * FROM reviews
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
        WHERE text IS NOT NULL GROUP BY 1""")
    assert set(got) == {b for b, _ in rows}
    for b, lengths in rows:
        n = len(lengths)
        slack = max(1, math.ceil(0.01 * n))
        r = got[b]
        assert r.reviews == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lengths) if x == value]
            assert ranks, (b, value)
            assert min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_exact_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.business_id: r.rows_est for r in rt.heavy_hitter_businesses_approx(spark, d).collect()}
    _, rows = duck(d, "SELECT business_id, count(*), (SELECT count(*) FROM reviews) FROM reviews GROUP BY 1")
    for b, n, total in rows:
        if n >= 0.01 * total:
            assert got[b] == n
        if n < 0.009 * total:
            assert b not in got
