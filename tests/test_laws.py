"""Laws that tie jobs together, checked on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import genres as G
from revlens.plans import catalog, review_tables as rt
from revlens.sources import books as B
from revlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_is_a_book_or_quarantined_once(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lines = read_table(spark, d, "book_lines")
    assert B.ingest_books(lines).count() + B.quarantine_lines(lines).count() == lines.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_counts_sum_to_genre_list_lengths(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    books = catalog.books_ingest(spark, d)
    total = books.agg(F.sum(F.size("genres"))).first()[0]
    assert catalog.genre_counts(spark, d).agg(F.sum("book_count")).first()[0] == total
    from_index = {tuple(r) for r in G.rank_from_index(G.genre_index(books)).collect()}
    assert from_index == {tuple(r) for r in catalog.genre_counts(spark, d).collect()}
    listed = G.rank_listed(books, [r.genre for r in G.distinct_genres(books).collect()])
    assert {tuple(r) for r in listed.collect()} == from_index


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_histogram_adds_up(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    hist = rt.business_star_histogram(spark, d)
    stats = rt.business_review_stats(spark, d)
    joined = hist.join(stats, "business_id")
    total = sum(F.col(c) for c in ["stars_1", "stars_2", "stars_3", "stars_4", "stars_5", "unrated"])
    assert joined.where(total != F.col("reviews")).count() == 0
    assert joined.count() == stats.count()
