"""Editions merged into works, worked out by hand."""

from __future__ import annotations

from revlens.operators.book_stats import book_works

SCHEMA = (
    "value string, book_title string, book_authors array<string>, book_format string, book_isbn string, "
    "book_rating double, book_rating_count long"
)


def test_editions_agree_in_title_and_first_author(spark):
    rows = [
        ("1", " Emma", ["Jane Austen", "X"], "Paperback", "2", 4.0, 10),
        ("1", " Emma", ["Jane Austen", "X"], "Paperback", "2", 4.0, 10),
        ("2", "EMMA", ["jane austen "], "", "1", 2.0, 10),
        ("3", "Emma", [], "Hardcover", "", 0.0, 0),
    ]
    got = sorted(map(tuple, book_works(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [
        ("emma", "", 1, ["Hardcover"], 0, None, ""),
        ("emma", "jane austen", 2, ["Paperback"], 20, 3.0, "1"),
    ]
