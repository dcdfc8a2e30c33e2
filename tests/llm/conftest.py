"""Rows that every operator must take: nulls, empty and long texts, repeats, extra columns."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, id long, n long, text_key string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents, with columns named like those that operators add."""
    texts = [
        (1, "the quick brown fox jumps over the lazy dog near the river"),
        (1, "the quick brown fox jumps over the lazy dog near the river"),
        (2, "the quick brown fox jumps over the lazy dog near the river"),
        (3, None),
        (4, ""),
        (5, " \t\n "),
        (6, "one two"),
        (7, "12345 67890 !!!"),
        (8, "word " * 60_000),
        (None, "a text without an id that nobody else has"),
    ]
    rows = [(i, t, None if i == 4 else "en", None if i == 6 else "s", None, 0.5, True, 9, 9, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
