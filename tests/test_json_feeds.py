"""JSON Lines loaders on small hand-written feeds."""

from __future__ import annotations

import tempfile

from revlens.sources import json_feeds as J


def write_lines(lines):
    folder = tempfile.mkdtemp(prefix="run-json-", dir="/tmp")
    with open(f"{folder}/part.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_businesses_missing_and_extra_fields(spark):
    folder = write_lines([
        '{"business_id": "b1", "name": "Cafe ", "stars": 4.5, "review_count": 12, "extra": [1, 2]}',
        '{"business_id": "b2", "city": "Oslo", "categories": "Pizza, Bars"}',
        '{"business_id": "b1", "name": "Cafe ", "stars": 4.5, "review_count": 12}',
    ])
    rows = sorted(tuple(r) for r in J.load_businesses(spark, folder).collect())
    assert rows == [
        ("b1", "Cafe ", 4.5, 12, None, None),
        ("b1", "Cafe ", 4.5, 12, None, None),
        ("b2", None, None, None, "Pizza, Bars", "Oslo"),
    ]


def test_reviewers_friends_null_when_absent(spark):
    folder = write_lines([
        '{"user_id": "u1", "name": "ann", "review_count": 3, "average_stars": 3.5, "friends": ["u2", "u2"]}',
        '{"user_id": "u2", "name": "Bo"}',
    ])
    rows = {r.user_id: r for r in J.load_reviewers(spark, folder).collect()}
    assert rows["u1"].friends == ["u2", "u2"] and rows["u1"].name == "ann"
    assert rows["u2"].friends is None and rows["u2"].review_count is None


def test_reviews_set_aside_bad_records(spark):
    # Made-up feed lines, including a deliberately broken one.
    folder = write_lines([
        '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0, "text": "  Café 😀\\n", '
        '"date": "2020-01-02T03:04:05.000006Z", "ingested_at": "2020-01-02T05:00:00Z"}',
        '{"user_id": "u1", "business_id": "b1", "stars": 2.0}',
        '{"review_id": "r2", "business_id": ',
    ])
    good = J.load_reviews(spark, folder).collect()
    assert [r.review_id for r in good] == ["r1"]
    assert good[0].text == "  Café 😀\n"
    assert good[0].date.microsecond == 6
    reasons = sorted(r.reason for r in J.quarantined_reviews(spark, folder).collect())
    assert reasons == ["missing_review_id", "unparsable"]


def test_reviews_with_a_badly_typed_value_stay(spark):
    # Made-up feed lines: stars that are no number, with and without an id.
    folder = write_lines([
        '{"review_id": "r1", "stars": "five", "business_id": "b1"}',
        '{"stars": "five", "business_id": "b2"}',
        '{"review_id": "r2", "stars": 3}',
        '{"review_id": ',
    ])
    out = tempfile.mkdtemp(prefix="run-reviews-", dir="/tmp")
    stored = J.store_reviews(spark, folder, f"{out}/tables")
    assert sorted((r.review_id, r.stars, r.business_id) for r in stored.collect()) == [("r1", None, "b1"), ("r2", 3.0, None)]
    bad = spark.read.parquet(f"{out}/tables/quarantine").collect()
    assert sorted(r.reason for r in bad) == ["missing_review_id", "unparsable"]


def test_inferred_fields_count_the_records_that_hold_them(spark):
    folder = write_lines(['{"a": 1, "b.c": "x"}', '{"a": 2}', '{"a": null}'])
    assert sorted(tuple(r) for r in J.inferred_fields(spark, folder).collect()) == [("a", "bigint", 2), ("b.c", "string", 1)]
