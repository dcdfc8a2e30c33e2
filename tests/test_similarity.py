"""Similar businesses against brute force; near-duplicate texts on made-up reviews."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from revlens.operators import similarity as S
from revlens.operators.text import spaced_terms, terms
from revlens.plans import pairs

from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_businesses_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(pairs.similar_businesses(spark, d), d, pairs.SIMILAR_BUSINESSES_SQL)


def test_similar_businesses_with_a_reviewer_of_everything(spark):
    # Made-up ids: "hub" reviews every business; b0..b3 share a tight audience.
    rows = [(f"b{i}", "hub") for i in range(40)]
    rows += [(f"b{i}", f"u{j}") for i in range(4) for j in range(6)]
    rows += [(f"b{i}", f"solo{i}") for i in range(40)]
    reviews = spark.createDataFrame(rows, "business_id string, user_id string")
    got = {(r.business_a, r.business_b): r.common for r in S.similar_businesses(reviews).collect()}
    assert got == {(f"b{a}", f"b{b}"): 7 for a, b in itertools.combinations(range(4), 2)}


def test_near_duplicates_found_and_verified(spark):
    # Made-up review texts: a base text, a light edit, an exact copy and unrelated texts.
    base = "the soup was warm and the bread was fresh and the staff were kind to us all evening long"
    edited = base.replace("kind", "nice")
    rows = [
        ("r1", base), ("r2", base.upper() + "!!"), ("r3", edited),
        ("r4", "completely different words about parking and prices in the old town square today"),
        ("r5", "short text"), ("r6", None),
    ]
    current = spark.createDataFrame(rows, "review_id string, text string")
    got = {(r.review_a, r.review_b): r.similarity for r in S.near_duplicate_reviews(current, 0.5).collect()}
    assert got[("r1", "r2")] == 1.0
    assert ("r1", "r3") in got and ("r2", "r3") in got
    assert 0.5 <= got[("r1", "r3")] < 1.0
    assert all(p[0] < p[1] for p in got)
    assert not any("r4" in p or "r5" in p for p in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(pairs.near_duplicate_reviews(spark, d), d, pairs.NEAR_DUPLICATE_REVIEWS_SQL)


def test_near_duplicate_groups_hold_each_review_once(spark):
    # Made-up review texts: many copies, a light edit, another pair of copies, single texts.
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    base, edited = " ".join(words), " ".join(words[:-1] + ["other"])
    rows = [(f"c{i:03}", base.upper() if i % 2 else base) for i in range(200)]
    rows += [("b1", edited), ("x1", "one two three four five six"), ("x2", "One, two; three four five six!")]
    rows += [("y1", "nothing like the texts above stands here"), ("y2", "too short"), ("y3", None)]
    got = {r.review_id: r.group_id for r in S.near_duplicate_groups(spark.createDataFrame(rows, "review_id string, text string")).collect()}
    assert got == {f"c{i:03}": "b1" for i in range(200)} | {"b1": "b1", "x1": "x1", "x2": "x1"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_groups_join_all_similar_pairs(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = pairs.near_duplicate_groups(spark, d).collect()
    group = {r.review_id: r.group_id for r in rows}
    assert len(group) == len(rows)
    alike = [r for r in pairs.near_duplicate_reviews(spark, d).collect() if r.similarity >= 0.9]
    assert sum(group.get(r.review_a, "a") == group.get(r.review_b, "b") for r in alike) >= 0.9 * len(alike)


def test_audiences_that_share_too_few_users_are_not_verified(spark):
    # Made-up ids: every business has 20 users, one of them shared by all; b0 and b1 share five more.
    rows = [(f"b{i}", f"u{i if i > 1 or j > 4 else 0}-{j}", 20) for i in range(30) for j in range(19)] + [(f"b{i}", "all", 20) for i in range(30)]
    got = S.linked_audiences(spark.createDataFrame(rows, "business_id string, user_id string, n long"), 5, 0.2).collect()
    assert [(r.business_a, r.business_b) for r in got] == [("b0", "b1")]


def test_distinct_texts_are_kept_without_their_shingles_as_text(spark):
    # Made-up review texts with letters that change when lower-cased.
    rows = [("r1", "  ΟΔΟΣ İzmir Straße, CAFÉ №5 twelve o'clock!"), ("r2", "οδος"), ("r3", ""), ("r4", "12 34")]
    current = spark.createDataFrame(rows, "review_id string, text string")
    joined = current.select(spaced_terms(F.col("text")), F.array_join(terms(F.col("text")), " ")).collect()
    assert all(r[0] == r[1] for r in joined)
    texts, distinct, buckets = S._signed_texts(current, 5, 20, 5)
    assert [r.review_id for r in texts.collect()] == ["r1"]
    assert dict(distinct.dtypes)["sh"] == "array<bigint>" and len(distinct.first().sh) == 3
    assert buckets.count() == 20


def test_buckets_hold_numbers_and_only_texts_with_enough_terms(spark):
    # Made-up review texts: one term too few, just enough, and a copy of that.
    rows = [("r1", "one two three four"), ("r3", "one two three four five"), ("r2", "One two, three four five!")]
    texts, distinct, buckets = S._signed_texts(spark.createDataFrame(rows, "review_id string, text string"), 5, 20, 5)
    assert {r.review_id for r in texts.collect()} == {"r2", "r3"}
    assert [(r.id, r.copies) for r in distinct.collect()] == [("r2", 2)]
    assert dict(buckets.dtypes)["number"] == "bigint" and "id" not in buckets.columns
