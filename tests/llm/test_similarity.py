"""Top-k search, containment search and the near-duplicate join against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revlens.llm.decontamination import contained_items
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.top_k_search import exact_top_k, products

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_top_k_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25]) for _ in range(4)] for i in range(200)}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(5)
    found = exact_top_k(df.where("vec_id % 20 = 0"), df, k=5, shards=3).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    for q in range(0, 200, 20):
        scores = [(-sum(int(np.floor(256 * a)) * int(np.floor(256 * b)) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        assert got[q] == sorted(scores)[:5]


def test_repeated_query_blocks_are_not_broadcast(spark):
    df = spark.range(100).selectExpr("id AS vec_id", "array(id, 1.5D) AS embedding")
    found = exact_top_k(df.where("vec_id % 20 = 0"), df, k=5)
    assert len(found.collect()) == 25
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_k_leaves_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 1.0]), (2, [1.0, nan]), (3, None), (4, [1.0, None]), (5, [inf, 0.0]), (6, []), (7, [3e38, 0.0]), (8, [1.0]), (9, [2.0, 0.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = {(r["query_id"], r["vec_id"]) for r in exact_top_k(df, df, k=5).collect()}
    assert found == {(a, b) for a in (1, 7, 9) for b in (1, 7, 9) if a != b}
    assert exact_top_k(df.limit(0), df, k=5).count() == 0


def test_products_stay_exact_beyond_double_precision():
    big = 2**40 + 1
    assert products(np.array([[big, 3]]), np.array([[2**20 + 1, 1], [2**62, 0]])).tolist() == [[big * (2**20 + 1) + 3, 2**63 - 1]]


def shingles(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_components(texts):
    """The smallest id that each text is connected to, comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("limits", [{}, {"leaf_sets": 5, "part_sets": 6}])
def test_near_duplicates_match_brute_force(spark, limits):
    """Families of edited copies; the small limits force branching and clusters dealt into parts."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for family in range(6):
        text = [rng.choice(words) for _ in range(60)]
        for _ in range((40, 1, 7, 3, 2, 12)[family]):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(60)] = rng.choice(words)
            texts[rng.randrange(10**6)] = " ".join(copy)
    expected = brute_components(texts)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates(df, **limits).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = sorted((r["doc_id"], r["component_id"], r["n_shingles"]) for r in near_duplicates(odd_docs).collect())
    assert got == [(1, 1, 8), (1, 1, 8), (2, 1, 8), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 1), (7, 7, 1), (8, 8, 1)]
    assert near_duplicates(no_docs).count() == 0


def test_items_inside_long_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: text(n) for i, n in enumerate((8, 20, 45, 90))} | {9: ["Yes", "indeed"]}
    docs = {i: text(3000) for i in range(12)}
    for i, item in enumerate(items.values()):
        docs[i][500 : 500 + len(item)] = item
    half = list(items[3][:50])
    docs[10][100:150] = half  # 46 of 86 shingles: too few
    docs[11][:45] = items[2][:20] + ["changed"] + items[2][21:]  # 36 of 41
    docs[12] = ["yes", "INDEED"]
    df = spark.createDataFrame([(i, " ".join(w), 0) for i, w in docs.items()] + [(13, None, 0), (14, "", 0)], "doc_id long, text string, item_id int")
    wanted = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(20, None), (21, " ")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(df, wanted).collect()}
    assert got == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0, (3, 3): 1.0, (11, 2): 36 / 41, (12, 9): 1.0}
    assert contained_items(df, wanted.limit(0)).count() == 0
    assert contained_items(df.limit(0), wanted).count() == 0


def test_items_of_a_few_words_inside_longer_texts(spark):
    texts = ["Now, the capital of France is large", "capital of", "france capital of", "the capital", "of France"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, "Capital of France"), (2, "of France"), (3, "the capital of France")], "item_id int, text string")
    found = contained_items(docs, items)
    assert found.schema["item_id"].dataType == items.schema["item_id"].dataType
    # Items of under three words only match the same text.
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (0, 3), (4, 2)}
