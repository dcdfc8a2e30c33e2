"""Friendship-graph operators against plain-Python versions of their definitions."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.operators import graph as G
from revlens.plans import graph as GP

from tests.helpers import assert_same


def _adjacency(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/reviewers.parquet").select("user_id", "friends").collect()
    ids = sorted({r.user_id for r in rows})
    known = set(ids)
    out = {u: set() for u in ids}
    for r in rows:
        for f in r.friends or []:
            if f is not None and f != r.user_id and f in known:
                out[r.user_id].add(f)
    return ids, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_degrees_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(GP.friend_degrees(spark, d), d, GP.FRIEND_DEGREES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(GP.friend_components(spark, d), d, GP.FRIEND_COMPONENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ids, out = _adjacency(spark, d)
    parent = {u: u for u in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in ids:
        for w in out[u]:
            a, b = find(u), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for u in ids:
        members.setdefault(find(u), []).append(u)
    want = {u: min(g) for g in members.values() for u in g}
    got = {r.user_id: r.component for r in GP.friend_components(spark, d).collect()}
    assert got == want


def test_components_on_chain_and_islands(spark):
    # Made-up ids: a long chain, a separate pair, an isolated vertex and an unknown friend.
    chain = [(f"c{i:02d}", [f"c{i + 1:02d}"]) for i in range(20)] + [("c20", [])]
    rows = chain + [("x1", ["x0"]), ("x0", []), ("solo", ["ghost"])]
    users = spark.createDataFrame(rows, "user_id string, friends array<string>")
    got = {r.user_id: r.component for r in G.connected_components(users).collect()}
    assert all(got[f"c{i:02d}"] == "c00" for i in range(21))
    assert got["x1"] == "x0" and got["solo"] == "solo" and "ghost" not in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ids, out = _adjacency(spark, d)
    n = len(ids)
    index = {u: i for i, u in enumerate(ids)}
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.zeros(n)
        dangling = 0.0
        for u in ids:
            if out[u]:
                share = r[index[u]] / len(out[u])
                for w in out[u]:
                    new[index[w]] += share
            else:
                dangling += r[index[u]]
        new = 0.15 / n + 0.85 * (new + dangling / n)
        done = np.max(np.abs(new - r) / new) < 1e-15
        r = new
        if done:
            break
    got = {row.user_id: row.rank for row in GP.reviewer_pagerank(spark, d).collect()}
    values = np.array([got[u] for u in ids])
    assert np.max(np.abs(values - r) / r) < 1e-6
    assert abs(values.sum() - 1.0) < 1e-9


def test_friend_overlap_by_hand(spark):
    users = spark.createDataFrame(
        [("a", ["b", "c", "a", None, "b"]), ("a", ["x"]), ("b", ["a"]), ("d", None), ("e", ["d"])], "user_id string, friends array<string>"
    )
    rows = [("a", "p"), ("a", "p"), ("a", "q"), ("b", "p"), ("x", "p"), ("c", "r"), ("d", "p"), (None, "q")]
    got = G.friend_overlap(users, spark.createDataFrame(rows, "user_id string, business_id string"))
    assert sorted(map(tuple, got.collect())) == [("a", 3, 2, 2, 1, 0.5), ("b", 1, 1, 1, 1, 1.0)]


def test_friend_overlap_matches_reference_sql(spark, odd_dir):
    assert_same(GP.reviewer_friend_overlap(spark, odd_dir), odd_dir, GP.FRIEND_OVERLAP_SQL)
