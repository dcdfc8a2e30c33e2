"""Discovery jobs against brute force: reference SQL, or plain Python where SQL can't say it."""

from __future__ import annotations

from collections import Counter, deque
from itertools import permutations

import pyarrow as pa
import pytest

from revlens.operators import circles, competitors, search
from revlens.operators.current import current_reviews
from revlens.plans import discovery as D

from tests.helpers import assert_same

CASES = [
    (D.nearby_competitors, D.NEARBY_COMPETITORS_SQL),
    (D.business_recommendations, D.BUSINESS_RECOMMENDATIONS_SQL),
    (D.rating_when_written, D.RATING_WHEN_WRITTEN_SQL),
    (D.friend_clustering, D.FRIEND_CLUSTERING_SQL),
    (D.review_search, D.REVIEW_SEARCH_SQL),
    (D.review_bursts, D.REVIEW_BURSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_competitors_at_one_place_and_across_the_date_line(spark):
    rows = [(f"same{i:03d}", 0.0, 0.0, "Pizza, Bars" if i % 2 else "Bars", float(i % 3)) for i in range(300)]
    rows += [("west", 10.0, 180.0, "Bars", 1.0), ("east", 10.0, -179.999, "Bars", None), ("pole", 90.0, 5.0, "Bars", 1.0), ("near", 89.9999, -100.0, "Bars", 2.0)]
    got = competitors.nearby_competitors(spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories string, stars double"))
    found = {r["business_id"]: list(r)[1:] for r in got.collect()}
    assert found["same000"] == [299, 200, (100 * 1 + 100 * 2) / 299]
    assert found["west"] == [1, 0, None] and found["east"] == [1, None, 1.0]
    assert found["pole"] == [1, 1, 2.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_influencers_by_plain_search(spark, data_root, folder):
    users = spark.read.parquet(f"{data_root}/{folder}/reviewers.parquet")
    rows = users.select("user_id", "friends", "review_count").collect()
    links = {r.user_id: set() for r in rows}
    for r in rows:
        links[r.user_id] |= {f for f in r.friends or [] if f in links and f != r.user_id}
    for threshold in (1000, 100):
        sources = {r.user_id for r in rows if (r.review_count or 0) > threshold}
        expected = []
        for user in links:
            hops, waiting = {user: 0}, deque([user])
            while waiting:
                at = waiting.popleft()
                for f in links[at] - hops.keys():
                    hops[f] = hops[at] + 1
                    waiting.append(f)
            best = sorted((h, i) for i, h in hops.items() if i in sources)[:3]
            expected += [(user, n, i, h) for n, (h, i) in enumerate(best, 1)]
        assert sorted(map(tuple, circles.nearest_influencers(users, threshold=threshold).collect())) == sorted(expected)


@pytest.mark.parametrize("folder,share", [("sf0.01", 0.05), ("odd", 0.2)])
def test_category_paths_by_plain_count(spark, data_root, folder, share):
    data_dir = f"{data_root}/{folder}"
    categories = {}
    for r in spark.read.parquet(f"{data_dir}/businesses.parquet").collect():
        categories.setdefault(r.business_id, set()).update(c.strip(" ") for c in (r.categories or "").split(",") if c.strip(" "))
    found = {}
    for r in current_reviews(spark.read.parquet(f"{data_dir}/reviews.parquet")).where("user_id IS NOT NULL").collect():
        for c in categories.get(r.business_id, ()):
            dates = found.setdefault(r.user_id, {})
            dates[c] = min(r.date, dates.get(c, r.date))
    got = {tuple(r["path"]): (r["reviewers"], r["share"]) for r in D.category_paths(spark, data_dir, share).collect()}
    names = {c for dates in found.values() for c in dates}
    counts, paths = {}, [()]
    while paths:
        longer = [(*p, c) for p in paths for c in names - set(p)]
        level = Counter(p for d in found.values() for p in longer if all(c in d for c in p) and all(d[a] < d[b] for a, b in zip(p, p[1:])))
        paths = [p for p, n in level.items() if n / len(found) >= share]
        counts |= {p: (level[p], level[p] / len(found)) for p in paths}
    assert got == counts and counts


def test_search_ignores_case_and_word_order(spark, sf0001, tmp_path):
    path = str(tmp_path / "index")
    search.build_index(current_reviews(spark.read.parquet(f"{sf0001}/reviews.parquet")), path)
    word = spark.read.parquet(f"{path}/terms").orderBy("held", "term").first()["term"]
    phrases = [" ".join(p) for p in permutations(["the", word])] + [f"THE {word.upper()}!", "", "zzzz"]
    found = {}
    for r in search.search(spark, path, phrases).collect():
        found.setdefault(r["phrase"], []).append((r["rank"], r["review_id"], r["score"]))
    assert len(found) == 3 and len({tuple(sorted(v)) for v in found.values()}) == 1
    assert search.search(spark, path, []).collect() == []


def test_places_repeated_for_each_cube_are_not_broadcast(spark, sf0001):
    jobs = competitors.nearby_competitors(spark.read.parquet(f"{sf0001}/businesses.parquet"))
    jobs.collect()
    assert "SortMergeJoin [x#" in jobs._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_within_their_review():
    lists = pa.array([["b", "a", "b"], [], ["a"]], pa.list_(pa.string()))
    batch = pa.RecordBatch.from_arrays([pa.array(["r1", "r2", "r3"]), lists], names=["review_id", "terms"])
    got = {tuple(r.values()) for b in search.count_terms(iter([batch])) for r in b.to_pylist()}
    assert got == {("r1", 3, "a", 1), ("r1", 3, "b", 2), ("r3", 1, "a", 1)}
