"""Friendship-graph jobs over the ``reviewers`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import graph
from revlens.sources.tables import read_table


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_degrees(read_table(spark, data_dir, "reviewers"))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(read_table(spark, data_dir, "reviewers"))


def reviewer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(read_table(spark, data_dir, "reviewers"))


def reviewer_friend_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_overlap(read_table(spark, data_dir, "reviewers"), read_table(spark, data_dir, "reviews"))


# Reference SQL (DuckDB) for what reviewers and their friends have in common.
FRIEND_OVERLAP_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM reviewers) WHERE f <> user_id
),
b AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL),
c AS (
  SELECT e.user_id, f, business_id FROM e JOIN b mine USING (user_id)
  JOIN b theirs USING (business_id) WHERE theirs.user_id = f
)
SELECT user_id, (SELECT count(*) FROM e WHERE e.user_id = c.user_id)::BIGINT AS friends,
       count(DISTINCT f)::BIGINT AS overlapping_friends,
       (SELECT count(*) FROM b WHERE b.user_id = c.user_id)::BIGINT AS businesses,
       count(DISTINCT business_id)::BIGINT AS shared_businesses,
       count(DISTINCT business_id) / (SELECT count(*) FROM b WHERE b.user_id = c.user_id) AS overlap
FROM c GROUP BY user_id
"""

# Reference SQL (DuckDB) for the degree counts.
FRIEND_DEGREES_SQL = """
WITH v AS (SELECT DISTINCT user_id AS id FROM reviewers),
e AS (
  SELECT DISTINCT user_id AS src, f AS dst
  FROM (SELECT user_id, unnest(friends) AS f FROM reviewers)
  WHERE f IS NOT NULL AND f <> user_id
)
SELECT v.id AS user_id,
  (SELECT count(*) FROM e WHERE e.src = v.id)::BIGINT AS listed,
  (SELECT count(*) FROM e WHERE e.dst = v.id AND e.src IN (SELECT id FROM v))::BIGINT AS listed_by,
  (SELECT count(*) FROM e JOIN e r ON r.src = e.dst AND r.dst = e.src WHERE e.src = v.id)::BIGINT AS mutual,
  (SELECT count(*) FROM e WHERE e.src = v.id AND e.dst NOT IN (SELECT id FROM v))::BIGINT AS unknown
FROM v
"""

# Reference SQL (DuckDB) for communities: every vertex's reachable set by
# recursion over undirected edges, then its smallest member.  Quadratic in a
# component's size, so meant for small test tables only.
FRIEND_COMPONENTS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT user_id AS id FROM reviewers),
e AS (
  SELECT DISTINCT user_id AS src, f AS dst
  FROM (SELECT user_id, unnest(friends) AS f FROM reviewers)
  WHERE f IS NOT NULL AND f <> user_id AND f IN (SELECT id FROM v)
),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(id, other) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.id, u.dst FROM reach r JOIN u ON u.src = r.other
)
SELECT id AS user_id, min(other) AS component FROM reach GROUP BY id
"""
