"""Finding businesses, reviews and people: recommendations, competitors, search, circles, bursts and paths.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import bursts, category_paths as paths, circles, competitors, displayed_rating, recommendations, search
from revlens.operators.current import current_reviews
from revlens.plans.review_tables import CURRENT_REVIEWS_CTE
from revlens.session import scratch_path
from revlens.sources.tables import read_table

SEARCH_PHRASES = ("rude slow waiter", "Best ramen downtown", "crème brûlée", "vegan sushi")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reviews(read_table(spark, data_dir, "reviews"))


def nearby_competitors(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    return competitors.nearby_competitors(read_table(spark, data_dir, "businesses"), radius_km)


def business_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    users, businesses = (read_table(spark, data_dir, t) for t in ("reviewers", "businesses"))
    return recommendations.recommended_businesses(users, businesses, _current(spark, data_dir), k)


def rating_when_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return displayed_rating.rating_when_written(read_table(spark, data_dir, "reviews"))


def friend_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return circles.friend_clustering(read_table(spark, data_dir, "reviewers"))


def nearest_influencers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return circles.nearest_influencers(read_table(spark, data_dir, "reviewers"), k)


def review_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES, k: int = 10) -> DataFrame:
    """Build the index of the current reviews in the checkpoint folder, then answer the phrases from it."""
    path = scratch_path(spark, "review-index")
    search.build_index(_current(spark, data_dir), path)
    return search.search(spark, path, phrases, k)


def review_bursts(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    return bursts.review_bursts(_current(spark, data_dir), factor)


def category_paths(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    return paths.category_paths(read_table(spark, data_dir, "businesses"), _current(spark, data_dir), min_share)


# Reference SQL (DuckDB), by brute force over all pairs of businesses.
NEARBY_COMPETITORS_SQL = """
WITH cats AS (
  SELECT business_id, list(DISTINCT trim(c)) AS categories
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses) WHERE trim(c) <> '' GROUP BY ALL
),
b AS (
  SELECT business_id, min((latitude, longitude)) AS place, max(stars) AS stars, any_value(c.categories) AS categories
  FROM businesses LEFT JOIN cats c USING (business_id) GROUP BY business_id
),
p AS (SELECT business_id, stars, categories, radians(place[1]) AS lat, radians(place[2]) AS lon FROM b)
SELECT a.business_id, count(o.business_id)::BIGINT AS competitors,
       CASE WHEN a.stars IS NOT NULL THEN count(*) FILTER (o.stars > a.stars) END::BIGINT AS better_rated, avg(o.stars) AS mean_stars
FROM p a LEFT JOIN p o ON a.business_id <> o.business_id AND list_has_any(a.categories, o.categories)
  AND 2 * 6371 * asin(sqrt(sin((o.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(o.lat) * sin((o.lon - a.lon) / 2) ** 2)) <= 0.5
GROUP BY a.business_id, a.stars
"""

# Reference SQL (DuckDB) for recommendations through friends.
BUSINESS_RECOMMENDATIONS_SQL = CURRENT_REVIEWS_CTE + """
, e AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM reviewers) WHERE f <> user_id),
likes AS (SELECT DISTINCT user_id AS f, business_id FROM cur WHERE stars >= 4 AND business_id IN (SELECT business_id FROM businesses)),
c AS (SELECT e.user_id, business_id, count(*) AS friends FROM e JOIN likes USING (f) GROUP BY ALL HAVING count(*) >= 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, n DESC, business_id)::INTEGER AS rank, business_id, friends::BIGINT AS friends
FROM c JOIN (SELECT business_id, count(*) AS n FROM cur GROUP BY ALL) USING (business_id)
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.user_id = c.user_id AND cur.business_id = c.business_id)
QUALIFY rank <= 10
"""

# Reference SQL (DuckDB): every review against all versions shown at its moment.
RATING_WHEN_WRITTEN_SQL = CURRENT_REVIEWS_CTE + """
, v AS (
  SELECT review_id, business_id, stars, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY review_id ORDER BY ingested_at) AS valid_to
  FROM (SELECT DISTINCT review_id, business_id, stars, ingested_at FROM reviews)
)
SELECT c.review_id, c.business_id, c.stars, c.date, count(v.review_id)::BIGINT AS reviews_shown, avg(v.stars) AS mean_shown
FROM cur c LEFT JOIN v ON v.business_id = c.business_id AND v.review_id <> c.review_id
  AND v.valid_from <= c.date AND (v.valid_to IS NULL OR v.valid_to > c.date)
GROUP BY ALL
"""

# Reference SQL (DuckDB) for friendship triangles.
FRIEND_CLUSTERING_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM reviewers),
l AS (SELECT DISTINCT user_id AS a, f AS b FROM (SELECT user_id, unnest(friends) AS f FROM reviewers) WHERE f <> user_id AND f IN (SELECT user_id FROM u)),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
t AS (SELECT x.a AS user_id, count(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY ALL),
d AS (SELECT a AS user_id, count(*) AS n FROM e GROUP BY ALL)
SELECT user_id, coalesce(d.n, 0)::BIGINT AS friends, coalesce(t.n, 0)::BIGINT AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM u LEFT JOIN d USING (user_id) LEFT JOIN t USING (user_id)
"""

# Reference SQL (DuckDB) for the answers to the default phrases.
REVIEW_SEARCH_SQL = CURRENT_REVIEWS_CTE + r"""
, d AS (SELECT review_id, list_transform(regexp_extract_all(text, '\p{L}+'), lambda x: lower(x)) AS terms FROM cur WHERE text IS NOT NULL),
s AS (SELECT count(*) AS docs, avg(len(terms)) AS mean FROM d),
p AS (SELECT review_id, len(terms) AS len, unnest(terms) AS term FROM d),
f AS (SELECT review_id, len, term, count(*) AS f FROM p GROUP BY ALL),
w AS (SELECT term, ln(1 + (docs - count(*) + 0.5) / (count(*) + 0.5)) AS weight FROM f, s GROUP BY term, docs),
q AS (
  SELECT DISTINCT phrase, lower(unnest(regexp_extract_all(phrase, '\p{L}+'))) AS term
  FROM (VALUES ('rude slow waiter'), ('Best ramen downtown'), ('crème brûlée'), ('vegan sushi')) t(phrase)
),
r AS (
  SELECT phrase, review_id, round(sum(weight * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM q JOIN f USING (term) JOIN w USING (term), s GROUP BY ALL
)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id)::INTEGER AS rank, review_id, score FROM r QUALIFY rank <= 10
"""

# Reference SQL (DuckDB): every stretch between two days with reviews.
REVIEW_BURSTS_SQL = CURRENT_REVIEWS_CTE + """
, d AS (SELECT business_id, date::DATE AS day, count(*) AS n FROM cur GROUP BY ALL),
b AS (SELECT business_id, sum(n) AS r, max(day) - min(day) + 1 AS days FROM d GROUP BY ALL),
s AS (
  SELECT x.business_id, x.day AS first_day, y.day AS last_day, sum(z.n) AS n, any_value(r) AS r, any_value(days) AS days
  FROM d x JOIN d y ON y.business_id = x.business_id AND y.day >= x.day
  JOIN d z ON z.business_id = x.business_id AND z.day BETWEEN x.day AND y.day JOIN b ON b.business_id = x.business_id GROUP BY 1, 2, 3
),
best AS (
  SELECT *, n * days - 2 * r * (last_day - first_day + 1) AS level FROM s
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY level DESC, first_day, last_day) = 1
)
SELECT t.business_id, first_day, last_day, n::BIGINT AS reviews, level / days AS score,
       avg(stars) FILTER (date::DATE BETWEEN first_day AND last_day) AS mean_stars,
       avg(stars) FILTER (date::DATE NOT BETWEEN first_day AND last_day) AS usual_stars
FROM best t JOIN cur USING (business_id) WHERE level > 0 GROUP BY ALL
"""
