"""Similar-pair jobs over the ``reviews`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import similarity
from revlens.operators.current import current_reviews
from revlens.sources.tables import read_table


def similar_businesses(
    spark: SparkSession, data_dir: str, min_common: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    return similarity.similar_businesses(read_table(spark, data_dir, "reviews"), min_common, min_jaccard)


def near_duplicate_reviews(spark: SparkSession, data_dir: str, min_similarity: float = 0.8) -> DataFrame:
    return similarity.near_duplicate_reviews(
        current_reviews(read_table(spark, data_dir, "reviews")), min_similarity
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_groups(current_reviews(read_table(spark, data_dir, "reviews")))


# Reference SQL (DuckDB): audience overlaps by brute force.
SIMILAR_BUSINESSES_SQL = """
WITH aud AS (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS n FROM aud GROUP BY business_id),
common AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*)::BIGINT AS common
  FROM aud a JOIN aud b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY 1, 2
)
SELECT business_a, business_b, common, common / (na.n + nb.n - common) AS jaccard
FROM common JOIN n na ON na.business_id = business_a JOIN n nb ON nb.business_id = business_b
WHERE common >= 5 AND common / (na.n + nb.n - common) >= 0.2
"""

# Reference SQL (DuckDB): every pair of current reviews whose 5-term shingle
# sets have a Jaccard similarity of at least 0.8, by brute force over shared
# shingles.
NEAR_DUPLICATE_REVIEWS_SQL = r"""
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
t AS (
  SELECT review_id, regexp_extract_all(lower(text), '\p{L}+') AS terms FROM cur WHERE text IS NOT NULL
),
sh AS (
  SELECT DISTINCT review_id, array_to_string(terms[i:i + 4], ' ') AS shingle
  FROM t, range(1, len(terms) - 3) AS r(i)
  WHERE len(terms) >= 5
),
n AS (SELECT review_id, count(*) AS n FROM sh GROUP BY review_id),
common AS (
  SELECT a.review_id AS review_a, b.review_id AS review_b, count(*) AS c
  FROM sh a JOIN sh b ON a.shingle = b.shingle AND a.review_id < b.review_id
  GROUP BY 1, 2
)
SELECT review_a, review_b, c / (na.n + nb.n - c) AS similarity
FROM common JOIN n na ON na.review_id = review_a JOIN n nb ON nb.review_id = review_b
WHERE c / (na.n + nb.n - c) >= 0.8
"""
