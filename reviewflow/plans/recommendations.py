"""What to watch next: similar movies and recommendations from the stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.operators import similar
from reviewflow.plans.common import tables


def also_reviewed_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each movie, the 10 movies whose reviewers overlap most with its own."""
    found = similar.also_reviewed(tables(spark, base_dir)("review_store"))
    return found.select("asin", "rank", "other_asin", "shared", "similarity")


_SIMILAR_CTE = """
rated AS (SELECT DISTINCT reviewerID, asin FROM review_store),
sizes AS (SELECT asin, count(*) AS n FROM rated GROUP BY ALL),
pairs AS (
  SELECT a.asin, b.asin AS other_asin, count(*) AS shared
  FROM rated a JOIN rated b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.asin, p.other_asin, p.shared, p.shared / (a.n + b.n - p.shared) AS similarity
  FROM pairs p JOIN sizes a ON p.asin = a.asin JOIN sizes b ON p.other_asin = b.asin
),
similar_movies AS (
  SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, shared DESC, other_asin) AS INTEGER) AS rank,
         other_asin, shared, similarity
  FROM scored QUALIFY rank <= 10
)"""

ALSO_REVIEWED_MOVIES_SQL = "WITH " + _SIMILAR_CTE + " SELECT * FROM similar_movies"


def reviewer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 10 movies for each reviewer, from those that resemble the movies they rated 4 or more."""
    stored = tables(spark, base_dir)("review_store")
    return similar.recommendations(stored, similar.also_reviewed(stored))


REVIEWER_RECOMMENDATIONS_SQL = (
    "WITH "
    + _SIMILAR_CTE
    + """,
liked AS (SELECT DISTINCT reviewerID, asin FROM review_store WHERE overall >= 4),
scores AS (
  SELECT l.reviewerID, s.other_asin AS asin, round(sum(s.similarity), 6) AS score
  FROM liked l JOIN similar_movies s ON l.asin = s.asin GROUP BY ALL
)
SELECT reviewerID, CAST(row_number() OVER (PARTITION BY reviewerID ORDER BY score DESC, asin) AS INTEGER) AS rank, asin, score
FROM scores c WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.reviewerID = c.reviewerID AND r.asin = c.asin)
QUALIFY rank <= 10"""
)
