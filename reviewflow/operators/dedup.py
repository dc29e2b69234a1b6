"""Duplicate handling.

``dedup_reviews`` collapses exact repeats of one review (same reviewer, movie
and time; the highest rating wins). ``latest_review`` keeps one row per review
id, the net effect of upserting every review in review-time order. Both are
plain aggregations, so Spark combines map-side before the shuffle and a hot
movie or reviewer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.times import review_id, review_timestamp

REVIEW_KEY = ["reviewerID", "asin", "unixReviewTime"]


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (reviewerID, asin, unixReviewTime) with the highest overall."""
    return reviews.groupBy(*REVIEW_KEY).agg(F.max("overall").alias("overall"))


def duplicate_conflicts(reviews: DataFrame) -> DataFrame:
    """Review keys seen with at least two different ratings."""
    return (
        reviews.groupBy(*REVIEW_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("overall").alias("n_ratings"),
            F.min("overall").alias("min_overall"),
            F.max("overall").alias("max_overall"),
        )
        .filter(F.col("n_ratings") >= 2)
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per id: the latest time, then the highest rating, then the greatest reviewer.

    Taking the maximum of (time, overall, reviewerID, asin) per id gives the
    same row as deduplicating first, so one aggregation does both.
    """
    best = F.max(F.struct("unixReviewTime", "overall", "reviewerID", "asin")).alias("b")
    return (
        reviews.withColumn("id", review_id(F.col("reviewerID"), F.col("asin")))
        .groupBy("id")
        .agg(best)
        .select(
            "id",
            F.col("b.reviewerID").alias("reviewerID"),
            F.col("b.asin").alias("asin"),
            review_timestamp(F.col("b.unixReviewTime")).alias("reviewDateTime"),
            F.col("b.overall").alias("overall"),
        )
    )
