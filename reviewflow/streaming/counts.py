"""Running monthly rating counts per movie, kept in the stream's state.

A review key (reviewer, movie, review time) counts once, with its highest rating. The stream keeps
the distinct ratings of each key with the batch time at which they came; a key's best rating before
this batch and its best now give the change to its movie's month. Changes are logged per micro-batch
and summed on read, so redelivered records, replayed batches and restarts don't alter the totals.
State is spread by review key, so a hot movie never gathers in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewflow.functions.times import month_start, review_timestamp

KEY = ["reviewerID", "asin", "unixReviewTime"]
CHANGES = "batch_id bigint, attempt string, asin string, month date, d_total double, d_reviews bigint"


def rated_keys(reviews: DataFrame) -> DataFrame:
    """Per review key, its distinct ratings with the time of the batch that brought each."""
    new = reviews.select(*KEY, "overall").withColumn("at", F.current_timestamp()).dropDuplicates([*KEY, "overall"])
    return new.groupBy(*KEY).agg(F.collect_list(F.struct("at", "overall")).alias("ratings"))


def count_changes(keys: DataFrame) -> DataFrame:
    """What the keys that a batch touched change in their movies' months."""
    ratings = F.col("ratings")
    latest = F.array_max(F.transform(ratings, lambda r: r["at"]))
    best = lambda rows: F.array_max(F.transform(rows, lambda r: r["overall"]))
    moved = keys.withColumn("latest", latest).select(
        "asin",
        month_start(review_timestamp(F.col("unixReviewTime"))).alias("month"),
        best(ratings).alias("now"),
        best(F.filter(ratings, lambda r: r["at"] < F.col("latest"))).alias("before"),
    )
    return moved.groupBy("asin", "month").agg(
        F.sum(F.col("now") - F.coalesce("before", F.lit(0.0))).alias("d_total"),
        F.sum(F.col("before").isNull().cast("bigint")).alias("d_reviews"),
    )


def start_monthly_counts(reviews: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Log the changes of every micro-batch of reviews under ``path``."""

    def log(keys: DataFrame, batch_id: int) -> None:
        count_changes(keys).write.parquet(f"{path}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}")

    return (
        rated_keys(reviews).writeStream.outputMode("update").foreachBatch(log)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Average rating and review count per movie and UTC month so far; repeated attempts count once."""
    changes = spark.read.schema(CHANGES).parquet(path).groupBy("batch_id", "asin", "month").agg(
        F.max("d_total").alias("d_total"), F.max("d_reviews").alias("d_reviews")
    )
    totals = changes.groupBy("asin", "month").agg(F.sum("d_total").alias("total"), F.sum("d_reviews").alias("n_reviews"))
    return totals.select("asin", "month", F.round(F.col("total") / F.col("n_reviews"), 6).alias("avg_rating"), "n_reviews")
