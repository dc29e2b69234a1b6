"""Rating prediction: a shrunk bias baseline plus alternating least squares.

The baseline is the overall mean plus a movie bias and a reviewer bias, each
shrunk towards zero by ``shrink`` pseudo-reviews, so a movie or reviewer with
few ratings stays near the mean. ALS then learns reviewer and movie factors of
what the baseline leaves over. Reviewer and movie codes are numbered with a
JVM-side global row index over their distinct values, so no dictionary of
codes is built on the driver. Unseen reviewers or movies fall back to the
parts of the baseline that are known, so every review gets a prediction.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators.numbering import with_row_index
from reviewflow.session import checkpoint_root


def number_values(spark: SparkSession, values: DataFrame, name: str) -> DataFrame:
    """Give each distinct value of a one-column frame a dense integer index.

    The distinct values are checkpointed to the shared checkpoint folder first,
    which fixes their partition layout, then numbered JVM-side; the index is
    checkpointed too, so later stages never recompute it.
    """
    distinct = values.distinct().sortWithinPartitions(name).checkpoint()
    indexed = with_row_index(distinct, f"{name}_ix")
    return indexed.select(name, F.col(f"{name}_ix").cast("int").alias(f"{name}_ix")).checkpoint()


def fit_rating_model(spark: SparkSession, ratings: DataFrame, rank: int = 8, max_iter: int = 10,
                     reg: float = 0.5, shrink: float = 5.0, seed: int = 42):
    """Fit the baseline and the factors; returns the parts ``predict_ratings`` needs."""
    mu = ratings.agg(F.avg("overall")).first()[0]
    movie_bias = ratings.groupBy("asin").agg(
        (F.sum(F.col("overall") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(shrink))).alias("b_movie")
    )
    with_movie = ratings.join(movie_bias, "asin")
    reviewer_bias = with_movie.groupBy("reviewerID").agg(
        (F.sum(F.col("overall") - F.lit(mu) - F.col("b_movie")) / (F.count(F.lit(1)) + F.lit(shrink))).alias(
            "b_reviewer"
        )
    )
    checkpoint_root(spark)
    reviewers = number_values(spark, ratings.select("reviewerID"), "reviewerID")
    movies = number_values(spark, ratings.select("asin"), "asin")
    residual = (
        with_movie.join(reviewer_bias, "reviewerID")
        .join(reviewers, "reviewerID")
        .join(movies, "asin")
        .select(
            "reviewerID_ix",
            "asin_ix",
            (F.col("overall") - F.lit(mu) - F.col("b_movie") - F.col("b_reviewer")).cast("float").alias("residual"),
        )
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="reviewerID_ix",
        itemCol="asin_ix",
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    model = als.fit(residual)
    return {"model": model, "mu": mu, "movie_bias": movie_bias, "reviewer_bias": reviewer_bias,
            "reviewers": reviewers, "movies": movies}


def predict_ratings(fitted, reviews: DataFrame) -> DataFrame:
    """Predicted rating of each review (``id, reviewerID, asin, overall``)."""
    keyed = (
        reviews.join(fitted["reviewers"], "reviewerID", "left")
        .join(fitted["movies"], "asin", "left")
        .join(fitted["movie_bias"], "asin", "left")
        .join(fitted["reviewer_bias"], "reviewerID", "left")
    )
    scored = fitted["model"].transform(keyed.fillna(-1, subset=["reviewerID_ix", "asin_ix"]))
    factors = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    prediction = (
        F.lit(fitted["mu"])
        + F.coalesce(F.col("b_movie"), F.lit(0.0))
        + F.coalesce(F.col("b_reviewer"), F.lit(0.0))
        + factors
    )
    return scored.select("id", "reviewerID", "asin", "overall", prediction.cast("double").alias("prediction"))


def prediction_errors(predicted: DataFrame, ratings: DataFrame) -> DataFrame:
    """Root mean squared errors of predictions and of two plain averages of the training ``ratings``."""
    whole = ratings.agg(F.count(F.lit(1)).alias("n_train"), F.avg("overall").alias("mean"))
    movies = ratings.groupBy("asin").agg(F.avg("overall").alias("movie_mean"))
    # ``whole`` is one row.
    judged = predicted.join(movies, "asin", "left").join(F.broadcast(whole))
    error = lambda guess: F.sqrt(F.avg((guess - F.col("overall")) * (guess - F.col("overall"))))
    return judged.agg(
        F.max("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_held_out"),
        error(F.col("prediction")).alias("model_rmse"),
        error(F.col("mean")).alias("mean_rmse"),
        error(F.coalesce("movie_mean", "mean")).alias("movie_mean_rmse"),
    )
