"""Predict arriving reviews' ratings from the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators.prediction import fit_rating_model, predict_ratings, prediction_errors
from reviewflow.plans.common import arriving_reviews, tables


def rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn reviewer and movie factors from the stored table; predict each arriving review."""
    stored = tables(spark, base_dir)("review_store").select("reviewerID", "asin", "overall")
    fitted = fit_rating_model(spark, stored)
    return predict_ratings(fitted, arriving_reviews(spark, base_dir))


def rating_prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the learned model on arriving reviews, beside those of the mean and of each movie's mean."""
    stored = tables(spark, base_dir)("review_store").select("reviewerID", "asin", "overall")
    known = tables(spark, base_dir)("review_store").select("id")
    held_out = arriving_reviews(spark, base_dir).join(known, "id", "left_anti").filter(F.col("overall").between(1, 5))
    return prediction_errors(predict_ratings(fit_rating_model(spark, stored), held_out), stored)
