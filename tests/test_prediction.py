"""Rating prediction beats the overall mean and the movies' own means on held-out ratings."""

import math

from pyspark.sql import functions as F

from reviewflow.operators.prediction import fit_rating_model, predict_ratings
from reviewflow.plans.prediction import rating_prediction, rating_prediction_accuracy
from reviewflow.tables import read_table


def rmse(df, col):
    return math.sqrt(df.select(F.avg((F.col(col) - F.col("overall")) ** 2)).first()[0])


def test_held_out_accuracy(spark, small_dir):
    base = read_table(spark, small_dir.replace("sf0.001", "sf0.01"), "review_store").select(
        F.col("id"), "reviewerID", "asin", "overall"
    )
    train, test = base.randomSplit([0.8, 0.2], seed=7)
    fitted = fit_rating_model(spark, train.select("reviewerID", "asin", "overall"))
    predicted = predict_ratings(fitted, test)
    assert predicted.count() == test.count()
    mean = train.agg(F.avg("overall")).first()[0]
    baseline = rmse(test.withColumn("m", F.lit(mean)), "m")
    assert rmse(predicted, "prediction") < baseline


def test_every_arriving_review_gets_a_prediction(spark, small_dir):
    out = rating_prediction(spark, small_dir)
    assert out.filter(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


def test_model_beats_both_averages(spark, small_dir):
    for folder in (small_dir, small_dir.replace("sf0.001", "sf0.01")):
        errors = rating_prediction_accuracy(spark, folder).collect()
        assert len(errors) == 1 and errors[0].n_held_out > 1000
        assert errors[0].model_rmse < min(errors[0].mean_rmse, errors[0].movie_mean_rmse)
