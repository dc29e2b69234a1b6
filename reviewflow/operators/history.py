"""Every version that a review ever had, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def review_versions(reviews: DataFrame) -> DataFrame:
    """One row per id and review time of ``reviews`` (id, reviewDateTime, overall), numbered in order of time.

    The highest rating given at one time counts. A version is valid until the
    id's next one; the last has no end. Repeats of a review add nothing, and
    arrival order doesn't matter.
    """
    versions = reviews.groupBy("id", F.col("reviewDateTime").alias("valid_from")).agg(F.max("overall").alias("overall"))
    order = Window.partitionBy("id").orderBy("valid_from")
    return versions.select(
        "id",
        F.row_number().over(order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "overall",
    )


def as_of(versions: DataFrame, moment) -> DataFrame:
    """The version of each review that was valid at a moment."""
    at = F.lit(moment).cast("timestamp")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
