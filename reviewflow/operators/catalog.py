"""The movie dimension and the enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.schemas import CATALOG_ATTRIBUTES, CURRENT_COLUMNS

DROPPED_ATTRIBUTES = ["categories", "related", "salesRank"]
# Order in which competing catalog rows of one movie code are compared.
PREFERENCE = ["title", "description", "imUrl", "price"]


def catalog_one_per_asin(catalog: DataFrame) -> DataFrame:
    """Prune the nested attributes and keep one attribute row per movie code.

    Rows with a NULL code are dropped (an empty code stays). Among rows of one
    code the greatest (title, description, imUrl, price) wins, NULL lowest.
    The catalog grows with the number of movies, not with the ratings.
    """
    best = F.max(F.struct(*PREFERENCE)).alias("b")
    return (
        catalog.drop(*[c for c in DROPPED_ATTRIBUTES if c in catalog.columns])
        .filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(best)
        .select("asin", *[F.col(f"b.{c}").alias(c) for c in ["title", "description", "imUrl", "price"]])
    )


def enrich_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join reviews to catalog rows of the same movie code.

    Reviews without a catalog row keep NULL attributes. The catalog is not
    deduplicated here: a code listed twice yields two rows. A review's own
    ``asin`` is kept and the catalog's dropped. Spark picks the join strategy;
    with adaptive execution a small catalog is broadcast after its size is
    measured, and a hot movie code is split across tasks by skew-join handling.
    """
    attrs = catalog.filter(F.col("asin").isNotNull()).select(
        F.col("asin").alias("_catalog_asin"), *CATALOG_ATTRIBUTES
    )
    joined = reviews.join(attrs, reviews["asin"] == attrs["_catalog_asin"], "left")
    return joined.drop("_catalog_asin")


def attach_catalog(reviews: DataFrame, catalog_one: DataFrame) -> DataFrame:
    """Give each review its movie's chosen catalog attributes; NULL when the movie has none.

    ``catalog_one`` holds one row per movie code, so the join never multiplies
    reviews. The result has the current table's columns.
    """
    attrs = catalog_one.select("asin", *CATALOG_ATTRIBUTES)
    return reviews.join(attrs, "asin", "left").select(*CURRENT_COLUMNS)


def missing_from_catalog(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews whose movie code matches no non-NULL catalog code."""
    codes = catalog.select("asin").filter(F.col("asin").isNotNull())
    return reviews.join(codes, "asin", "left_anti")
