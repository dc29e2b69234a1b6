"""Movies that share reviewers, and recommendations drawn from them.

Two movies are as similar as the reviewers of either that reviewed both. Pairs
are counted per reviewer and added up before the shuffle, under movie numbers,
which are much smaller than the codes. A reviewer of very
many movies makes very many pairs, so those movies are dealt into blocks and
each task pairs one block with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.session import checkpoint_root

BLOCK_MOVIES = 500


def numbered_movies(reviews: DataFrame) -> DataFrame:
    """Each reviewed movie's ``asin`` with a number ``movie``; numbers ascend with the codes."""
    checkpoint_root(reviews.sparkSession)
    ordered = reviews.select("asin").distinct().orderBy("asin").checkpoint()
    return ordered.withColumn("movie", F.monotonically_increasing_id())


def shared_reviewers(rated: DataFrame, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """Pairs ``movie < other`` with the number of reviewers they share, from distinct ``reviewerID, movie`` rows."""
    blocks = rated.groupBy("reviewerID").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_movies)).cast("int").alias("blocks"))
    placed = rated.join(blocks, "reviewerID")
    left = placed.select("reviewerID", F.pmod(F.xxhash64("movie"), "blocks").cast("int").alias("block"), "movie")
    right = placed.select("reviewerID", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("movie").alias("other"))
    pairs = left.join(right, ["reviewerID", "block"]).filter(F.col("movie") < F.col("other"))
    return pairs.groupBy("movie", "other").agg(F.count(F.lit(1)).alias("shared"))


def also_reviewed(reviews: DataFrame, k: int = 10, min_shared: int = 2, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """Per movie, the ``k`` others most similar by shared reviewers, from ``min_shared`` reviewers on."""
    movies = numbered_movies(reviews)
    rated = reviews.select("reviewerID", "asin").distinct().join(movies, "asin").select("reviewerID", "movie")
    sizes = rated.groupBy("movie").agg(F.count("reviewerID").alias("n"))
    found = (
        shared_reviewers(rated, block_movies)
        .filter(F.col("shared") >= min_shared)
        .join(sizes, "movie")
        .join(sizes.select(F.col("movie").alias("other"), F.col("n").alias("other_n")), "other")
        .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared")))
    )
    # Both directions from one row, so the pairs are counted once.
    ways = F.array(F.struct("movie", "other"), F.struct(F.col("other").alias("movie"), F.col("movie").alias("other")))
    both = found.select(F.explode(ways).alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")
    order = Window.partitionBy("movie").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    best = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    others = movies.select(F.col("movie").alias("other"), F.col("asin").alias("other_asin"))
    return best.join(movies, "movie").join(others, "other").select("asin", "rank", "other_asin", "similarity", "shared")


def recommendations(reviews: DataFrame, similar: DataFrame, k: int = 10, min_overall: float = 4) -> DataFrame:
    """Per reviewer, up to ``k`` movies they haven't reviewed that resemble those they liked."""
    liked = reviews.filter(F.col("overall") >= min_overall).select("reviewerID", "asin").distinct()
    listed = liked.join(similar.select("asin", "other_asin", "similarity"), "asin").select(
        "reviewerID", F.col("other_asin").alias("asin"), "similarity", F.lit(False).alias("reviewed")
    )
    known = reviews.filter(F.col("reviewerID").isNotNull()).select(
        "reviewerID", "asin", F.lit(None).cast("double").alias("similarity"), F.lit(True).alias("reviewed")
    )
    # Dealt by reviewer once, which serves the sums, the movies to leave out and the ranks.
    scores = (
        listed.unionByName(known)
        .repartition("reviewerID")
        .groupBy("reviewerID", "asin")
        .agg(F.round(F.sum("similarity"), 6).alias("score"), F.max("reviewed").alias("reviewed"))
        .filter(~F.col("reviewed"))
    )
    order = Window.partitionBy("reviewerID").orderBy(F.desc("score"), "asin")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("reviewerID", "rank", "asin", "score")
