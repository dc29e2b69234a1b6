"""Films behind catalog listings: DVD, Blu-ray, VHS and re-release listings share one title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.operators.ratings import DECIMALS

SPACE = r"[\t-\r ]"
# A title, then any number of final parts in brackets such as "(DVD)" or "[Import]".
EDITION_PARTS = rf"(?s)\A(.*?[^\t-\r ])(?:{SPACE}*(?:\([^()\[\]]*\)|\[[^()\[\]]*\]))+{SPACE}*\z"


def film_title(title: Column) -> Column:
    """The title without its final edition parts, for comparing: lower case, single spaces.

    A title that consists of parts in brackets alone keeps its first one. NULL if nothing but
    white space is there.
    """
    bare = F.regexp_replace(F.replace(title, F.lit("&amp;"), F.lit("&")), EDITION_PARTS, "$1")
    spaced = F.trim(F.regexp_replace(bare, f"{SPACE}+", " "))
    # These two letters are the only ones whose lower case depends on more than the letter.
    return F.nullif(F.lower(F.translate(spaced, "İΣ", "iσ")), F.lit(""))


def film_editions(reviews: DataFrame, catalog_one: DataFrame) -> DataFrame:
    """One row per film: its listings, and the mean of each reviewer's latest rating of any of them.

    ``catalog_one`` has one row per asin. A listing without a title is a film of its own. Reviews are
    combined per film and reviewer before they meet in one film, so a much reviewed film is spread.
    """
    title = film_title(F.col("title"))
    listings = reviews.select("asin").distinct().join(catalog_one.select("asin", "title"), "asin", "left")
    listings = listings.select("asin", F.struct(title.alias("title"), F.when(title.isNull(), F.col("asin")).alias("own")).alias("key"))
    latest = (
        reviews.join(listings, "asin")
        .groupBy("key", "reviewerID")
        .agg(F.max(F.struct("reviewDateTime", "overall")).alias("latest"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_reviewers"), F.round(F.avg("latest.overall"), DECIMALS).alias("avg_rating"))
    )
    films = listings.groupBy("key").agg(F.array_sort(F.collect_list("asin")).alias("listings"))
    return films.join(latest, "key").select(F.col("listings")[0].alias("film"), "listings", "n_reviewers", "avg_rating")
