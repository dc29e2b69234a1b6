"""Rating analytics over the current review table.

Averages are rounded to 6 decimals (halves away from zero) before ranking, so
floating-point summation order never decides a rank. Ties go to the movie with
more reviews, then to the smaller movie code. Monthly work starts with one
aggregation per (asin, month); a hot movie is combined map-side before the
shuffle. Top-k per month uses a window with a rank limit, which Spark runs as
a partial limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.times import month_start

DECIMALS = 6


def _month(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value.replace(day=1)
    return dt.date.fromisoformat(value[:10]).replace(day=1)


def _add_months(day: dt.date, n: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def month_window(month: str | dt.date, before: int = 0) -> tuple[Column, Column]:
    """UTC instants bounding ``before`` months ahead of ``month`` through its end.

    Filtering review time on this range reaches the Parquet scan as pushed
    filters, unlike a filter on a derived month column.
    """
    start = _add_months(_month(month), -before)
    end = _add_months(_month(month), 1)
    lo = F.lit(dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc))
    hi = F.lit(dt.datetime(end.year, end.month, 1, tzinfo=dt.timezone.utc))
    return lo, hi


def in_months(reviews: DataFrame, month: str | dt.date, before: int = 0) -> DataFrame:
    lo, hi = month_window(month, before)
    return reviews.filter((F.col("reviewDateTime") >= lo) & (F.col("reviewDateTime") < hi))


def monthly_sums(reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per (asin, month): rating total, review count and the unrounded mean."""
    return (
        reviews.groupBy("asin", month_start(F.col("reviewDateTime"), zone).alias("month"))
        .agg(F.sum("overall").alias("total"), F.count(F.lit(1)).alias("n_reviews"))
        .withColumn("avg_raw", F.col("total") / F.col("n_reviews"))
    )


def monthly_avg_rating(reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Average rating and review count per movie and calendar month."""
    return monthly_sums(reviews, zone).select(
        "asin", "month", F.round("avg_raw", DECIMALS).alias("avg_rating"), "n_reviews"
    )


def month_over_month(reviews: DataFrame) -> DataFrame:
    """Change against the previous calendar month; a gap month gives no row."""
    return changes_from_sums(monthly_sums(reviews))


def changes_from_sums(m: DataFrame) -> DataFrame:
    """``month_over_month`` from per-(asin, month) sums already computed."""
    w = Window.partitionBy("asin").orderBy("month")
    prev = m.select(
        "asin",
        "month",
        "avg_raw",
        "n_reviews",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("avg_raw").over(w).alias("prev_raw"),
    )
    return prev.filter(F.col("prev_month") == F.add_months(F.col("month"), -1)).select(
        "asin",
        "month",
        F.round("avg_raw", DECIMALS).alias("avg_rating"),
        F.round("prev_raw", DECIMALS).alias("prev_avg"),
        F.round(F.col("avg_raw") - F.col("prev_raw"), DECIMALS).alias("delta"),
        "n_reviews",
    )


def cumulative_avg_rating(reviews: DataFrame) -> DataFrame:
    """Each movie's average over all its reviews up to and including each reviewed month."""
    m = monthly_sums(reviews)
    w = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    run = m.select(
        "asin",
        "month",
        F.sum("total").over(w).alias("run_total"),
        F.sum("n_reviews").over(w).alias("run_n"),
    )
    return run.select(
        "asin",
        "month",
        F.round(F.col("run_total") / F.col("run_n"), DECIMALS).alias("avg_rating"),
        F.col("run_n").alias("n_reviews"),
    )


def top_order() -> list[Column]:
    return [F.col("avg_rating").desc(), F.col("n_reviews").desc(), F.col("asin").asc()]


def bottom_order() -> list[Column]:
    return [F.col("avg_rating").asc(), F.col("n_reviews").desc(), F.col("asin").asc()]


def improved_order() -> list[Column]:
    return [F.col("delta").desc(), F.col("n_reviews").desc(), F.col("asin").asc()]


def rank_per_month(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every month under ``order``, numbered from 1."""
    w = Window.partitionBy("month").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1 (a distributed top-k)."""
    first = rows.orderBy(*order).limit(k)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_movies(reviews: DataFrame, month, k: int = 5, min_reviews: int = 1) -> DataFrame:
    m = monthly_avg_rating(in_months(reviews, month)).filter(F.col("n_reviews") >= min_reviews)
    return top_k(m, top_order(), k).select("rank", "asin", "avg_rating", "n_reviews")


def bottom_movies(reviews: DataFrame, month, k: int = 5, min_reviews: int = 1) -> DataFrame:
    m = monthly_avg_rating(in_months(reviews, month)).filter(F.col("n_reviews") >= min_reviews)
    return top_k(m, bottom_order(), k).select("rank", "asin", "avg_rating", "n_reviews")


def most_improved_movies(reviews: DataFrame, month, k: int = 5) -> DataFrame:
    mom = month_over_month(in_months(reviews, month, before=1))
    cand = mom.filter((F.col("month") == F.lit(_month(month))) & (F.col("delta") > 0))
    return top_k(cand, improved_order(), k).select(
        "rank", "asin", "delta", "prev_avg", "avg_rating", "n_reviews"
    )


def month_answers(reviews: DataFrame, month, k: int = 5) -> DataFrame:
    """Top, bottom and most improved movies of ``month`` from one aggregation.

    A single scan of the month and the month before feeds all three rankings.
    Returns ``question, rank, asin, value, n_reviews``.
    """
    sums = monthly_sums(in_months(reviews, month, before=1))
    this = sums.filter(F.col("month") == F.lit(_month(month))).select(
        "asin", F.round("avg_raw", DECIMALS).alias("avg_rating"), "n_reviews"
    )
    improved = changes_from_sums(sums).filter(
        (F.col("month") == F.lit(_month(month))) & (F.col("delta") > 0)
    )
    parts = [
        ("top", top_k(this, top_order(), k), "avg_rating"),
        ("bottom", top_k(this, bottom_order(), k), "avg_rating"),
        ("improved", top_k(improved, improved_order(), k), "delta"),
    ]
    out = None
    for question, ranked, value in parts:
        rows = ranked.select(F.lit(question).alias("question"), "rank", "asin", F.col(value).alias("value"), "n_reviews")
        out = rows if out is None else out.unionByName(rows)
    return out


def top_movies_every_month(reviews: DataFrame, k: int = 5, min_reviews: int = 1) -> DataFrame:
    m = monthly_avg_rating(reviews).filter(F.col("n_reviews") >= min_reviews)
    return rank_per_month(m, top_order(), k).select("month", "rank", "asin", "avg_rating", "n_reviews")


def bottom_movies_every_month(reviews: DataFrame, k: int = 5, min_reviews: int = 1) -> DataFrame:
    m = monthly_avg_rating(reviews).filter(F.col("n_reviews") >= min_reviews)
    return rank_per_month(m, bottom_order(), k).select("month", "rank", "asin", "avg_rating", "n_reviews")


def most_improved_every_month(reviews: DataFrame, k: int = 5) -> DataFrame:
    cand = month_over_month(reviews).filter(F.col("delta") > 0)
    return rank_per_month(cand, improved_order(), k).select(
        "month", "rank", "asin", "delta", "prev_avg", "avg_rating", "n_reviews"
    )


def top_movies_cumulative(reviews: DataFrame, month, k: int = 5) -> DataFrame:
    """Best movies by the average of all their reviews up to the end of ``month``.

    That is each movie's cumulative row at its latest month not after ``month``,
    computed directly as one aggregation over reviews before the month's end.
    """
    _, hi = month_window(month)
    upto = reviews.filter(F.col("reviewDateTime") < hi).groupBy("asin").agg(
        F.round(F.avg("overall"), DECIMALS).alias("avg_rating"), F.count(F.lit(1)).alias("n_reviews")
    )
    return top_k(upto, top_order(), k).select("rank", "asin", "avg_rating", "n_reviews")


def movie_rating_summary(reviews: DataFrame, catalog_one: DataFrame) -> DataFrame:
    """All-time summary per movie with its catalog title and price.

    Both sides are keyed by asin, so the join reuses the aggregation's
    partitioning.
    """
    s = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.round(F.avg("overall"), DECIMALS).alias("avg_rating"),
        F.min("reviewDateTime").alias("first_review"),
        F.max("reviewDateTime").alias("last_review"),
    )
    return s.join(catalog_one.select("asin", "title", "price"), "asin", "left")


def approx_distinct_reviewers_monthly(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per month, with the exact count of reviews."""
    return reviews.groupBy(month_start(F.col("reviewDateTime")).alias("month")).agg(
        F.approx_count_distinct("reviewerID", rsd).cast("double").alias("approx_reviewers"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def approx_monthly_median_rating(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of movies' monthly averages, per month."""
    m = monthly_avg_rating(reviews)
    return m.groupBy("month").agg(
        F.percentile_approx("avg_rating", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("n_movies"),
    )


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_review_count_quantiles(reviews: DataFrame) -> DataFrame:
    """Quantiles of reviews per movie, and the maximum.

    Movies are counted per number of reviews; that table has at most one row per distinct count, and
    a running sum over it gives the quantiles exactly.
    """
    per_count = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).groupBy("n").agg(F.count(F.lit(1)).alias("movies"))
    whole = Window.partitionBy()
    ranked = per_count.select(
        "n",
        F.max("n").over(whole).alias("max_count"),
        F.sum("movies").over(Window.orderBy("n")).alias("up_to"),
        F.sum("movies").over(whole).alias("all"),
    )
    asked = F.explode(F.array(*[F.lit(q) for q in QUANTILES])).alias("q")
    return ranked.select("*", asked).filter(F.col("up_to") >= F.col("q") * F.col("all")).groupBy("q", "max_count").agg(
        F.min("n").cast("double").alias("value")
    ).select("q", "value", "max_count")


def reviewer_activity_monthly(reviews: DataFrame) -> DataFrame:
    """Per month: reviews, reviewers, and how much of the month its busiest reviewer wrote.

    Counted per (month, reviewer) first, so one reviewer active everywhere is
    combined map-side rather than gathered in one task.
    """
    per = reviews.groupBy(month_start(F.col("reviewDateTime")).alias("month"), "reviewerID").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_reviewers"),
        F.max("n").alias("top_reviewer_reviews"),
    ).withColumn("top_reviewer_share", F.round(F.col("top_reviewer_reviews") / F.col("n_reviews"), DECIMALS))


def rating_distribution_monthly(reviews: DataFrame) -> DataFrame:
    """Per month and rating value: how many reviews gave it and their share of the month."""
    per = reviews.groupBy(month_start(F.col("reviewDateTime")).alias("month"), "overall").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    month_total = F.sum("n_reviews").over(Window.partitionBy("month"))
    return per.withColumn("share", F.round(F.col("n_reviews") / month_total, DECIMALS))


def movie_rating_trend(reviews: DataFrame, min_months: int = 3) -> DataFrame:
    """Per movie, the least-squares slope of its monthly average rating, in rating points per year.

    Months are numbered on a calendar axis, so gap months stretch the axis
    rather than being skipped. Only movies with at least ``min_months``
    reviewed months get a slope. One aggregation over the per-(asin, month)
    rows; a hot movie contributes a few hundred monthly rows at most.
    """
    m = monthly_sums(reviews)
    x = (F.year("month") * 12 + F.month("month")).cast("double") / F.lit(12.0)
    per = m.select("asin", x.alias("x"), "avg_raw", "n_reviews")
    return (
        per.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.sum("n_reviews").alias("n_reviews"),
            F.regr_slope(F.col("avg_raw"), F.col("x")).alias("slope"),
        )
        .filter(F.col("n_months") >= min_months)
        .select("asin", "n_months", "n_reviews", F.round("slope", DECIMALS).alias("slope_per_year"))
    )
