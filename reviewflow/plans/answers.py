"""Monthly rating answers over the current review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import films, ratings
from reviewflow.operators.catalog import catalog_one_per_asin
from reviewflow.plans.common import CATALOG_ONE_CTE, MONTHLY_CTE, REPORT_MONTH, tables


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables(spark, base_dir)("review_store")


def monthly_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rating and review count per movie and UTC calendar month."""
    return ratings.monthly_avg_rating(_store(spark, base_dir))


MONTHLY_AVG_RATING_SQL = (
    "WITH " + MONTHLY_CTE + " SELECT asin, month, round(avg_raw, 6) AS avg_rating, n_reviews FROM monthly"
)


def monthly_avg_in_zone(spark: SparkSession, base_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Monthly averages with months taken as local time in ``zone``."""
    return ratings.monthly_avg_rating(_store(spark, base_dir), zone=zone)


MONTHLY_AVG_IN_ZONE_SQL = """
SELECT asin, CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'America/New_York') AS DATE) AS month,
       round(avg(overall), 6) AS avg_rating, count(*) AS n_reviews
FROM review_store GROUP BY ALL"""


def cumulative_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's average over all reviews up to and including each reviewed month."""
    return ratings.cumulative_avg_rating(_store(spark, base_dir))


CUMULATIVE_AVG_RATING_SQL = """
WITH m AS (
  SELECT asin, CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(overall) AS total, count(*) AS n
  FROM review_store GROUP BY ALL
)
SELECT asin, month,
       round(sum(total) OVER w / sum(n) OVER w, 6) AS avg_rating, sum(n) OVER w AS n_reviews
FROM m WINDOW w AS (PARTITION BY asin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each movie's monthly average against the previous calendar month."""
    return ratings.month_over_month(_store(spark, base_dir))


MOM_CTE = (
    MONTHLY_CTE
    + """,
mom AS (
  SELECT c.asin, c.month, round(c.avg_raw, 6) AS avg_rating, round(p.avg_raw, 6) AS prev_avg,
         round(c.avg_raw - p.avg_raw, 6) AS delta, c.n_reviews
  FROM monthly c JOIN monthly p ON c.asin = p.asin AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
)"""
)

MONTH_OVER_MONTH_SQL = "WITH " + MOM_CTE + " SELECT * FROM mom"


def month_rows_sql(order: str, where: str = "", k: int = 5) -> str:
    return f"""
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY {order}) AS INTEGER) AS rank,
         asin, round(avg_raw, 6) AS avg_rating, n_reviews
  FROM monthly {where})
WHERE rank <= {k}"""


TOP_ORDER_SQL = "round(avg_raw, 6) DESC, n_reviews DESC, asin"
BOTTOM_ORDER_SQL = "round(avg_raw, 6) ASC, n_reviews DESC, asin"
IMPROVED_ORDER_SQL = "delta DESC, n_reviews DESC, asin"


def top_movies(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` movies with the highest average rating in ``month``."""
    return ratings.top_movies(_store(spark, base_dir), month, k=k)


TOP_MOVIES_SQL = (
    "WITH "
    + MONTHLY_CTE
    + f" SELECT rank, asin, avg_rating, n_reviews FROM ({month_rows_sql(TOP_ORDER_SQL)}) "
    + f"WHERE month = DATE '{REPORT_MONTH}'"
)


def bottom_movies(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` movies with the lowest average rating in ``month``."""
    return ratings.bottom_movies(_store(spark, base_dir), month, k=k)


BOTTOM_MOVIES_SQL = (
    "WITH "
    + MONTHLY_CTE
    + f" SELECT rank, asin, avg_rating, n_reviews FROM ({month_rows_sql(BOTTOM_ORDER_SQL)}) "
    + f"WHERE month = DATE '{REPORT_MONTH}'"
)


def most_improved_movies(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` movies whose monthly average rose most over the previous calendar month."""
    return ratings.most_improved_movies(_store(spark, base_dir), month, k=k)


IMPROVED_ROWS = """
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY delta DESC, n_reviews DESC, asin) AS INTEGER) AS rank,
         asin, delta, prev_avg, avg_rating, n_reviews
  FROM mom WHERE delta > 0)
WHERE rank <= 5"""

MOST_IMPROVED_MOVIES_SQL = (
    "WITH "
    + MOM_CTE
    + f" SELECT rank, asin, delta, prev_avg, avg_rating, n_reviews FROM ({IMPROVED_ROWS}) "
    + f"WHERE month = DATE '{REPORT_MONTH}'"
)


def top_movies_every_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 highest-rated movies of every month."""
    return ratings.top_movies_every_month(_store(spark, base_dir))


TOP_MOVIES_EVERY_MONTH_SQL = "WITH " + MONTHLY_CTE + month_rows_sql(TOP_ORDER_SQL)


def bottom_movies_every_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 lowest-rated movies of every month."""
    return ratings.bottom_movies_every_month(_store(spark, base_dir))


BOTTOM_MOVIES_EVERY_MONTH_SQL = "WITH " + MONTHLY_CTE + month_rows_sql(BOTTOM_ORDER_SQL)


def most_improved_every_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 most improved movies of every month."""
    return ratings.most_improved_every_month(_store(spark, base_dir))


MOST_IMPROVED_EVERY_MONTH_SQL = "WITH " + MOM_CTE + IMPROVED_ROWS


def top_bottom_min_reviews(
    spark: SparkSession, base_dir: str, month: str = REPORT_MONTH, min_reviews: int = 10
) -> DataFrame:
    """Top and bottom 5 of a month among movies with at least ``min_reviews`` reviews."""
    store = _store(spark, base_dir)
    top = ratings.top_movies(store, month, min_reviews=min_reviews).withColumn("question", F.lit("top"))
    bottom = ratings.bottom_movies(store, month, min_reviews=min_reviews).withColumn("question", F.lit("bottom"))
    return top.unionByName(bottom).select("question", "rank", "asin", "avg_rating", "n_reviews")


TOP_BOTTOM_MIN_REVIEWS_SQL = (
    "WITH "
    + MONTHLY_CTE
    + f"""
SELECT 'top' AS question, rank, asin, avg_rating, n_reviews
FROM ({month_rows_sql(TOP_ORDER_SQL, "WHERE n_reviews >= 10")}) WHERE month = DATE '{REPORT_MONTH}'
UNION ALL
SELECT 'bottom', rank, asin, avg_rating, n_reviews
FROM ({month_rows_sql(BOTTOM_ORDER_SQL, "WHERE n_reviews >= 10")}) WHERE month = DATE '{REPORT_MONTH}'"""
)


def top_movies_cumulative(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The best movies by the average of all their reviews up to the end of ``month``."""
    return ratings.top_movies_cumulative(_store(spark, base_dir), month, k=k)


TOP_MOVIES_CUMULATIVE_SQL = f"""
WITH c AS (
  SELECT asin, round(avg(overall), 6) AS avg_rating, count(*) AS n_reviews
  FROM review_store
  WHERE reviewDateTime < TIMESTAMPTZ '{REPORT_MONTH} 00:00:00+00' + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_reviews DESC, asin) AS INTEGER) AS rank,
       asin, avg_rating, n_reviews
FROM c QUALIFY rank <= 5"""


def with_titles(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog titles to a handful of answer rows.

    Only the answers' movie codes are looked up: the catalog is first cut to
    those codes with a broadcast of the (at most a few dozen) answer codes, then
    deduplicated, so the full catalog is never shuffled for a small report.
    """
    codes = answers.select("asin").distinct()
    wanted = catalog.join(F.broadcast(codes), "asin", "left_semi")
    titles = catalog_one_per_asin(wanted).select("asin", "title")
    return answers.join(titles, "asin", "left")


def monthly_answers(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Top 5, bottom 5 and the 5 most improved movies of ``month``, with catalog titles."""
    t = tables(spark, base_dir)
    answers = ratings.month_answers(t("review_store"), month)
    return with_titles(answers, t("movie_meta")).select("question", "rank", "asin", "value", "n_reviews", "title")


MONTHLY_ANSWERS_SQL = (
    "WITH "
    + MOM_CTE
    + ","
    + CATALOG_ONE_CTE
    + f""",
ans AS (
  SELECT 'top' AS question, rank, asin, avg_rating AS value, n_reviews
  FROM ({month_rows_sql(TOP_ORDER_SQL)}) WHERE month = DATE '{REPORT_MONTH}'
  UNION ALL
  SELECT 'bottom', rank, asin, avg_rating, n_reviews
  FROM ({month_rows_sql(BOTTOM_ORDER_SQL)}) WHERE month = DATE '{REPORT_MONTH}'
  UNION ALL
  SELECT 'improved', rank, asin, delta, n_reviews FROM ({IMPROVED_ROWS}) WHERE month = DATE '{REPORT_MONTH}'
)
SELECT a.question, a.rank, a.asin, a.value, a.n_reviews, c.title
FROM ans a LEFT JOIN catalog_one c ON a.asin = c.asin"""
)


def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time rating summary per movie with its catalog title and price."""
    t = tables(spark, base_dir)
    return ratings.movie_rating_summary(t("review_store"), catalog_one_per_asin(t("movie_meta"))).select(
        "asin", "n_reviews", "avg_rating", "first_review", "last_review", "title", "price"
    )


MOVIE_RATING_SUMMARY_SQL = (
    "WITH "
    + CATALOG_ONE_CTE
    + """
SELECT s.asin, count(*) AS n_reviews, round(avg(overall), 6) AS avg_rating,
       min(reviewDateTime) AS first_review, max(reviewDateTime) AS last_review,
       any_value(c.title) AS title, any_value(c.price) AS price
FROM review_store s LEFT JOIN catalog_one c ON s.asin = c.asin GROUP BY s.asin"""
)


def approx_distinct_reviewers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month (within about 1%), with exact review counts."""
    return ratings.approx_distinct_reviewers_monthly(_store(spark, base_dir))


def approx_monthly_median_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of the movies' monthly averages, per month."""
    return ratings.approx_monthly_median_rating(_store(spark, base_dir))


def approx_review_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of reviews per movie, for capacity and skew planning."""
    return ratings.approx_review_count_quantiles(_store(spark, base_dir))


def reviewer_activity_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: reviews, distinct reviewers and the busiest reviewer's count and share."""
    return ratings.reviewer_activity_monthly(_store(spark, base_dir)).select(
        "month", "n_reviews", "n_reviewers", "top_reviewer_reviews", "top_reviewer_share"
    )


REVIEWER_ACTIVITY_MONTHLY_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month, reviewerID, count(*) AS n
  FROM review_store GROUP BY ALL
)
SELECT month, sum(n) AS n_reviews, count(*) AS n_reviewers, max(n) AS top_reviewer_reviews,
       round(max(n) / sum(n), 6) AS top_reviewer_share
FROM per GROUP BY month"""


def rating_distribution_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and rating value: review count and share of the month's reviews."""
    return ratings.rating_distribution_monthly(_store(spark, base_dir)).select("month", "overall", "n_reviews", "share")


RATING_DISTRIBUTION_MONTHLY_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month, overall, count(*) AS n_reviews
  FROM review_store GROUP BY ALL
)
SELECT month, overall, n_reviews, round(n_reviews / sum(n_reviews) OVER (PARTITION BY month), 6) AS share
FROM per"""


def movie_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie with three or more reviewed months, the yearly slope of its monthly average."""
    return ratings.movie_rating_trend(_store(spark, base_dir))


MOVIE_RATING_TREND_SQL = (
    "WITH "
    + MONTHLY_CTE
    + """
SELECT asin, count(*) AS n_months, sum(n_reviews) AS n_reviews,
       round(regr_slope(avg_raw, (year(month) * 12 + month(month)) / 12.0), 6) AS slope_per_year
FROM monthly GROUP BY asin HAVING count(*) >= 3"""
)


def film_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per film instead of per listing, counting each reviewer once."""
    catalog = catalog_one_per_asin(tables(spark, base_dir)("movie_meta"))
    return films.film_editions(_store(spark, base_dir), catalog)


FILM_EDITIONS_SQL = (
    "WITH "
    + CATALOG_ONE_CTE
    + r""",
bare AS (
  SELECT s.asin, lower(trim(regexp_replace(regexp_replace(replace(c.title, '&amp;', '&'),
           '(?s)^(.*?[^\t-\r ])([\t-\r ]*(\([^()\[\]]*\)|\[[^()\[\]]*\]))+[\t-\r ]*$', '\1'),
           '[\t-\r ]+', ' ', 'g'))) AS title
  FROM (SELECT DISTINCT asin FROM review_store) s LEFT JOIN catalog_one c ON s.asin = c.asin
),
listing AS (SELECT asin, min(asin) OVER (PARTITION BY coalesce(nullif(title, ''), chr(1) || asin)) AS film FROM bare),
latest AS (
  SELECT film, overall FROM review_store JOIN listing USING (asin)
  QUALIFY row_number() OVER (PARTITION BY film, reviewerID ORDER BY reviewDateTime DESC, overall DESC) = 1
),
rated AS (SELECT film, count(*) AS n_reviewers, round(avg(overall), 6) AS avg_rating FROM latest GROUP BY film)
SELECT film, listings, n_reviewers, avg_rating
FROM (SELECT film, list(asin ORDER BY asin) AS listings FROM listing GROUP BY film) JOIN rated USING (film)"""
)
