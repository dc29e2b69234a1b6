"""Inputs shared by the jobs, and the SQL fragments their result queries reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators.catalog import attach_catalog, catalog_one_per_asin
from reviewflow.operators.dedup import latest_review
from reviewflow.operators.parse import parse_reviews
from reviewflow.session import use_utc
from reviewflow.tables import read_table

# The month the single-month reports answer for unless told otherwise.
REPORT_MONTH = "2012-12-01"


def tables(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return lambda name: read_table(spark, base_dir, name)


def feed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_reviews(tables(spark, base_dir)("review_feed"))


def arriving_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed reduced to one review per id (the net effect of upserting all of it)."""
    return latest_review(feed_reviews(spark, base_dir))


def enriched_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feed as one upsert batch: latest review per id with catalog attributes."""
    t = tables(spark, base_dir)
    return attach_catalog(arriving_reviews(spark, base_dir), catalog_one_per_asin(t("movie_meta")))


def month_col(ts: str) -> F.Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


# ---- SQL fragments (DuckDB) -------------------------------------------------

TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

def judged_cte(source: str = "review_feed") -> str:
    """CTEs ``judged`` (every record with a reason) and ``parsed`` (valid ones) over ``source``."""
    return f"""
split_feed AS (
  SELECT topic, "partition", "offset", decode(value) AS raw,
         string_split(regexp_replace(decode(value), ',+$', ''), ',') AS f
  FROM {source}
),
fields AS (
  SELECT topic, "partition", "offset", raw, f,
         f[1] AS reviewerID, f[2] AS asin,
         {TRIM.format(x="f[3]")} AS r3, {TRIM.format(x="f[4]")} AS r4
  FROM split_feed
),
judged AS (
  SELECT topic, "partition", "offset", raw, reviewerID, asin,
         TRY_CAST(r3 AS DOUBLE) AS overall, TRY_CAST(r4 AS BIGINT) AS unixReviewTime,
         CASE
           WHEN raw IS NULL THEN 'null_record'
           WHEN len(f) < 4 THEN 'too_few_fields'
           WHEN reviewerID = '' OR asin = '' THEN 'empty_key'
           WHEN NOT coalesce(regexp_full_match(r3, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                             AND isfinite(TRY_CAST(r3 AS DOUBLE)), false) THEN 'bad_rating'
           WHEN NOT coalesce(regexp_full_match(r4, '[+-]?\\d+')
                             AND TRY_CAST(r4 AS HUGEINT) BETWEEN 0 AND 253402300799, false) THEN 'bad_time'
         END AS reason
  FROM fields
),
parsed AS (
  SELECT topic, "partition", "offset", reviewerID, asin, overall, unixReviewTime
  FROM judged WHERE reason IS NULL
)"""


JUDGED_CTE = judged_cte()


def dedup_cte(source: str = "review_feed") -> str:
    return judged_cte(source) + """,
dedup AS (
  SELECT reviewerID, asin, unixReviewTime, max(overall) AS overall
  FROM parsed GROUP BY ALL
)"""


DEDUP_CTE = dedup_cte()


def latest_cte(source: str = "review_feed") -> str:
    return dedup_cte(source) + """,
ranked AS (
  SELECT reviewerID || asin AS id, reviewerID, asin, unixReviewTime, overall,
         row_number() OVER (PARTITION BY reviewerID || asin
                            ORDER BY unixReviewTime DESC, overall DESC, reviewerID DESC) AS rn
  FROM dedup
),
latest AS (
  SELECT id, reviewerID, asin, to_timestamp(unixReviewTime) AS reviewDateTime, overall
  FROM ranked WHERE rn = 1
)"""


LATEST_CTE = latest_cte()

CATALOG_ONE_CTE = """
catalog_one AS (
  SELECT asin, title, description, imUrl, price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY asin
      ORDER BY title DESC NULLS LAST, description DESC NULLS LAST,
               imUrl DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM movie_meta WHERE asin IS NOT NULL)
  WHERE rn = 1
)"""

def batch_cte(source: str = "review_feed") -> str:
    return latest_cte(source) + "," + CATALOG_ONE_CTE + """,
batch AS (
  SELECT l.id, l.asin, l.reviewerID, l.reviewDateTime, l.overall,
         c.price, c.description, c.imUrl, c.title
  FROM latest l LEFT JOIN catalog_one c ON l.asin = c.asin
)"""


BATCH_CTE = batch_cte()


def current_after_cte(source: str = "review_feed") -> str:
    """CTE ``current`` : stored rows and the feed batch merged per id by review time."""
    return batch_cte(source) + """,
merged AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY reviewDateTime DESC, overall DESC, reviewerID DESC, src DESC) AS rn
  FROM (SELECT *, 0 AS src FROM review_store UNION ALL BY NAME SELECT *, 1 AS src FROM batch)
),
current AS (
  SELECT id, asin, reviewerID, reviewDateTime, overall, price, description, imUrl, title
  FROM merged WHERE rn = 1
)"""


RESUMED_FEED = """
resume AS (
  SELECT topic, "partition", max(until_offset) AS resume_offset
  FROM offset_commits WHERE group_id = 'review-loader' GROUP BY ALL
),
resumed_feed AS (
  SELECT f.* FROM review_feed f LEFT JOIN resume r ON f.topic = r.topic AND f."partition" = r."partition"
  WHERE r.resume_offset IS NULL OR f."offset" >= r.resume_offset
)"""

MONTHLY_CTE = """
monthly AS (
  SELECT asin, CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(overall) AS avg_raw, count(*) AS n_reviews
  FROM review_store GROUP BY ALL
)"""
