"""Jobs that apply the feed to the stored review table, or check it before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.times import review_id, review_timestamp
from reviewflow.operators import merge, quality
from reviewflow.operators.catalog import catalog_one_per_asin
from reviewflow.operators.dedup import dedup_reviews
from reviewflow.operators.history import review_versions
from reviewflow.plans.common import (
    BATCH_CTE,
    CATALOG_ONE_CTE,
    DEDUP_CTE,
    LATEST_CTE,
    arriving_reviews,
    enriched_batch,
    feed_reviews,
    tables,
)
from reviewflow.schemas import CATALOG_ATTRIBUTES, CURRENT_COLUMNS
from reviewflow.session import new_work_dir
from reviewflow.sinks.search_index import index_documents
from reviewflow.sinks.topic import publish_files

COLS = ", ".join(CURRENT_COLUMNS)


def relational_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table after the relational sink applies the whole feed as one batch.

    Matched ids take every value of the batch, NULLs included (arrival wins);
    new ids are inserted. ``reviewflow.sinks.relational`` runs the same change
    against a database in one transaction.
    """
    t = tables(spark, base_dir)
    return merge.relational_merge(t("review_store"), enriched_batch(spark, base_dir))


RELATIONAL_UPSERT_SQL = (
    "WITH "
    + BATCH_CTE
    + f"""
SELECT s.id, s.asin, s.reviewerID, b.reviewDateTime, b.overall, b.price, b.description, b.imUrl, b.title
FROM review_store s JOIN batch b ON s.id = b.id
UNION ALL
SELECT {COLS} FROM review_store WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT {COLS} FROM batch WHERE id NOT IN (SELECT id FROM review_store)"""
)


def upsert_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose id comes again in the batch, with the batch's values."""
    t = tables(spark, base_dir)
    return merge.upsert_matched(t("review_store"), enriched_batch(spark, base_dir))


UPSERT_MATCHED_SQL = (
    "WITH "
    + BATCH_CTE
    + """
SELECT s.id, s.asin, s.reviewerID, b.reviewDateTime, b.overall, b.price, b.description, b.imUrl, b.title
FROM review_store s JOIN batch b ON s.id = b.id"""
)


def upsert_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows whose id is not stored yet."""
    t = tables(spark, base_dir)
    return merge.upsert_new(t("review_store"), enriched_batch(spark, base_dir))


UPSERT_NEW_SQL = "WITH " + BATCH_CTE + f" SELECT {COLS} FROM batch WHERE id NOT IN (SELECT id FROM review_store)"


def index_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents after upserting the feed batch into the index by id.

    Stored documents are the stored table. A field the batch leaves NULL keeps
    its stored value.
    """
    t = tables(spark, base_dir)
    docs = index_documents(t("review_store"))
    return merge.document_merge(docs, index_documents(enriched_batch(spark, base_dir)))


INDEX_UPSERT_SQL = (
    "WITH "
    + BATCH_CTE
    + """
SELECT coalesce(b.id, s.id) AS id, coalesce(b.asin, s.asin) AS asin,
       coalesce(b.reviewerID, s.reviewerID) AS reviewerID,
       coalesce(b.reviewDateTime, s.reviewDateTime) AS reviewDateTime,
       coalesce(b.overall, s.overall) AS overall, coalesce(b.price, s.price) AS price,
       coalesce(b.description, s.description) AS description, coalesce(b.imUrl, s.imUrl) AS imUrl,
       coalesce(b.title, s.title) AS title
FROM review_store s FULL OUTER JOIN batch b ON s.id = b.id"""
)


def upsert_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of the upsert: insert, same or update per arriving id, with changed columns."""
    t = tables(spark, base_dir)
    return merge.upsert_plan(t("review_store"), enriched_batch(spark, base_dir))


UPSERT_PLAN_SQL = (
    "WITH "
    + BATCH_CTE
    + """
SELECT b.id,
       CASE WHEN s.id IS NULL THEN 'insert' WHEN len(ch) = 0 THEN 'same' ELSE 'update' END AS action,
       CASE WHEN s.id IS NULL THEN []::VARCHAR[] ELSE ch END AS changed
FROM batch b LEFT JOIN review_store s ON b.id = s.id,
LATERAL (SELECT list_filter([
    CASE WHEN b.reviewDateTime IS DISTINCT FROM s.reviewDateTime THEN 'reviewDateTime' END,
    CASE WHEN b.overall IS DISTINCT FROM s.overall THEN 'overall' END,
    CASE WHEN b.price IS DISTINCT FROM s.price THEN 'price' END,
    CASE WHEN b.description IS DISTINCT FROM s.description THEN 'description' END,
    CASE WHEN b.imUrl IS DISTINCT FROM s.imUrl THEN 'imUrl' END,
    CASE WHEN b.title IS DISTINCT FROM s.title THEN 'title' END], lambda x: x IS NOT NULL) AS ch)"""
)


def contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows that would break the target table's NOT NULL, length or key rules."""
    t = tables(spark, base_dir)
    rows = dedup_reviews(feed_reviews(spark, base_dir)).select(
        review_id(F.col("reviewerID"), F.col("asin")).alias("id"),
        "asin",
        "reviewerID",
        review_timestamp(F.col("unixReviewTime")).alias("reviewDateTime"),
        "overall",
    )
    attrs = catalog_one_per_asin(t("movie_meta")).select("asin", *CATALOG_ATTRIBUTES)
    return quality.contract_check(rows.join(attrs, "asin", "left"))


CONTRACT_CHECK_SQL = (
    "WITH "
    + DEDUP_CTE
    + ","
    + CATALOG_ONE_CTE
    + """,
rows AS (
  SELECT d.reviewerID || d.asin AS id, d.asin, d.reviewerID, to_timestamp(d.unixReviewTime) AS reviewDateTime,
         d.overall, c.title, c.imUrl
  FROM dedup d LEFT JOIN catalog_one c ON d.asin = c.asin
),
per_id AS (
  SELECT id, count(*) AS n,
         count(*) FILTER (WHERE length(id) > 200) AS id_length,
         count(*) FILTER (WHERE length(reviewerID) > 200) AS reviewer_length,
         count(*) FILTER (WHERE length(asin) > 100) AS asin_length,
         count(*) FILTER (WHERE length(title) > 1000) AS title_length,
         count(*) FILTER (WHERE length(imUrl) > 2000) AS imurl_length,
         count(*) FILTER (WHERE id IS NULL OR asin IS NULL OR reviewerID IS NULL
                           OR reviewDateTime IS NULL OR overall IS NULL) AS required_null
  FROM rows GROUP BY id
),
u AS (
  UNPIVOT (SELECT id, id_length, reviewer_length, asin_length, title_length, imurl_length, required_null,
                  CASE WHEN n > 1 THEN n ELSE 0 END AS duplicate_id FROM per_id)
  ON id_length, reviewer_length, asin_length, title_length, imurl_length, required_null, duplicate_id
  INTO NAME rule VALUE rows
)
SELECT id, rule, rows FROM u WHERE rows > 0"""
)


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored reviews shaped as search documents with short-value keyword copies."""
    return quality.search_documents(tables(spark, base_dir)("review_store"))


SEARCH_DOCUMENTS_SQL = """
SELECT id, overall, price, asin, reviewerID, title, description, imUrl, reviewDateTime,
       CASE WHEN length(asin) <= 256 THEN asin END AS asin_raw,
       CASE WHEN length(reviewerID) <= 256 THEN reviewerID END AS reviewerID_raw,
       CASE WHEN length(title) <= 256 THEN title END AS title_raw,
       CASE WHEN length(description) <= 256 THEN description END AS description_raw,
       CASE WHEN length(imUrl) <= 256 THEN imUrl END AS imUrl_raw
FROM review_store"""


def stale_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving reviews older than the stored version of the same id."""
    t = tables(spark, base_dir)
    return quality.stale_arrivals(arriving_reviews(spark, base_dir), t("review_store"))


STALE_ARRIVALS_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT l.id, s.reviewDateTime AS stored_time, l.reviewDateTime AS arriving_time,
       s.overall AS stored_overall, l.overall AS arriving_overall
FROM latest l JOIN review_store s ON l.id = s.id WHERE s.reviewDateTime > l.reviewDateTime"""
)


def topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish stored reviews as keyless CSV-line topic records into landed files; returns the records."""
    return publish_files(tables(spark, base_dir)("review_store"), f"{new_work_dir(spark, 'published')}/records")


TOPIC_PUBLISH_SQL = """
SELECT CAST(NULL AS BLOB) AS key,
       coalesce(reviewerID, '') || ',' || coalesce(asin, '') || ',' || coalesce(CAST(overall AS VARCHAR), '') || ','
       || coalesce(CAST(CAST(floor(epoch_us(reviewDateTime) / 1000000) AS BIGINT) AS VARCHAR), '') AS value
FROM review_store"""


def review_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each review, stored or arriving, with its period of validity."""
    stored = tables(spark, base_dir)("review_store").select("id", "reviewDateTime", "overall")
    arriving = feed_reviews(spark, base_dir).select(
        review_id(F.col("reviewerID"), F.col("asin")).alias("id"),
        review_timestamp(F.col("unixReviewTime")).alias("reviewDateTime"),
        "overall",
    )
    return review_versions(stored.unionByName(arriving))


REVIEW_HISTORY_SQL = (
    "WITH "
    + DEDUP_CTE
    + """,
versions AS (
  SELECT id, valid_from, max(overall) AS overall FROM (
    SELECT id, reviewDateTime AS valid_from, overall FROM review_store
    UNION ALL SELECT reviewerID || asin, to_timestamp(unixReviewTime), overall FROM dedup)
  GROUP BY ALL
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, overall
FROM versions"""
)
