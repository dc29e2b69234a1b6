"""Jobs over the raw ratings topic: parsing, quarantine, keys, dedup and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.lines import java_trim, line_fields
from reviewflow.functions.times import flexible_datetime as flexible_time
from reviewflow.operators import audit, dedup, parse, quality
from reviewflow.operators.ratings import monthly_avg_rating
from reviewflow.plans.common import (
    DEDUP_CTE,
    JUDGED_CTE,
    LATEST_CTE,
    feed_reviews,
    tables,
)
from reviewflow.sources.topic import topic_lines


def parse_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating lines of the topic as typed reviews, one row per record."""
    return feed_reviews(spark, base_dir)


PARSE_REVIEWS_SQL = "WITH " + JUDGED_CTE + " SELECT * FROM parsed"


def malformed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that are not valid rating lines, with the raw line and the first failing test."""
    return parse.malformed_reviews(tables(spark, base_dir)("review_feed"))


MALFORMED_REVIEWS_SQL = (
    "WITH " + JUDGED_CTE + ' SELECT topic, "partition", "offset", raw, reason FROM judged WHERE reason IS NOT NULL'
)


def parse_reviews_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record as a review; unreadable lines become the placeholder review."""
    return parse.parse_reviews_sentinel(tables(spark, base_dir)("review_feed"))


PARSE_REVIEWS_SENTINEL_SQL = r"""
WITH s AS (
  SELECT topic, "partition", "offset", decode(value) AS raw,
         string_split(regexp_replace(decode(value), ',+$', ''), ',') AS f
  FROM review_feed
),
t AS (
  SELECT *, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r3 FROM s
),
p AS (
  SELECT *, coalesce(raw IS NOT NULL AND strpos(raw, ',') > 1 AND len(f) >= 4
                     AND regexp_full_match(r3, '[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?)'),
                     false) AS ok
  FROM t
)
SELECT topic, "partition", "offset",
       CASE WHEN ok THEN f[1] ELSE 'NA' END AS reviewerID,
       CASE WHEN ok THEN f[2] ELSE 'NA' END AS asin,
       CASE WHEN ok THEN CAST(regexp_replace(r3, '[dDfF]$', '') AS DOUBLE) ELSE 0.0 END AS overall,
       CASE WHEN ok THEN f[4] ELSE '0000' END AS unixReviewTime
FROM p"""


def topic_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both rating topics as text lines, every record, from the earliest offset."""
    return topic_lines(tables(spark, base_dir)("review_feed"))


TOPIC_VALUES_SQL = 'SELECT topic, "partition", "offset", "timestamp", decode(value) AS line FROM review_feed'


def review_keys(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Review id, separated id, formatted review time and instant of each valid record."""
    keyed = parse.with_review_keys(feed_reviews(spark, base_dir), zone=zone)
    return keyed.select("topic", "partition", "offset", "id", "id_sep", "review_time_text", "reviewDateTime")


REVIEW_KEYS_SQL = (
    "WITH "
    + JUDGED_CTE
    + """
SELECT topic, "partition", "offset", reviewerID || asin AS id, reviewerID || '|' || asin AS id_sep,
       strftime(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS review_time_text,
       to_timestamp(unixReviewTime) AS reviewDateTime
FROM parsed"""
)


def flexible_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time field read with the search mapping's accepted formats."""
    feed = tables(spark, base_dir)("review_feed")
    line = parse.decode_utf8(F.col("value"))
    fields = feed.select("topic", "partition", "offset", line_fields(line).alias("f")).filter(
        F.size("f") >= 4
    )
    raw = java_trim(F.get(F.col("f"), 3))
    return fields.select("topic", "partition", "offset", raw.alias("raw")).withColumn(
        "parsed", flexible_time(F.col("raw"))
    )


FLEXIBLE_DATETIME_SQL = r"""
WITH s AS (
  SELECT topic, "partition", "offset", string_split(regexp_replace(decode(value), ',+$', ''), ',') AS f
  FROM review_feed
),
r AS (
  SELECT topic, "partition", "offset", regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw
  FROM s WHERE len(f) >= 4
)
SELECT topic, "partition", "offset", raw,
  CASE
    WHEN regexp_full_match(raw, '[+-]?\d+') THEN
      CASE WHEN TRY_CAST(raw AS HUGEINT) BETWEEN -253402300799999 AND 253402300799999
           THEN make_timestamp(CAST(raw AS BIGINT) * 1000) END
    WHEN regexp_full_match(raw, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(raw, '%Y/%m/%d %H:%M:%S')
    WHEN regexp_full_match(raw, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(raw, '%Y/%m/%d %H:%M:%S.%g')
    WHEN regexp_full_match(raw, '\d{4}/\d{2}/\d{2}') THEN try_strptime(raw, '%Y/%m/%d')
    WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}') THEN try_strptime(raw, '%Y-%m-%d')
  END AS parsed
FROM r"""


def feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of a batch before the join and sink."""
    return audit.feed_counts(tables(spark, base_dir)("review_feed"))


FEED_COUNTS_SQL = (
    "WITH "
    + JUDGED_CTE
    + """
SELECT count(*) AS records, count(*) FILTER (WHERE raw IS NULL) AS null_values,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM (SELECT DISTINCT reviewerID, asin, unixReviewTime FROM parsed)) AS distinct_reviews,
       (SELECT count(DISTINCT reviewerID || asin) FROM parsed) AS distinct_ids
FROM judged"""
)


def dedup_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One review per reviewer, movie and time; the highest rating wins."""
    return dedup.dedup_reviews(feed_reviews(spark, base_dir))


DEDUP_REVIEWS_SQL = "WITH " + DEDUP_CTE + " SELECT reviewerID, asin, unixReviewTime, overall FROM dedup"


def latest_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """One review per id: latest time, then highest rating, then greatest reviewer id."""
    return dedup.latest_review(feed_reviews(spark, base_dir))


LATEST_REVIEW_SQL = "WITH " + LATEST_CTE + " SELECT id, reviewerID, asin, reviewDateTime, overall FROM latest"


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same reviewer, movie and time carrying different ratings."""
    return dedup.duplicate_conflicts(feed_reviews(spark, base_dir))


DUPLICATE_CONFLICTS_SQL = (
    "WITH "
    + JUDGED_CTE
    + """
SELECT reviewerID, asin, unixReviewTime, count(*) AS records, count(DISTINCT overall) AS n_ratings,
       min(overall) AS min_overall, max(overall) AS max_overall
FROM parsed GROUP BY ALL HAVING count(DISTINCT overall) >= 2"""
)


def offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range and record counts of every topic partition."""
    return audit.offset_audit(tables(spark, base_dir)("review_feed"))


OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS empty_values
FROM review_feed GROUP BY ALL"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed position, log end and pending records per consumer group and partition."""
    t = tables(spark, base_dir)
    return audit.consumer_lag(t("offset_commits"), t("review_feed"))


CONSUMER_LAG_SQL = """
WITH groups AS (SELECT DISTINCT group_id FROM offset_commits),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM review_feed GROUP BY ALL),
com AS (SELECT group_id, topic, "partition", max(until_offset) AS committed FROM offset_commits GROUP BY ALL),
grid AS (
  SELECT g.group_id, p.topic, p."partition", c.committed, p.end_offset
  FROM groups g CROSS JOIN parts p
  LEFT JOIN com c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition"
)
SELECT group_id, topic, "partition", committed, end_offset,
       (SELECT count(DISTINCT f."offset") FROM review_feed f
        WHERE f.topic = grid.topic AND f."partition" = grid."partition"
          AND (grid.committed IS NULL OR f."offset" >= grid.committed)) AS pending
FROM grid"""


def rejects_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per topic, partition and reason."""
    return audit.rejects_by_partition(parse.malformed_reviews(tables(spark, base_dir)("review_feed")))


REJECTS_BY_PARTITION_SQL = (
    "WITH "
    + JUDGED_CTE
    + """
SELECT topic, "partition", reason, count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""
)


def late_review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records more than five minutes of review time behind their partition: what a watermark drops."""
    return audit.late_review_records(feed_reviews(spark, base_dir))


LATE_REVIEW_RECORDS_SQL = (
    "WITH "
    + JUDGED_CTE
    + """,
one AS (SELECT DISTINCT topic, "partition", "offset", unixReviewTime FROM parsed),
seen AS (
  SELECT *, max(unixReviewTime) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM one
)
SELECT topic, "partition", "offset", unixReviewTime, max_seen, max_seen - unixReviewTime AS lag_seconds
FROM seen WHERE unixReviewTime < max_seen - 300"""
)


def id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that different reviewer-movie pairs share, exactly or ignoring case."""
    t = tables(spark, base_dir)
    pairs = t("review_store").select("reviewerID", "asin").unionByName(
        feed_reviews(spark, base_dir).select("reviewerID", "asin")
    )
    return quality.id_collisions(pairs)


ID_COLLISIONS_SQL = (
    "WITH "
    + JUDGED_CTE
    + """,
pairs AS (
  SELECT DISTINCT reviewerID, asin FROM (
    SELECT reviewerID, asin FROM review_store UNION ALL SELECT reviewerID, asin FROM parsed)
)
SELECT lower(reviewerID || asin) AS folded, count(*) AS n_pairs, count(DISTINCT reviewerID || asin) AS n_ids,
       count(DISTINCT reviewerID || asin) < count(*) AS exact_clash
FROM pairs GROUP BY 1 HAVING count(*) >= 2"""
)


def feed_monthly_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly average rating per movie straight from the topic: latest review per id, then aggregate.

    Stored reviews are not read.
    """
    return monthly_avg_rating(dedup.latest_review(feed_reviews(spark, base_dir)))


FEED_MONTHLY_AVG_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT asin, CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month,
       round(avg(overall), 6) AS avg_rating, count(*) AS n_reviews
FROM latest GROUP BY ALL"""
)
