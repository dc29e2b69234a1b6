"""Jobs over landed rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.times import review_id, review_timestamp
from reviewflow.operators.parse import judge_records
from reviewflow.plans.common import tables
from reviewflow.sources import files

FILE_POSITION = ["path", "line_no"]


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with a leading byte-order mark removed, ready to judge."""
    return lines.withColumn("text", files.strip_bom(F.col("line")))


def judge_file_lines(lines: DataFrame) -> DataFrame:
    """Judge each landed line by the rating-line rules (a carriage return is trimmed white space)."""
    return judge_records(prepared_lines(lines), value_col="text", keep=[*FILE_POSITION, "line"])


def delimited_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files read as headerless quoted CSV with the fixed four-column schema."""
    return files.delimited_scan(tables(spark, base_dir)("rating_files"))


def file_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines that are not valid rating lines, with path, line number and reason."""
    judged = judge_file_lines(tables(spark, base_dir)("rating_files"))
    return judged.filter(F.col("reason").isNotNull()).select(*FILE_POSITION, "line", "reason")


def _trimmed(x: str) -> str:
    return r"regexp_replace(" + x + r", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


FILE_JUDGED_CTE = rf"""
s AS (
  SELECT path, line_no, line, regexp_replace(line, '^\x{{FEFF}}', '') AS text FROM rating_files
),
f AS (
  SELECT path, line_no, line, string_split(regexp_replace(text, ',+$', ''), ',') AS f FROM s
),
g AS (
  SELECT path, line_no, line, f, f[1] AS reviewerID, f[2] AS asin, {_trimmed("f[3]")} AS r3, {_trimmed("f[4]")} AS r4
  FROM f
),
judged AS (
  SELECT path, line_no, line, reviewerID, asin,
         TRY_CAST(r3 AS DOUBLE) AS overall, TRY_CAST(r4 AS BIGINT) AS unixReviewTime,
         CASE
           WHEN line IS NULL THEN 'null_record'
           WHEN len(f) < 4 THEN 'too_few_fields'
           WHEN reviewerID = '' OR asin = '' THEN 'empty_key'
           WHEN NOT coalesce(regexp_full_match(r3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             AND isfinite(TRY_CAST(r3 AS DOUBLE)), false) THEN 'bad_rating'
           WHEN NOT coalesce(regexp_full_match(r4, '[+-]?\d+')
                             AND TRY_CAST(r4 AS HUGEINT) BETWEEN 0 AND 253402300799, false) THEN 'bad_time'
         END AS reason
  FROM g
)"""

FILE_LINE_REJECTS_SQL = "WITH " + FILE_JUDGED_CTE + " SELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL"


def landed_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, how many lines the stored table holds, has outdated or still lacks."""
    t = tables(spark, base_dir)
    lines = judge_file_lines(t("rating_files")).select(
        "path",
        F.col("reason").isNotNull().alias("rejected"),
        F.when(F.col("reason").isNull(), review_id(F.col("reviewerID"), F.col("asin"))).alias("id"),
        F.struct(review_timestamp(F.col("unixReviewTime")).alias("time"), F.col("overall").alias("overall")).alias("line"),
    )
    stored = t("review_store").select("id", F.struct(F.col("reviewDateTime").alias("time"), "overall").alias("stored"))
    both = lines.join(stored, "id", "left")
    loaded, superseded = F.col("stored") == F.col("line"), F.col("stored") > F.col("line")
    state = F.when(F.col("rejected"), "rejected").when(loaded, "loaded").when(superseded, "superseded").otherwise("pending")
    counts = [F.count(F.when(F.col("state") == name, 1)).alias(name) for name in ("rejected", "loaded", "superseded", "pending")]
    return both.select("path", state.alias("state")).groupBy("path").agg(F.count(F.lit(1)).alias("lines"), *counts)


LANDED_FILE_AUDIT_SQL = (
    "WITH "
    + FILE_JUDGED_CTE
    + """,
states AS (
  SELECT j.path, CASE
      WHEN j.reason IS NOT NULL THEN 'rejected'
      WHEN s.reviewDateTime = to_timestamp(j.unixReviewTime) AND s.overall = j.overall THEN 'loaded'
      WHEN s.reviewDateTime > to_timestamp(j.unixReviewTime)
        OR (s.reviewDateTime = to_timestamp(j.unixReviewTime) AND s.overall > j.overall) THEN 'superseded'
      ELSE 'pending' END AS state
  FROM judged j LEFT JOIN review_store s ON j.reason IS NULL AND s.id = j.reviewerID || j.asin
)
SELECT path, count(*) AS lines, count(*) FILTER (state = 'rejected') AS rejected, count(*) FILTER (state = 'loaded') AS loaded,
       count(*) FILTER (state = 'superseded') AS superseded, count(*) FILTER (state = 'pending') AS pending
FROM states GROUP BY path"""
)
