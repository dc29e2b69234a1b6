"""Jobs that read the movie catalog and relate reviews to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import catalog as cat
from reviewflow.plans.common import (
    CATALOG_ONE_CTE,
    LATEST_CTE,
    arriving_reviews,
    month_col,
    tables,
)
from reviewflow.session import new_work_dir
from reviewflow.sinks.current_table import CurrentTable
from reviewflow.sources.catalog import corrupt_metadata_lines, metadata_records, read_catalog_lines

DIMENSION_COLUMNS = ["asin", "title", "description", "imUrl", "price"]


def metadata_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed catalog record with its full nested schema."""
    return metadata_records(tables(spark, base_dir)("meta_lines"))


def metadata_corrupt_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog lines that are not one well-formed record."""
    return corrupt_metadata_lines(tables(spark, base_dir)("meta_lines"))


def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the movie dimension from the catalog file.

    Reads with the explicit schema, writes corrupt lines with their line number
    to a quarantine table, writes the dimension (one row per movie code) and
    returns it as read back.
    """
    lines = tables(spark, base_dir)("meta_lines")
    out = new_work_dir(spark, "catalog_load")
    corrupt_metadata_lines(lines).write.parquet(f"{out}/quarantine")
    dim = cat.catalog_one_per_asin(metadata_records(lines).drop("line_no"))
    dim.write.parquet(f"{out}/dimension")
    return spark.read.parquet(f"{out}/dimension").select(*DIMENSION_COLUMNS)


def publish_catalog(lines: DataFrame, path: str) -> str:
    """Write catalog lines as they are published: one gzip-compressed text file, in order."""
    lines.orderBy("line_no").select("line").coalesce(1).write.option("lineSep", "\n").text(path, compression="gzip")
    return path


def refreshed_reviews(spark: SparkSession, reviews: DataFrame, catalog_path: str, out: str) -> DataFrame:
    """Renew the catalog attributes of stored reviews from a published catalog file.

    Corrupt lines go to ``out``/quarantine with their line number, the refreshed
    reviews to a month-partitioned table in ``out``/table, from which they are returned.
    """
    lines = read_catalog_lines(spark, catalog_path)
    corrupt_metadata_lines(lines).write.parquet(f"{out}/quarantine")
    attributes = cat.catalog_one_per_asin(metadata_records(lines).drop("line_no"))
    refreshed = cat.attach_catalog(reviews.select("id", "asin", "reviewerID", "reviewDateTime", "overall"), attributes)
    return CurrentTable(spark, f"{out}/table").create(refreshed).read()


def catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the compressed catalog file and renew the attributes copied into stored reviews."""
    t = tables(spark, base_dir)
    out = new_work_dir(spark, "catalog_refresh")
    return refreshed_reviews(spark, t("review_store"), publish_catalog(t("meta_lines"), f"{out}/published"), out)


def catalog_one_per_asin(spark: SparkSession, base_dir: str) -> DataFrame:
    """One attribute row per movie code of the typed catalog."""
    return cat.catalog_one_per_asin(tables(spark, base_dir)("movie_meta")).select(*DIMENSION_COLUMNS)


CATALOG_ONE_PER_ASIN_SQL = "WITH " + CATALOG_ONE_CTE + " SELECT * FROM catalog_one"


def enrich_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving reviews left-joined to every catalog row of their movie code."""
    t = tables(spark, base_dir)
    joined = cat.enrich_reviews(arriving_reviews(spark, base_dir), t("movie_meta"))
    return joined.select(
        "id", "reviewerID", "asin", "reviewDateTime", "overall", "price", "description", "imUrl", "title"
    )


ENRICH_REVIEWS_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT l.id, l.reviewerID, l.asin, l.reviewDateTime, l.overall, m.price, m.description, m.imUrl, m.title
FROM latest l LEFT JOIN (SELECT * FROM movie_meta WHERE asin IS NOT NULL) m ON l.asin = m.asin"""
)


def catalog_missing_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed movies absent from the catalog, with stored and arriving review counts.

    Both review sets are counted per movie first, so the anti-join against the
    catalog sees one row per movie rather than one per review.
    """
    t = tables(spark, base_dir)
    stored = t("review_store").groupBy("asin").agg(F.count(F.lit(1)).alias("stored"))
    arriving = arriving_reviews(spark, base_dir).groupBy("asin").agg(F.count(F.lit(1)).alias("arriving"))
    both = stored.join(arriving, "asin", "full_outer")
    missing = cat.missing_from_catalog(both, t("movie_meta"))
    return missing.select(
        "asin",
        F.coalesce("stored", F.lit(0)).alias("stored"),
        F.coalesce("arriving", F.lit(0)).alias("arriving"),
    )


CATALOG_MISSING_MOVIES_SQL = (
    "WITH "
    + LATEST_CTE
    + """,
s AS (SELECT asin, count(*) AS stored FROM review_store GROUP BY ALL),
a AS (SELECT asin, count(*) AS arriving FROM latest GROUP BY ALL)
SELECT coalesce(s.asin, a.asin) AS asin, coalesce(stored, 0) AS stored, coalesce(arriving, 0) AS arriving
FROM s FULL OUTER JOIN a ON s.asin = a.asin
WHERE coalesce(s.asin, a.asin) NOT IN (SELECT asin FROM movie_meta WHERE asin IS NOT NULL)"""
)


def catalog_coverage_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, how many current reviews concern a movie missing from the catalog.

    Reviews are counted per (month, movie) before the catalog lookup.
    """
    t = tables(spark, base_dir)
    per_movie = t("review_store").groupBy(month_col("reviewDateTime").alias("month"), "asin").agg(
        F.count(F.lit(1)).alias("n")
    )
    codes = t("movie_meta").select("asin").filter(F.col("asin").isNotNull()).distinct()
    flagged = per_movie.join(codes.withColumn("_known", F.lit(True)), "asin", "left")
    return (
        flagged.groupBy("month")
        .agg(
            F.sum("n").alias("n_reviews"),
            F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        )
        .select(
            "month",
            F.col("n_reviews").cast("bigint").alias("n_reviews"),
            F.col("n_missing").cast("bigint").alias("n_missing"),
            F.round(F.col("n_missing") / F.col("n_reviews"), 6).alias("missing_share"),
        )
    )


CATALOG_COVERAGE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM movie_meta WHERE asin IS NOT NULL)) AS n_missing,
       round(n_missing / n_reviews, 6) AS missing_share
FROM review_store GROUP BY 1"""
