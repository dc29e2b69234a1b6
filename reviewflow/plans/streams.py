"""Streaming jobs run to completion over the landed topic and files.

Each job streams its source with an ``availableNow`` trigger into state and
tables under a fresh folder of the shared checkpoint root, then returns what
it wrote, read back. Against a live topic the same code runs with a
processing-time trigger and the Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import ratings
from reviewflow.operators.audit import PARTITION_KEY, merged_ranges, resume_offsets
from reviewflow.operators.catalog import catalog_one_per_asin
from reviewflow.operators.parse import parse_reviews
from reviewflow.operators.revisions import answer_changes, every_month_answers
from reviewflow.plans.common import (
    CATALOG_ONE_CTE,
    REPORT_MONTH,
    RESUMED_FEED,
    current_after_cte,
    dedup_cte,
    tables,
)
from reviewflow.plans.files import FILE_JUDGED_CTE
from reviewflow.plans.answers import BOTTOM_ORDER_SQL, IMPROVED_ROWS, MOM_CTE, TOP_ORDER_SQL, month_rows_sql, with_titles
from reviewflow.schemas import FILE_LINE
from reviewflow.session import new_work_dir, use_utc
from reviewflow.sinks.current_table import CurrentTable
from reviewflow.sinks.landing import land_files
from reviewflow.sinks.topic import land_topic, line_records
from reviewflow.sources.files import strip_bom
from reviewflow.sources.topic import read_topic, reader_streams, segmented_stream, topic_file_stream
from reviewflow.streaming.backfill import FileBackfill
from reviewflow.streaming.counts import read_monthly_counts, start_monthly_counts
from reviewflow.streaming.dedup import dedup_within_watermark
from reviewflow.streaming.ingest import LOADER_GROUP, ReviewIngest, start_ingest, table_sink
from reviewflow.tables import table_path

RUN_TO_END = {"availableNow": True}
# Records of a capped micro-batch that one task takes.
TASK_RECORDS = 100_000
# Bytes of landed topic files per micro-batch. A batch has costs of its own, so small files share one.
BATCH_BYTES = 256 << 20


def _in_segments(spark: SparkSession, source: str, path: str, segments: int) -> DataFrame:
    """Land the topic under ``path`` and stream it in about ``segments`` micro-batches."""
    feed = read_topic(spark, source)
    return segmented_stream(spark, land_topic(feed, path, -(-feed.count() // segments) or 1), segments)


def _run_ingest(spark: SparkSession, base_dir: str, purpose: str, resume: bool = False,
                records_per_batch: int | None = None, segments: int | None = None) -> tuple[CurrentTable, ReviewIngest]:
    """Ingest the topic in micro-batches of bounded bytes, of at most so many records, or in so many segments."""
    t = tables(spark, base_dir)
    work = new_work_dir(spark, purpose)
    table = CurrentTable(spark, f"{work}/table", stored_path=table_path(base_dir, "review_store"))
    catalog = catalog_one_per_asin(t("movie_meta"))
    ingest = ReviewIngest(spark, work, catalog, table_sink(table), small_batches=records_per_batch is not None)
    source = table_path(base_dir, "review_feed")
    if records_per_batch is not None:
        # A small batch keeps one core busy, so there is a reader for every core.
        readers = spark.sparkContext.defaultParallelism
        landed = land_topic(read_topic(spark, source), f"{work}/segments", records_per_batch, readers)
        # In one task, a small batch needs no shuffle.
        tasks = -(-records_per_batch // TASK_RECORDS)
        parts = [records.coalesce(tasks) for records in reader_streams(spark, landed)]
    elif segments == 1:
        parts = [topic_file_stream(spark, source)]
    elif segments is not None:
        parts = [_in_segments(spark, source, f"{work}/segments", segments)]
    else:
        parts = [topic_file_stream(spark, source, max_bytes_per_trigger=BATCH_BYTES)]
    if resume:
        parts = [ingest.unread(records, t("offset_commits")) for records in parts]
    queries = []
    try:
        for k, records in enumerate(parts):
            queries.append(start_ingest(records, ingest, f"{work}/checkpoint-{k}", RUN_TO_END, k, len(parts)))
        for query in queries:
            query.awaitTermination()
    finally:
        # If one reader failed, the others have no use.
        for query in queries:
            query.stop()
        ingest.catalog.unpersist()
    return table, ingest


def _by_month(table: CurrentTable) -> CurrentTable:
    """The table with all its change sets merged into month partitions."""
    return table.compact(f"{new_work_dir(table.spark, 'compacted')}/table")


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingest job: stream the topic into the current table; returns the final table, stored by review month."""
    table, _ = _run_ingest(spark, base_dir, "stream_ingest")
    return _by_month(table).read()


STREAM_INGEST_SQL = "WITH " + current_after_cte() + " SELECT * FROM current"


def _must_equal(left: DataFrame, right: DataFrame, what: str) -> None:
    """Raise unless two tables hold the same rows, compared by counts and order-free hashes."""
    def state(df: DataFrame):
        h = F.xxhash64(*df.columns)
        return df.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(F.hash(*df.columns))).first()

    if state(left) != state(right):
        raise RuntimeError(f"{what} differ")


def stream_ingest_batches(spark: SparkSession, base_dir: str, segments: int = 4) -> DataFrame:
    """Ingest the topic in several segments, and fail if the table differs from a single batch's."""
    several, _ = _run_ingest(spark, base_dir, "stream_ingest_batches", segments=segments)
    single, _ = _run_ingest(spark, base_dir, "stream_ingest_batches", segments=1)
    _must_equal(several.read(), single.read(), "tables of several batches and of one")
    return several.read()


STREAM_INGEST_BATCHES_SQL = STREAM_INGEST_SQL


def current_table_compaction(spark: SparkSession, base_dir: str, segments: int = 3) -> DataFrame:
    """Compact the table that several upserts left into one stored copy, partitioned by month."""
    table, _ = _run_ingest(spark, base_dir, "current_table_compaction", segments=segments)
    compacted = _by_month(table)
    _must_equal(compacted.read(), table.read(), "compacted and merged table")
    return compacted.read_with_month()


CURRENT_TABLE_COMPACTION_SQL = (
    "WITH "
    + current_after_cte()
    + """
SELECT *, CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) AS month FROM current"""
)


def stream_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume the stopped loader group from its committed offsets; returns the final table."""
    table, _ = _run_ingest(spark, base_dir, "stream_restart", resume=True)
    return table.read()


STREAM_RESTART_SQL = "WITH " + RESUMED_FEED + "," + current_after_cte("resumed_feed") + " SELECT * FROM current"


# Records per micro-batch when ingesting with a fixed cap.
BATCH_CAP = 50_000


def restart_commit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop and resume the loader group twice; returns its progress per topic partition.

    The first run ends where the topic ends so far, half way through what is left to read. Then the
    rest arrives, and a run with a new checkpoint goes on from the commits that the first one logged.
    """
    t = tables(spark, base_dir)
    work = new_work_dir(spark, "restart_commit_log")
    feed = read_topic(spark, table_path(base_dir, "review_feed"))
    ends = feed.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    start = ends.join(resume_offsets(t("offset_commits"), LOADER_GROUP), PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("resume_offset", "first").alias("resumed_from"), "last"
    )
    early = F.col("offset") <= (F.col("resumed_from") + F.col("last")) / 2
    table = CurrentTable(spark, f"{work}/table", stored_path=table_path(base_dir, "review_store"))
    ingest = ReviewIngest(spark, work, catalog_one_per_asin(t("movie_meta")), table_sink(table))
    runs = []
    for run, arriving in enumerate([early, ~early]):
        land_topic(feed.join(start, PARTITION_KEY).filter(arriving), f"{work}/topic/{run}", BATCH_CAP)
        records = ingest.unread(topic_file_stream(spark, f"{work}/topic/*", max_bytes_per_trigger=BATCH_BYTES), t("offset_commits"))
        query = start_ingest(records, ingest, f"{work}/checkpoint-{run}", RUN_TO_END)
        query.awaitTermination()
        runs.append(query.id)
    ingest.catalog.unpersist()
    logged = ingest.read_ranges()
    first_run = F.when(F.col("stream_id") == runs[0], F.col("until_offset"))
    reached = logged.groupBy(*PARTITION_KEY).agg(F.max(first_run).alias("first_until"), F.max("until_offset").alias("until"))
    read = merged_ranges(logged).groupBy(*PARTITION_KEY).agg(F.sum(F.col("until_offset") - F.col("from_offset")).alias("records_read"))
    return start.join(reached, PARTITION_KEY, "left").join(read, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "resumed_from",
        F.greatest("resumed_from", "first_until").alias("stopped_at"),
        F.greatest("resumed_from", "until").alias("committed"),
        F.coalesce("records_read", F.lit(0)).alias("records_read"),
    )


def stream_batch_offsets(spark: SparkSession, base_dir: str, records_per_batch: int = BATCH_CAP) -> DataFrame:
    """Offset range of every topic partition in every micro-batch of a capped ingest run."""
    _, ingest = _run_ingest(spark, base_dir, "stream_batch_offsets", records_per_batch=records_per_batch)
    return ingest.read_commits().select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "records"
    )


def stream_rate_limit(spark: SparkSession, base_dir: str, records_per_batch: int = BATCH_CAP) -> DataFrame:
    """Ingest with a fixed cap of records per micro-batch; returns the final current table.

    The topic is archived into segments of at most ``records_per_batch``
    records and streamed one segment per trigger; on Kafka the same cap is the
    source's ``maxOffsetsPerTrigger``. The cap changes batching, not the result.
    """
    table, _ = _run_ingest(spark, base_dir, "stream_rate_limit", records_per_batch=records_per_batch)
    return table.read()


STREAM_RATE_LIMIT_SQL = STREAM_INGEST_SQL


def current_top_movies(spark: SparkSession, base_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Top 5 movies of ``month`` on the table the ingest job produces, with titles."""
    table, _ = _run_ingest(spark, base_dir, "current_top_movies")
    current = table.read(first_month=month, last_month=month, columns=["asin", "reviewDateTime", "overall"])
    top = ratings.top_movies(current, month)
    return with_titles(top, tables(spark, base_dir)("movie_meta")).select(
        "rank", "asin", "avg_rating", "n_reviews", "title"
    )


CURRENT_TOP_MOVIES_SQL = (
    "WITH "
    + current_after_cte()
    + f""",
m AS (
  SELECT asin, round(avg(overall), 6) AS avg_rating, count(*) AS n_reviews FROM current
  WHERE CAST(date_trunc('month', reviewDateTime AT TIME ZONE 'UTC') AS DATE) = DATE '{REPORT_MONTH}'
  GROUP BY ALL
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_reviews DESC, asin) AS INTEGER) AS rank, *
  FROM m QUALIFY rank <= 5
)
SELECT r.rank, r.asin, r.avg_rating, r.n_reviews, c.title FROM r LEFT JOIN catalog_one c ON r.asin = c.asin"""
)


def answer_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the topic, publish the answers of every month it changes, and return the changes.

    Answers are a few rows per month, so they are kept in the work folder while both sides are compared.
    """
    t = tables(spark, base_dir)
    work = new_work_dir(spark, "answer_revisions")
    table, _ = _run_ingest(spark, base_dir, "answer_revisions")
    every_month_answers(_by_month(table).read()).write.parquet(f"{work}/new")
    new = spark.read.parquet(f"{work}/new")
    answer_changes(every_month_answers(t("review_store")), new).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    changed = new.join(changes.select("month").distinct(), "month", "left_semi")
    changed.hint("rebalance", "month").write.partitionBy("month").parquet(f"{work}/published")
    return with_titles(changes, t("movie_meta")).select(
        "question", "month", "asin", "title", "old_rank", "new_rank", "old_value", "new_value"
    )


_ANSWERS_SQL = f"""(
  WITH {MOM_CTE}
  SELECT 'top' AS question, month, asin, rank, avg_rating AS value FROM ({month_rows_sql(TOP_ORDER_SQL)})
  UNION ALL SELECT 'bottom', month, asin, rank, avg_rating FROM ({month_rows_sql(BOTTOM_ORDER_SQL)})
  UNION ALL SELECT 'improved', month, asin, rank, delta FROM ({IMPROVED_ROWS})
)"""

ANSWER_REVISIONS_SQL = (
    "WITH "
    + current_after_cte()
    + f""",
old_answers AS {_ANSWERS_SQL},
new_answers AS {_ANSWERS_SQL.replace("FROM review_store", "FROM current")}
SELECT question, month, asin, c.title, o.rank AS old_rank, n.rank AS new_rank, o.value AS old_value, n.value AS new_value
FROM old_answers o FULL JOIN new_answers n USING (question, month, asin) LEFT JOIN catalog_one c USING (asin)
WHERE o.rank IS DISTINCT FROM n.rank OR o.value IS DISTINCT FROM n.value"""
)


# Landed files per micro-batch in the backfill.
FILES_PER_BATCH = 8


def file_backfill(spark: SparkSession, base_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Backfill the landed rating files into a month-partitioned review table.

    The landed lines are laid out one folder per file and streamed a bounded
    number of files per micro-batch; each batch quarantines its malformed lines
    and upserts its reviews. Returns the table built from the files alone.
    """
    t = tables(spark, base_dir)
    work = new_work_dir(spark, "file_backfill")
    table = CurrentTable(spark, f"{work}/table").create()
    catalog = catalog_one_per_asin(t("movie_meta")).persist()
    backfill = FileBackfill(spark, work, table, catalog)
    landed = land_files(t("rating_files"), f"{work}/landed")
    lines = (
        spark.readStream.schema(FILE_LINE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landed)
    )
    query = (
        lines.writeStream.foreachBatch(backfill)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**RUN_TO_END)
        .start()
    )
    query.awaitTermination()
    catalog.unpersist()
    return _by_month(table).read_with_month()


FILE_BACKFILL_SQL = (
    "WITH "
    + FILE_JUDGED_CTE
    + ","
    + CATALOG_ONE_CTE
    + """,
ranked AS (
  SELECT reviewerID || asin AS id, reviewerID, asin, unixReviewTime, overall,
         row_number() OVER (PARTITION BY reviewerID || asin
                            ORDER BY unixReviewTime DESC, overall DESC, reviewerID DESC) AS rn
  FROM judged WHERE reason IS NULL
)
SELECT r.id, r.asin, r.reviewerID, to_timestamp(r.unixReviewTime) AS reviewDateTime, r.overall,
       c.price, c.description, c.imUrl, c.title,
       CAST(date_trunc('month', to_timestamp(r.unixReviewTime) AT TIME ZONE 'UTC') AS DATE) AS month
FROM ranked r LEFT JOIN catalog_one c ON r.asin = c.asin WHERE rn = 1"""
)


def replay_ingest(spark: SparkSession, base_dir: str, records_per_batch: int = BATCH_CAP) -> DataFrame:
    """Publish the landed rating files to the topic line by line, and ingest that topic; the final table."""
    t = tables(spark, base_dir)
    work = new_work_dir(spark, "replay_ingest")
    topic = land_topic(line_records(t("rating_files")), f"{work}/topic", records_per_batch)
    table = CurrentTable(spark, f"{work}/table", stored_path=table_path(base_dir, "review_store"))
    ingest = ReviewIngest(spark, work, catalog_one_per_asin(t("movie_meta")), table_sink(table))
    records = topic_file_stream(spark, topic, max_bytes_per_trigger=BATCH_BYTES)
    lines = records.withColumn("value", strip_bom(F.col("value").cast("string")).cast("binary"))
    start_ingest(lines, ingest, f"{work}/checkpoint", RUN_TO_END).awaitTermination()
    ingest.catalog.unpersist()
    return table.read()


REPLAY_INGEST_SQL = (
    "WITH "
    + FILE_JUDGED_CTE
    + ","
    + CATALOG_ONE_CTE
    + """,
either AS (
  SELECT id, asin, reviewerID, reviewDateTime, overall, price, description, imUrl, title, 0 AS src FROM review_store
  UNION ALL
  SELECT j.reviewerID || j.asin, j.asin, j.reviewerID, to_timestamp(j.unixReviewTime), j.overall,
         c.price, c.description, c.imUrl, c.title, 1
  FROM judged j LEFT JOIN catalog_one c ON j.asin = c.asin WHERE j.reason IS NULL
)
SELECT id, asin, reviewerID, reviewDateTime, overall, price, description, imUrl, title FROM either
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewDateTime DESC, overall DESC, reviewerID DESC, src DESC) = 1"""
)


def stream_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running monthly counts and averages per movie over the streamed topic; final state."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_monthly_counts")
    records = topic_file_stream(spark, table_path(base_dir, "review_feed"), max_bytes_per_trigger=BATCH_BYTES)
    start_monthly_counts(parse_reviews(records), f"{work}/changes", f"{work}/checkpoint", RUN_TO_END).awaitTermination()
    return read_monthly_counts(spark, f"{work}/changes")


STREAM_MONTHLY_COUNTS_SQL = (
    "WITH "
    + dedup_cte()
    + """
SELECT asin, CAST(date_trunc('month', to_timestamp(unixReviewTime) AT TIME ZONE 'UTC') AS DATE) AS month,
       round(avg(overall), 6) AS avg_rating, count(*) AS n_reviews
FROM dedup GROUP BY ALL"""
)


def stream_dedup_watermark(spark: SparkSession, base_dir: str, segments: int = 10) -> DataFrame:
    """Reviews of the streamed topic deduplicated within a five-minute watermark on review time.

    The topic streams in about ``segments`` micro-batches, because the watermark that drops late
    records is the one that the micro-batch before has reached.
    """
    use_utc(spark)
    work = new_work_dir(spark, "stream_dedup_watermark")
    records = _in_segments(spark, table_path(base_dir, "review_feed"), f"{work}/segments", segments)
    deduped = dedup_within_watermark(parse_reviews(records))
    query = (
        deduped.writeStream.format("parquet")
        .option("path", f"{work}/reviews")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(**RUN_TO_END)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/reviews").select(
        "topic", "partition", "offset", "reviewerID", "asin", "overall", "unixReviewTime", "reviewDateTime"
    )
