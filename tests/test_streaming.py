"""Streams equal their batch result across batch boundaries, restarts and replays."""

import os

import pytest

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from reviewflow.operators.catalog import attach_catalog, catalog_one_per_asin
from reviewflow.operators.dedup import dedup_reviews, latest_review
from reviewflow.operators.merge import merge_by_review_time
from reviewflow.operators.parse import parse_reviews
from reviewflow.operators.ratings import monthly_avg_rating
from tests.rows import current_rows, topic_records, ts

CATALOG = "asin string, title string, description string, imUrl string, price double"
RUN_TO_END = {"availableNow": True}

# Made-up topic lines for the tests, some deliberately malformed.
SEGMENTS = [
    ["u1,m1,5.0,1378425600", "u2,m1,4.0,1378425600", "bad line", "u1,m2,3.0,1370000000"],
    ["u1,m1,2.0,1378425600", "u1,m1,1.0,1380000000", None, "u3,m3,5.0,1000000000"],
    ["u2,m1,4.0,1378425600", "u1,m2,3.0,1370000000", "u4,m1,inf,1", "u1,m1,4.0,1380000000"],
]


ARROW_RECORD = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
)


def land(spark, folder, i, lines, partition=0):
    """Write one topic segment file in Kafka's column layout."""
    records = topic_records(spark, lines, partition=partition, start=100 * i).toPandas()
    table = pa.Table.from_pandas(records, schema=ARROW_RECORD, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"segment-{i:03d}.parquet"))


def catalog(spark):
    return spark.createDataFrame([("m1", "One", None, None, 9.99), ("m1", "One (again)", None, None, None)], CATALOG)


def expected_table(spark, stored, lines):
    records = topic_records(spark, lines)
    arriving = attach_catalog(latest_review(parse_reviews(records)), catalog_one_per_asin(catalog(spark)))
    return sorted(map(tuple, merge_by_review_time(stored, arriving).collect()))


def stored(spark):
    return current_rows(spark, [("u1", "m1", ts(2013, 9, 1), 3.0, "Stored"), ("u9", "m9", ts(2001, 1, 1), 2.0, None)])


def test_capped_ingest_equals_uncapped(spark, small_dir):
    from reviewflow.plans import streams

    capped = streams.stream_rate_limit(spark, small_dir, records_per_batch=700)
    whole = streams.stream_ingest(spark, small_dir)
    assert sorted(map(tuple, capped.collect())) == sorted(map(tuple, whole.collect()))
    log = streams.stream_batch_offsets(spark, small_dir, records_per_batch=700)
    per_batch = log.groupBy("batch_id").sum("records").collect()
    assert len(per_batch) > 1 and all(r[1] <= 700 for r in per_batch)


def test_changes_count_a_review_key_once_with_its_best_rating(spark):
    from reviewflow.streaming.counts import count_changes

    keys = spark.createDataFrame(
        [("u1", "m1", 0, [(1, 3.0), (2, 5.0), (2, 4.0)]), ("u2", "m1", 0, [(2, 2.0)]), ("u3", "m1", 0, [(1, 4.0), (2, 1.0)])],
        "reviewerID string, asin string, unixReviewTime bigint, ratings array<struct<at:int,overall:double>>",
    )
    assert [(r.asin, str(r.month), r.d_total, r.d_reviews) for r in count_changes(keys).collect()] == [("m1", "1970-01-01", 4.0, 1)]


def test_watermark_dedup_drops_late_records(spark, small_dir):
    from reviewflow.operators.dedup import dedup_reviews
    from reviewflow.plans import feed, streams

    streamed = streams.stream_dedup_watermark(spark, small_dir).count()
    assert 0 < streamed < dedup_reviews(feed.parse_reviews(spark, small_dir)).count()


def test_monthly_counts_use_utc_months_in_any_session(spark, small_dir):
    from reviewflow.plans import feed, streams
    from reviewflow.session import use_utc

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = sorted(map(tuple, streams.stream_monthly_counts(spark, small_dir).collect()))
    use_utc(spark)
    reviews = dedup_reviews(feed.parse_reviews(spark, small_dir))
    want = monthly_avg_rating(reviews.withColumn("reviewDateTime", F.timestamp_seconds("unixReviewTime")))
    assert got == sorted(map(tuple, want.collect()))


def test_restarts_go_on_from_the_commits_of_earlier_runs(spark, small_dir):
    from reviewflow.plans import streams
    from reviewflow.tables import read_table

    start, offsets = {}, {}
    for c in read_table(spark, small_dir, "offset_commits").filter("group_id = 'review-loader'").collect():
        start[c.topic, c.partition] = max(c.until_offset, start.get((c.topic, c.partition), 0))
    for r in read_table(spark, small_dir, "review_feed").select("topic", "partition", "offset").collect():
        offsets.setdefault((r.topic, r.partition), set()).add(r.offset)
    got = {(r.topic, r.partition): r for r in streams.restart_commit_log(spark, small_dir).collect()}
    assert got.keys() == offsets.keys()
    for key, there in offsets.items():
        first, row = start.get(key, min(there)), got[key]
        assert (row.resumed_from, row.committed) == (first, max(first, max(there) + 1))
        assert row.records_read == len([o for o in there if o >= first])
        assert row.resumed_from <= row.stopped_at <= row.committed
    assert any(r.resumed_from < r.stopped_at < r.committed for r in got.values())


def batches_of(scratch, records, name):
    """Number of records in each micro-batch of a stream that runs to its end."""
    sizes = []
    query = records.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    query.option("checkpointLocation", os.path.join(scratch, name)).trigger(**RUN_TO_END).start().awaitTermination()
    return sizes
