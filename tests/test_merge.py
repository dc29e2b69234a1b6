"""Dedup, enrichment and upsert rules, including the quirks of the two sinks."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewflow.functions.times import month_start, review_id
from reviewflow.operators import merge, ratings
from reviewflow.operators.catalog import attach_catalog, catalog_one_per_asin, enrich_reviews
from reviewflow.operators.dedup import dedup_reviews, latest_review
from reviewflow.schemas import CURRENT_COLUMNS
from tests.rows import current_rows, ts

# Rows in these tests are made up.
REVIEW = "reviewerID string, asin string, overall double, unixReviewTime bigint"
CATALOG = "asin string, title string, description string, imUrl string, price double"


def test_conflicting_duplicate_keeps_highest(spark):
    df = spark.createDataFrame([("A", "m", 2.0, 10), ("A", "m", 4.0, 10), ("A", "m", 4.0, 10)], REVIEW)
    assert [tuple(r) for r in dedup_reviews(df).collect()] == [("A", "m", 10, 4.0)]


def test_re_review_keeps_both_then_latest(spark):
    df = spark.createDataFrame([("A", "m", 5.0, 10), ("A", "m", 1.0, 20)], REVIEW)
    assert dedup_reviews(df).count() == 2
    row = latest_review(df).first()
    assert row["overall"] == 1.0 and row["reviewDateTime"] == dt.datetime(1970, 1, 1, 0, 0, 20)


def test_latest_review_tie_goes_to_greater_reviewer(spark):
    # ("A1", "23") and ("A", "123") share the id "A123".
    df = spark.createDataFrame([("A1", "23", 3.0, 10), ("A", "123", 3.0, 10)], REVIEW)
    rows = latest_review(df).collect()
    assert len(rows) == 1 and rows[0]["reviewerID"] == "A1"


def test_id_with_separator_does_not_collide(spark):
    df = spark.createDataFrame([("A1", "23"), ("A", "123")], "reviewerID string, asin string")
    plain = df.select(review_id(F.col("reviewerID"), F.col("asin")).alias("i")).distinct().count()
    sep = df.select(review_id(F.col("reviewerID"), F.col("asin"), "|").alias("i")).distinct().count()
    assert (plain, sep) == (1, 2)


def test_stale_arrival_under_each_policy(spark):
    stored = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, "t")])
    batch = current_rows(spark, [("A", "m", ts(2013, 1, 5), 2.0, "t")])
    by_time = merge.merge_by_review_time(stored, batch).first()
    by_arrival = merge.relational_merge(stored, batch).first()
    assert by_time["reviewDateTime"] == dt.datetime(2013, 3, 5)
    assert by_arrival["reviewDateTime"] == dt.datetime(2013, 1, 5)


def test_null_attribute_relational_overwrites_index_keeps(spark):
    stored = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, "Stored title")])
    batch = current_rows(spark, [("A", "m", ts(2013, 4, 5), 4.0, None)])
    assert merge.relational_merge(stored, batch).first()["title"] is None
    assert merge.document_merge(stored, batch).first()["title"] == "Stored title"


def test_full_tie_prefers_arriving_row(spark):
    stored = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, "old")])
    batch = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, "new")])
    assert merge.merge_by_review_time(stored, batch).first()["title"] == "new"


def test_missing_and_repeated_metadata(spark):
    reviews = spark.createDataFrame([("A", "m1", 5.0, 10), ("A", "m2", 4.0, 10)], REVIEW)
    catalog = spark.createDataFrame(
        [("m1", "Older", None, None, 1.0), ("m1", "Re-release", None, None, 2.0), (None, "x", None, None, 0.0)],
        CATALOG,
    )
    joined = enrich_reviews(reviews, catalog)
    assert joined.filter("asin = 'm1'").count() == 2
    assert joined.filter("asin = 'm2'").first()["title"] is None
    one = catalog_one_per_asin(catalog)
    assert [tuple(r) for r in one.collect()] == [("m1", "Re-release", None, None, 2.0)]
    enriched = attach_catalog(latest_review(reviews), one)
    assert enriched.count() == 2 and enriched.columns == CURRENT_COLUMNS


def test_catalog_choice_prefers_non_null_and_keeps_empty_code(spark):
    catalog = spark.createDataFrame(
        [("m", None, "d", None, None), ("m", "", None, None, None), ("", "t", None, None, None)], CATALOG
    )
    rows = {r["asin"]: r for r in catalog_one_per_asin(catalog).collect()}
    assert rows["m"]["title"] == "" and rows[""]["title"] == "t"


def test_month_boundary_in_utc_and_new_york(spark):
    df = spark.createDataFrame([(ts(2013, 9, 1),)], "t timestamp")
    utc, ny = df.select(month_start(F.col("t")), month_start(F.col("t"), "America/New_York")).first()
    assert (utc, ny) == (dt.date(2013, 9, 1), dt.date(2013, 8, 1))


def test_month_gap_and_year_boundary(spark):
    store = current_rows(
        spark,
        [("A", "gap", ts(2013, 1, 5), 2.0, None), ("B", "gap", ts(2013, 3, 5), 5.0, None),
         ("A", "yr", ts(2012, 12, 5), 2.0, None), ("B", "yr", ts(2013, 1, 5), 5.0, None)],
    )
    rows = {(r["asin"], r["month"]): r["delta"] for r in ratings.month_over_month(store).collect()}
    assert rows == {("yr", dt.date(2013, 1, 1)): 3.0}


def test_improved_needs_both_months_and_a_rise(spark):
    store = current_rows(
        spark,
        [("A", "up", ts(2012, 11, 5), 2.0, None), ("B", "up", ts(2012, 12, 5), 4.0, None),
         ("A", "down", ts(2012, 11, 5), 5.0, None), ("B", "down", ts(2012, 12, 5), 1.0, None),
         ("A", "new", ts(2012, 12, 5), 5.0, None)],
    )
    rows = ratings.most_improved_movies(store, "2012-12-01").collect()
    assert [(r["rank"], r["asin"], r["delta"]) for r in rows] == [(1, "up", 2.0)]


def test_top_and_bottom_tie_breaks(spark):
    store = current_rows(
        spark,
        [("A", "b", ts(2012, 12, 1), 5.0, None), ("B", "b", ts(2012, 12, 2), 5.0, None),
         ("A", "a", ts(2012, 12, 3), 5.0, None), ("A", "c", ts(2012, 12, 3), 1.0, None),
         ("A", "z", ts(2013, 1, 1), 1.0, None)],
    )
    top = [r["asin"] for r in ratings.top_movies(store, "2012-12-01").collect()]
    bottom = [r["asin"] for r in ratings.bottom_movies(store, "2012-12-01", k=2).collect()]
    assert top == ["b", "a", "c"] and bottom == ["c", "b"]
    assert ratings.top_movies(store, "2011-01-01").count() == 0


def test_relational_upsert_is_idempotent(spark):
    stored = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, "t"), ("B", "m", ts(2013, 3, 5), 3.0, "t")])
    batch = current_rows(spark, [("A", "m", ts(2013, 1, 5), 2.0, None), ("C", "m", ts(2013, 1, 5), 2.0, None)])
    once = merge.relational_merge(stored, batch)
    twice = merge.relational_merge(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 3


def test_upsert_plan_actions(spark):
    stored = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, None), ("B", "m", ts(2013, 3, 5), 3.0, "t")])
    batch = current_rows(spark, [("A", "m", ts(2013, 3, 5), 5.0, None), ("B", "m", ts(2013, 3, 5), 4.0, None),
                                 ("C", "m", ts(2013, 1, 5), 2.0, None)])
    plan = {r["id"]: (r["action"], r["changed"]) for r in merge.upsert_plan(stored, batch).collect()}
    assert plan == {"Am": ("same", []), "Bm": ("update", ["overall", "title"]), "Cm": ("insert", [])}


review_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.sampled_from(["m1", "m2"]),
        st.integers(min_value=0, max_value=3),
        st.sampled_from([1.0, 3.0, 5.0]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(rows=review_rows, cut=st.integers(min_value=0, max_value=12))
def test_any_split_into_batches_gives_the_one_batch_result(spark, rows, cut):
    def batch(part):
        df = spark.createDataFrame(part or [("X", "x", 0, 0.0)], "reviewerID string, asin string, t bigint, overall double")
        if not part:
            df = df.limit(0)
        reviews = latest_review(df.withColumnRenamed("t", "unixReviewTime"))
        return reviews.select(*CURRENT_COLUMNS[:5], *[F.lit(None).cast(t).alias(c) for c, t in
                              [("price", "double"), ("description", "string"), ("imUrl", "string"), ("title", "string")]])

    empty = batch([])
    whole = merge.merge_by_review_time(empty, batch(rows))
    first, second = rows[:cut], rows[cut:]
    split = merge.merge_by_review_time(merge.merge_by_review_time(empty, batch(first)), batch(second))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
