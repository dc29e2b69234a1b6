"""Approximate reports stay within their error bounds of the exact answers."""

import math

import pandas as pd
import pytest

from reviewflow.plans import answers
from reviewflow.tables import read_table


@pytest.fixture(scope="module")
def store(spark, small_dir):
    df = read_table(spark, small_dir, "review_store").toPandas()
    df["month"] = pd.to_datetime(df["reviewDateTime"], utc=True).dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    return df


def exact_quantile(values, q):
    s = sorted(values)
    n = len(s)
    return s[max(0, math.ceil(q * n) - 1)]


def test_distinct_reviewers_within_five_percent(spark, small_dir, store):
    exact = store.groupby("month")["reviewerID"].nunique()
    counts = store.groupby("month").size()
    for r in answers.approx_distinct_reviewers_monthly(spark, small_dir).collect():
        assert abs(r["approx_reviewers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
        assert r["n_reviews"] == counts[r["month"]]


def test_review_count_quantiles_within_five_percent(spark, small_dir, store):
    per_movie = store.groupby("asin").size().tolist()
    rows = {r["q"]: r for r in answers.approx_review_count_quantiles(spark, small_dir).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999]
    for q, r in rows.items():
        exact = exact_quantile(per_movie, q)
        assert abs(r["value"] - exact) <= 0.05 * exact
        assert r["max_count"] == max(per_movie)


def test_monthly_median_within_two_percent(spark, small_dir):
    monthly = answers.monthly_avg_rating(spark, small_dir).toPandas()
    for r in answers.approx_monthly_median_rating(spark, small_dir).collect():
        values = monthly[monthly["month"] == r["month"]]["avg_rating"].tolist()
        exact = exact_quantile(values, 0.5)
        assert abs(r["approx_median"] - exact) <= 0.02 * abs(exact)
        assert r["n_movies"] == len(values)
