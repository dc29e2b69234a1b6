"""Listings of one film are found by title, and each reviewer counts once."""

import pytest

from pyspark.sql import functions as F

from reviewflow.operators.films import film_editions, film_title
from tests.rows import current_rows, ts

TITLES = {
    "Heat (DVD)": "heat",
    " HEAT\t [Import]  (Blu-ray) ": "heat",
    "Heat(1995)[VHS]": "heat",
    "Heat (1995) Part 2": "heat (1995) part 2",
    "(DVD) [VHS]": "(dvd)",
    "Heat (a (b))": "heat (a (b))",
    "Heat (a (b)": "heat (a",
    "Heat (a]": "heat (a]",
    "Tom &amp; Jerry ()": "tom & jerry",
    "ΟΔΥΣΣΕΥΣ": "οδυσσευσ",
    " \t": None,
    None: None,
}


def test_titles_lose_their_edition_parts(spark):
    rows = spark.createDataFrame([(t,) for t in TITLES], "title string").select("title", film_title(F.col("title")).alias("film"))
    assert {r.title: r.film for r in rows.collect()} == TITLES


def test_each_reviewer_counts_once_per_film(spark):
    reviews = current_rows(spark, [
        ("u1", "b", ts(2012, 1, 1), 1.0, None),
        ("u1", "a", ts(2013, 1, 1), 5.0, None),
        ("u1", "c", ts(2013, 1, 1), 4.0, None),
        ("u2", "b", ts(2012, 1, 1), 2.0, None),
        ("u2", "x", ts(2012, 1, 1), 3.0, None),
        ("u2", "y", ts(2012, 1, 1), 4.0, None),
    ])
    titles = [("a", "Heat"), ("b", "heat [VHS]"), ("c", "HEAT (DVD)"), ("x", None), ("unrated", "Heat")]
    films = film_editions(reviews, spark.createDataFrame(titles, "asin string, title string"))
    assert sorted(map(tuple, films.collect())) == [
        ("a", ["a", "b", "c"], 2, pytest.approx(3.5)), ("x", ["x"], 1, 3.0), ("y", ["y"], 1, 4.0),
    ]
