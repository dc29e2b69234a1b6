"""Similar movies against brute force, with a reviewer who rated everything; versions over time."""

import collections
import itertools
import random

import pytest

from reviewflow.operators.history import as_of, review_versions
from reviewflow.operators.similar import also_reviewed, numbered_movies, recommendations
from tests.rows import plan_text, ts


def brute(rows, k=10):
    fans = collections.defaultdict(set)
    for reviewer, asin, _ in rows:
        fans[asin].add(reviewer)
    out = collections.defaultdict(list)
    for a, b in itertools.permutations(fans, 2):
        shared = len(fans[a] & fans[b])
        if shared >= 2:
            out[a].append((-shared / len(fans[a] | fans[b]), -shared, b))
    return {(a, n + 1, b, -s, -c) for a, found in out.items() for n, (s, c, b) in enumerate(sorted(found)[:k])}


@pytest.mark.parametrize("block_movies", [500, 7])
def test_equals_brute_force(spark, block_movies):
    rng = random.Random(1)
    rows = [(f"r{rng.randrange(40)}", f"m{rng.randrange(60)}", float(rng.randrange(1, 6))) for _ in range(500)]
    rows += [("everywhere", f"m{m}", 3.0) for m in range(60)] + rows[:20]
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string, overall double")
    similar = also_reviewed(reviews, block_movies=block_movies)
    assert {tuple(r) for r in similar.collect()} == brute(rows)
    for r in recommendations(reviews, similar).collect():
        assert (r.reviewerID, r.asin) not in {(a, b) for a, b, _ in rows} and r["rank"] <= 10


def test_versions_and_the_state_at_a_moment(spark):
    rows = [("a", ts(2012, 1, 5), 3.0), ("a", ts(2012, 1, 5), 4.0), ("a", ts(2012, 3, 1), 4.0), ("b", ts(2012, 2, 1), 1.0), ("a", ts(2012, 3, 1), 4.0)]
    versions = review_versions(spark.createDataFrame(rows, "id string, reviewDateTime timestamp, overall double"))
    assert {(r.id, r.version, r.overall, r.valid_to is None) for r in versions.collect()} == {("a", 1, 4.0, False), ("a", 2, 4.0, True), ("b", 1, 1.0, True)}
    assert {(r.id, r.version) for r in as_of(versions, ts(2012, 2, 15)).collect()} == {("a", 1), ("b", 1)}
    assert {(r.id, r.version) for r in as_of(versions, ts(2012, 3, 1)).collect()} == {("a", 2), ("b", 1)}


def test_movie_numbers_ascend_with_the_codes(spark):
    codes = [f"m{i * 37 % 101}" for i in range(101)] + ["é", "Z", "m1"]
    rows = numbered_movies(spark.createDataFrame([(c,) for c in codes], "asin string")).collect()
    assert [r.asin for r in sorted(rows, key=lambda r: r.movie)] == sorted(set(codes))


def test_recommendations_are_dealt_by_reviewer_once(spark):
    reviews = spark.createDataFrame([("a", "m1", 5.0), ("b", "m1", 4.0), ("b", "m2", 1.0)], "reviewerID string, asin string, overall double")
    similar = spark.createDataFrame([("m1", "m2", 0.5), ("m1", "m3", 0.25)], "asin string, other_asin string, similarity double")
    found = recommendations(reviews, similar)
    plan = plan_text(found)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "m2", 0.5), ("a", 2, "m3", 0.25), ("b", 1, "m3", 0.25)]
    # One exchange finds the distinct liked movies, the other serves everything after them.
    assert plan.count("Arguments: hashpartitioning(reviewerID") == 2
