"""Rating-line parsing in quarantine and placeholder modes."""

import pytest

from reviewflow.operators.parse import judge_records, malformed_reviews, parse_reviews, parse_reviews_sentinel
from tests.rows import plan_text, topic_records

# Made-up rating lines for the tests, many deliberately malformed.
# (line, reason in quarantine mode, placeholder row or None when the sentinel parser keeps the fields)
CASES = [
    ("u1,m1,5.0,1378425600", None, None),
    ("u1,m1,5.0,1378425600,extra", None, None),
    ("u1,m1, 4.0 ,1378425600", None, None),
    ("u1,m1,9.5,1378425600", None, None),
    ("u1,m1,-1.0,1378425600", None, None),
    ("u1,m1,5,1378425600", None, None),
    ("u1,m1,5.0,1378425600\r", None, None),
    ("", "too_few_fields", ("NA", "NA", 0.0, "0000")),
    ("garbage", "too_few_fields", ("NA", "NA", 0.0, "0000")),
    ("u1,m1,5.0", "too_few_fields", ("NA", "NA", 0.0, "0000")),
    ("u1,m1,5.0,", "too_few_fields", ("NA", "NA", 0.0, "0000")),
    ("u1,m1,5.0,1378425600,,,", None, None),
    (",m1,5.0,1378425600", "empty_key", ("NA", "NA", 0.0, "0000")),
    ("u1,,5.0,1378425600", "empty_key", ("u1", "", 5.0, "1378425600")),
    ("u1,m1,five,1378425600", "bad_rating", ("NA", "NA", 0.0, "0000")),
    ("reviewerID,asin,overall,unixReviewTime", "bad_rating", ("NA", "NA", 0.0, "0000")),
    ('"u,1",m1,5.0,1378425600', "bad_rating", ("NA", "NA", 0.0, "0000")),
    ("u1,m1,inf,1378425600", "bad_rating", ("NA", "NA", 0.0, "0000")),
    ("u1,m1,-Infinity,1378425600", "bad_rating", ("u1", "m1", float("-inf"), "1378425600")),
    ("u1,m1,4.5d,1378425600", "bad_rating", ("u1", "m1", 4.5, "1378425600")),
    ("u1,m1,5.0,soon", "bad_time", ("u1", "m1", 5.0, "soon")),
    ("u1,m1,5.0,2013-09-06", "bad_time", ("u1", "m1", 5.0, "2013-09-06")),
    ("u1,m1,5.0,1378425600000", "bad_time", ("u1", "m1", 5.0, "1378425600000")),
    ("u1,m1,5.0,-5", "bad_time", ("u1", "m1", 5.0, "-5")),
    ("u1,m1,5.0,99999999999999999999999", "bad_time", ("u1", "m1", 5.0, "99999999999999999999999")),
    ("u1,m1,5.0, 1378425600 ", None, None),
    ("Ünï,m1,3.0,0", None, None),
    (None, "null_record", ("NA", "NA", 0.0, "0000")),
]


@pytest.fixture(scope="module")
def judged(spark):
    records = topic_records(spark, [c[0] for c in CASES])
    return {r["offset"]: r for r in judge_records(records).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_quarantine_reason(judged, i):
    assert judged[i]["reason"] == CASES[i][1]


def test_nan_rating_is_rejected_but_kept_by_placeholder_parser(spark):
    # NaN is a JVM double but not a finite rating.
    records = topic_records(spark, ["u1,m1,NaN,1378425600"])
    assert judge_records(records).first()["reason"] == "bad_rating"
    row = parse_reviews_sentinel(records).first()
    assert row["reviewerID"] == "u1" and row["overall"] != row["overall"]


def test_valid_fields(spark):
    row = parse_reviews(topic_records(spark, ["u1,m1, 4.0 ,1378425600,x"])).first()
    assert (row["reviewerID"], row["asin"], row["overall"], row["unixReviewTime"]) == ("u1", "m1", 4.0, 1378425600)


def test_ids_are_kept_exactly(spark):
    row = parse_reviews(topic_records(spark, [" u1 ,m1,4.0,1"])).first()
    assert row["reviewerID"] == " u1 "


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_placeholder_mode(spark, i):
    line, reason, expected = CASES[i]
    row = parse_reviews_sentinel(topic_records(spark, [line])).first()
    got = (row["reviewerID"], row["asin"], row["overall"], row["unixReviewTime"])
    if expected is None:
        fields = line.rstrip(",").split(",")
        assert got[0] == fields[0] and got[1] == fields[1] and got[3] == fields[3]
    else:
        assert got == expected


def test_good_plus_rejects_equal_input(spark):
    records = topic_records(spark, [c[0] for c in CASES] * 2)
    assert parse_reviews(records).count() + malformed_reviews(records).count() == records.count()


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up bytes: a reviewer id with an invalid UTF-8 sequence.
    records = topic_records(spark, [b"u\xff1,m1,5.0,1"])
    row = parse_reviews(records).first()
    assert row["reviewerID"] == "u�1"


def test_parsing_stays_in_the_jvm(spark):
    plan = plan_text(parse_reviews(topic_records(spark, ["u1,m1,5.0,1"])))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "[codegen id" in plan
