"""Readers checked against straightforward Python versions of the same rules."""

import ast
import csv
import io
import json
import os

import pytest

from reviewflow.plans import catalog as catalog_jobs
from reviewflow.plans import files as file_jobs
from reviewflow.sources.catalog import corrupt_metadata_lines, metadata_records
from reviewflow.sources.files import delimited_scan
from reviewflow.tables import read_table


def _typed(text, kind):
    if text is None:
        return None
    t = text.strip(" \t\r\n\x00\x0b\x0c")
    if t == "":
        return None
    try:
        if kind is int:
            if not t.lstrip("+-").isdigit():
                return None
            return int(t)
        v = float(t)
        return v
    except ValueError:
        return None


def brute_force_csv(rows):
    out = []
    for path, line_no, line in rows:
        text = line[1:] if line.startswith("﻿") and line_no == 1 else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"'), [])
        fields += [""] * (4 - len(fields))
        rid, asin = (f if f != "" else None for f in fields[:2])
        out.append((path, line_no, rid, asin, _typed(fields[2], float), _typed(fields[3], int)))
    return out


def test_delimited_scan_on_made_up_lines(spark):
    # Made-up file lines for the test, some deliberately malformed.
    rows = [
        ("f", 1, "u1,m1,5.0,1378425600"),
        ("f", 2, '"u,1",m1, 4.0 ,1378425600'),
        ("f", 3, "reviewerID,asin,overall,unixReviewTime"),
        ("f", 4, "u1,,five,soon,extra"),
        ("f", 5, "\r"),
        ("f", 6, "﻿u2,m2,3,12\r"),
        ("g", 1, "﻿u2,m2,3,12\r"),
        ("f", 7, "u3"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = sorted(tuple(r) for r in delimited_scan(df).collect())
    assert got == sorted(brute_force_csv(rows))


def test_delimited_scan_on_landed_files(spark, small_dir):
    lines = read_table(spark, small_dir, "rating_files")
    rows = [tuple(r) for r in lines.select("path", "line_no", "line").collect()]
    got = file_jobs.delimited_scan(spark, small_dir).collect()
    expected = brute_force_csv(rows)
    assert len(got) == len(expected)
    norm = lambda v: None if isinstance(v, float) and v != v else v
    assert sorted(tuple(norm(x) for x in r) for r in got) == sorted(tuple(norm(x) for x in r) for r in expected)


def python_record(line):
    """Parse one catalog line the way the reader must: JSON, or single-quoted literals."""
    text = line.strip()
    if not text:
        return "blank"
    if "\\x" in text:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    return value if isinstance(value, dict) else None


def test_catalog_lines_against_python_parser(spark, small_dir):
    lines = read_table(spark, small_dir, "meta_lines")
    records = {r["line_no"]: r for r in metadata_records(lines).collect()}
    corrupt = {r["line_no"] for r in corrupt_metadata_lines(lines).collect()}
    for row in lines.collect():
        parsed = python_record(row["line"])
        if parsed == "blank":
            assert row["line_no"] not in records and row["line_no"] not in corrupt
        elif parsed is None:
            assert row["line_no"] in corrupt
        else:
            got = records[row["line_no"]]
            assert got["asin"] == parsed.get("asin")
            assert got["title"] == parsed.get("title")
            assert got["price"] == parsed.get("price")
            assert got["categories"] == parsed.get("categories")
            assert (got["salesRank"] or None) == (parsed.get("salesRank") or None)


# Made-up catalog lines for the test, most deliberately corrupt.
@pytest.mark.parametrize(
    "line,ok",
    [
        ("{'asin': 'B1', 'title': 'It''s'}", False),
        ("{'asin': 'B1', 'title': 'Caf\\u00e9'}", True),
        ('{"asin": "B1", "title": "\\x2a"}', False),
        ('{"asin": "B1", "title": "cut', False),
        ('{"asin": "B1"} {"asin": "B2"}', False),
        ("[1, 2]", False),
        ("   ", None),
    ],
)
def test_catalog_line_shapes(spark, line, ok):
    df = spark.createDataFrame([(1, line)], "line_no bigint, line string")
    good = metadata_records(df).count()
    bad = corrupt_metadata_lines(df).count()
    assert (good, bad) == {True: (1, 0), False: (0, 1), None: (0, 0)}[ok]


def test_catalog_load_writes_dimension(spark, small_dir):
    dim = catalog_jobs.catalog_load(spark, small_dir)
    assert dim.count() == dim.select("asin").distinct().count()
    assert dim.filter("asin IS NULL").count() == 0


def test_topic_publish_round_trip(spark, small_dir):
    from pyspark.sql import functions as F

    from reviewflow.operators.parse import parse_reviews
    from reviewflow.plans.upsert import topic_publish

    records = topic_publish(spark, small_dir).select(F.col("value").cast("binary").alias("value"))
    records = records.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value"
    )
    back = parse_reviews(records).select("reviewerID", "asin", "overall", "unixReviewTime")
    store = read_table(spark, small_dir, "review_store").filter(~F.col("reviewerID").contains(","))
    store = store.select("reviewerID", "asin", "overall", F.unix_seconds("reviewDateTime").alias("unixReviewTime"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, store.collect()))
    assert os.path.isdir(small_dir)


def test_catalog_file_lines_are_numbered_from_one(spark, scratch):
    from reviewflow.sources.catalog import read_catalog_lines

    path = os.path.join(scratch, "meta.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("{'asin': 'a'}\n\n{\"asin\": \"b\"}\n")
    rows = [tuple(r) for r in read_catalog_lines(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "{'asin': 'a'}"), (2, ""), (3, '{"asin": "b"}')]


def test_row_index_is_dense_and_ordered(spark):
    from reviewflow.operators.numbering import with_row_index

    df = spark.range(0, 1000, 1, numPartitions=7).withColumnRenamed("id", "v")
    rows = with_row_index(df, "ix").collect()
    assert sorted(r["ix"] for r in rows) == list(range(1000))
    assert all(r["ix"] == r["v"] for r in rows)


def test_catalog_lines_must_be_one_whole_object(spark):
    from reviewflow.sources.catalog import corrupt_metadata_lines, metadata_records

    # Made up for this test: only the first two lines are one object each.
    lines = ["{'asin':'B1'}", '{"asin":"B2","price":1.5}', "{'asin':'B1'}]", "{'asin':'B1'}] junk", "{'asin':'B1','price':NaN}", "{'asin':'B1'} {'asin':'B2'}",
             "{'asin':'B1'},{'asin':'B2'}", "{'asin':'B1'", "NaN", "null", "[]", "{'asin':'B1'},"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    assert sorted(r.line_no for r in metadata_records(df).collect()) == [0, 1]
    assert sorted(r.line_no for r in corrupt_metadata_lines(df).collect()) == list(range(2, len(lines)))
