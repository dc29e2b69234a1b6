"""Smaller operators: compressed catalog files, sink routing, watermark dedup, zoned times, keywords."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from reviewflow.functions.times import flexible_datetime, review_datetime_text
from reviewflow.operators.quality import search_documents
from reviewflow.sources.catalog import CORRUPT, read_catalog_json
from tests.rows import current_rows, ts


def test_compressed_catalog_file_reads_with_explicit_schema(spark, scratch):
    path = os.path.join(scratch, "meta.json.gz")
    # Made-up catalog records for the test; the last line is deliberately cut short.
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("{'asin': '0001', 'title': 'A', 'salesRank': {'Movies & TV': 5}}\n")
        f.write('{"asin": "0002", "price": 3.5, "related": {"also_bought": ["0001"]}}\n')
        f.write('{"asin": "0003", "title": "cut\n')
    rows = read_catalog_json(spark, path).collect()
    good = {r["asin"]: r for r in rows if r[CORRUPT] is None}
    assert set(good) == {"0001", "0002"}
    assert good["0001"]["salesRank"] == {"Movies & TV": 5}
    assert good["0002"]["related"]["also_bought"] == ["0001"]
    assert sum(1 for r in rows if r[CORRUPT] is not None) == 1


def test_review_time_text_in_a_zone(spark):
    df = spark.createDataFrame([(1377993600,), (1372636800,)], "t bigint")
    utc = [r[0] for r in df.select(review_datetime_text(F.col("t"))).collect()]
    ny = [r[0] for r in df.select(review_datetime_text(F.col("t"), "America/New_York")).collect()]
    assert utc == ["2013-09-01 00:00:00", "2013-07-01 00:00:00"]
    assert ny == ["2013-08-31 20:00:00", "2013-06-30 20:00:00"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1378425600", "1970-01-16 22:53:45.600"),
        ("2013/09/06", "2013-09-06 00:00:00"),
        ("2013-09-06 10:11:12", "2013-09-06 10:11:12"),
        ("2013-09-06 10:11:12.345", "2013-09-06 10:11:12.345"),
        ("2013/9/6", None),
        ("2013-02-30", None),
        ("soon", None),
        ("99999999999999999999", None),
    ],
)
def test_search_mapping_dates(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "raw string").select(
        F.date_format(flexible_datetime(F.col("raw")), "yyyy-MM-dd HH:mm:ss.SSS").alias("d")
    ).first()["d"]
    if expected is None:
        assert got is None
    else:
        assert got.startswith(expected)


def test_keyword_copies_only_for_short_values(spark):
    rows = current_rows(spark, [("A", "m", ts(2013, 1, 1), 5.0, "x" * 256), ("B", "m", ts(2013, 1, 1), 5.0, "y" * 257)])
    docs = {r["id"]: r for r in search_documents(rows).collect()}
    assert docs["Am"]["title_raw"] == "x" * 256
    assert docs["Bm"]["title_raw"] is None and docs["Bm"]["title"] == "y" * 257
    assert docs["Am"]["description_raw"] is None
