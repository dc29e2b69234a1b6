"""Stored reviews take their attributes from the compressed catalog file, line by line."""

import glob
import gzip

from reviewflow.plans.catalog import catalog_refresh, publish_catalog, refreshed_reviews
from reviewflow.plans.common import tables
from reviewflow.sources.catalog import read_catalog_lines
from tests.rows import current_rows, ts

LINES = [
    '{"asin": "B1", "title": "carriage\rreturn"}',
    '{"asin": "B2", "title": "first"} {"asin": "B3", "title": "second"}',
    "{'asin': 'B3', 'title': ' it &amp; that ', 'price': 2.5}",
    "",
    '{"asin": "B4", "title": "cut',
    '{"asin": "0B1", "title": "leading zero"}',
]


def test_only_line_feeds_end_lines_and_corrupt_ones_are_numbered(spark, scratch):
    with gzip.open(f"{scratch}/meta.json.gz", "wb") as file:
        file.write("\n".join(LINES).encode())
    assert [(r.line_no, r.line) for r in read_catalog_lines(spark, f"{scratch}/meta.json.gz").collect()] == list(enumerate(LINES, 1))
    stored = current_rows(spark, [("a", m, ts(2012, 5, 1), 4.0, "old") for m in ("B1", "B2", "B3", "0B1", "B9")])
    got = refreshed_reviews(spark, stored, f"{scratch}/meta.json.gz", f"{scratch}/out")
    titles = {r.asin: (r.title, r.price, r.overall) for r in got.collect()}
    assert titles["B3"] == (" it &amp; that ", 2.5, 4.0)
    assert titles["0B1"] == ("leading zero", None, 4.0)
    assert titles["B2"] == titles["B9"] == (None, None, 4.0)
    corrupt = {r.line_no for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert {2, 5} <= corrupt <= {1, 2, 5}
    assert (titles["B1"][0] is None) == (1 in corrupt)


def test_refreshing_twice_changes_nothing(spark, small_dir, scratch):
    once = catalog_refresh(spark, small_dir)
    path = publish_catalog(tables(spark, small_dir)("meta_lines"), f"{scratch}/published")
    assert len(glob.glob(f"{path}/*.gz")) == 1
    again = refreshed_reviews(spark, once, path, f"{scratch}/again")
    assert once.count() == tables(spark, small_dir)("review_store").count()
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
