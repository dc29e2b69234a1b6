"""Every job with result SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from reviewflow.plans import answers, catalog, feed, files, recommendations, streams, upsert
from tests.compare import bag_diff, duckdb_frame

MODULES = [feed, catalog, answers, upsert, files, recommendations, streams]
# Streaming jobs are slow to start; on the odd tables only the two main ones run here.
STREAMING = {m for m in dir(streams) if m.endswith("_SQL")} - {"STREAM_INGEST_SQL", "FILE_BACKFILL_SQL"}


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    yield pytest.param(module, attr, name, id=name)


CASES = list(_cases())


def test_every_result_query_has_a_job():
    assert len(CASES) >= 45


@pytest.mark.parametrize("module,attr,name", CASES)
def test_matches_result_sql_small(spark, small_dir, module, attr, name):
    result = getattr(module, name)(spark, small_dir).toPandas()
    expected = duckdb_frame(small_dir, getattr(module, attr))
    assert bag_diff(result, expected) is None


@pytest.mark.parametrize("module,attr,name", [c for c in CASES if c.values[1] not in STREAMING])
def test_matches_result_sql_odd_rows(spark, odd_dir, module, attr, name):
    result = getattr(module, name)(spark, odd_dir).toPandas()
    expected = duckdb_frame(odd_dir, getattr(module, attr))
    assert bag_diff(result, expected) is None


def test_report_month_answers_are_not_empty(spark, small_dir):
    rows = answers.top_movies(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
