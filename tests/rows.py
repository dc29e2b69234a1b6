"""Builders for small inputs that tests construct themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from reviewflow.schemas import CURRENT_REVIEW, TOPIC_RECORD

UTC = dt.timezone.utc


def topic_records(spark: SparkSession, lines, topic: str = "movie-ratings", partition: int = 0, start: int = 0):
    """Topic records carrying ``lines`` (str, bytes or None) at consecutive offsets."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append((None, value, topic, partition, start + i, dt.datetime(2024, 3, 4, tzinfo=UTC), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def current_rows(spark: SparkSession, rows):
    """Current-table rows from (reviewerID, asin, time, overall, title) tuples."""
    full = [
        (r + a, a, r, t, o, None, None, None, title) for r, a, t, o, title in rows
    ]
    return spark.createDataFrame(full, CURRENT_REVIEW)


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
