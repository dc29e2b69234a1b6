"""Review ids and review times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewflow.functions.lines import INTEGER_PATTERN

# Epoch milliseconds beyond the year 9999 give no time.
MAX_EPOCH_MILLIS = 253402300799999

# Layout of the formatted review time.
REVIEW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Date formats the search mapping accepts besides epoch milliseconds, in the
# order they are tried, each with the shape a value must have to match whole.
SEARCH_DATE_FORMATS = [
    ("yyyy/MM/dd HH:mm:ss", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyy/MM/dd HH:mm:ss.SSS", r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"),
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss.SSS", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
]


def review_id(reviewer: Column, asin: Column, separator: str | None = None) -> Column:
    """The review key: reviewer id followed by movie code.

    Without a separator ``("A1", "23")`` and ``("A", "123")`` share an id; that
    is the stored key format, so it stays the default.
    """
    if separator is None:
        return F.concat(reviewer, asin)
    return F.concat_ws(separator, reviewer, asin)


def review_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(seconds)


def review_datetime_text(seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``zone``.

    Assumes the session time zone is UTC (see ``reviewflow.session.use_utc``).
    """
    local = F.from_utc_timestamp(F.timestamp_seconds(seconds), zone)
    return F.date_format(local, REVIEW_TIME_FORMAT)


def month_start(ts: Column, zone: str = "UTC") -> Column:
    """First day of the calendar month of an instant, seen in ``zone``."""
    if zone.upper() != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.trunc(F.to_date(ts), "month")


def flexible_datetime(text: Column) -> Column:
    """Read a time the way the search mapping does.

    An integer is epoch milliseconds; otherwise the first of the accepted date
    formats that matches the whole value; otherwise NULL.
    """
    number = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    in_range = number.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    millis = F.when(in_range, F.timestamp_millis(number))
    parsed = [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt)))
        for fmt, shape in SEARCH_DATE_FORMATS
    ]
    return F.coalesce(millis, *parsed)
